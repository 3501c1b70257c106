-- The default request: kinds of main television by year and rurality, skipping what is missing.
WITH homes AS (FROM ({{homes/matched_homes}}) WHERE tv_type IS NOT NULL AND w IS NOT NULL),
totals AS (
    SELECT survey_year, rurality, tv_type, NULL AS repl, count(*) AS n, count(*) FILTER (unmatched) AS n_unmatched,
        sum(w) AS total
    FROM homes
    GROUP BY ALL
    UNION ALL
    SELECT survey_year, rurality, tv_type, repl, NULL, NULL, coalesce(sum(r.w), 0)
    FROM homes JOIN home_replicates r USING (id, survey_year)
    GROUP BY ALL
),
shares AS (
    SELECT *, total / nullif(sum(total) OVER (PARTITION BY survey_year, rurality, repl), 0) AS est FROM totals
),
errors AS (
    SELECT b.survey_year, b.rurality, b.tv_type, b.n, b.n_unmatched, count(r.est) AS n_repl, b.est,
        2 * sqrt(avg(pow(r.est - b.est, 2))) AS raw_se
    FROM shares b LEFT JOIN shares r ON r.repl IS NOT NULL
        AND b.survey_year IS NOT DISTINCT FROM r.survey_year
        AND b.rurality IS NOT DISTINCT FROM r.rurality
        AND b.tv_type IS NOT DISTINCT FROM r.tv_type
    WHERE b.repl IS NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (raw_se), if(raw_se < 1e-9, 0, raw_se) AS se,
    if(est - 1.959963984540054 * se < 0, 0, est - 1.959963984540054 * se) AS lwr,
    if(est + 1.959963984540054 * se > 1, 1, est + 1.959963984540054 * se) AS upr
FROM errors
