-- Percent of homes with each kind of main television.
WITH homes AS ({{homes/matched_homes}}),
totals AS (
    SELECT survey_year, division, rurality, tv_type, NULL AS repl, count(*) FILTER (unmatched) AS unmatched,
        if(count(w) = count(*), sum(w), NULL) AS total
    FROM homes
    GROUP BY ALL
    UNION ALL
    SELECT survey_year, division, rurality, tv_type, repl, 0, if(count(r.w) = count(*), sum(r.w), NULL)
    FROM homes JOIN home_replicates r USING (id, survey_year)
    GROUP BY ALL
),
shares AS (
    SELECT *, if(count(total) OVER area = count(*) OVER area, total / nullif(sum(total) OVER area, 0), NULL) AS est
    FROM totals
    WINDOW area AS (PARTITION BY survey_year, division, rurality, repl)
),
errors AS (
    SELECT b.survey_year, b.division, b.rurality, b.tv_type, b.est, count(r.repl) AS n_repl,
        if(b.unmatched = 0 AND count(r.est) = count(*), 2 * sqrt(avg(pow(r.est - b.est, 2))), NULL) AS raw_se,
        if(raw_se < 1e-9, 0, raw_se) AS se
    FROM shares b LEFT JOIN shares r ON r.repl IS NOT NULL
        AND b.survey_year IS NOT DISTINCT FROM r.survey_year
        AND b.division IS NOT DISTINCT FROM r.division
        AND b.rurality IS NOT DISTINCT FROM r.rurality
        AND b.tv_type IS NOT DISTINCT FROM r.tv_type
    WHERE b.repl IS NULL
    GROUP BY b.survey_year, b.division, b.rurality, b.tv_type, b.est, b.unmatched
),
bounded AS (
    SELECT *,
        if(est - 1.959963984540054 * se < 0, 0, est - 1.959963984540054 * se) AS lwr,
        if(est + 1.959963984540054 * se > 1, 1, est + 1.959963984540054 * se) AS upr
    FROM errors
)
SELECT survey_year, division, rurality, tv_type, n_repl,
    100 * est AS p, se AS p_se, 100 * lwr AS p_lwr, 100 * upr AS p_upr
FROM bounded
