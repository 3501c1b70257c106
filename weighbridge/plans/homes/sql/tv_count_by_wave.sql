-- Mean number of televisions by year, division and rurality.
WITH homes AS ({{homes/matched_homes}}),
base AS (
    SELECT survey_year, division, rurality, count(*) AS n, count(*) FILTER (unmatched) AS n_unmatched,
        if(count(w * tv_n) = count(*), sum(w * tv_n) / nullif(sum(w), 0), NULL) AS est
    FROM homes
    GROUP BY ALL
),
replicates AS (
    SELECT survey_year, division, rurality, repl,
        if(count(r.w * tv_n) = count(*), sum(r.w * tv_n) / nullif(sum(r.w), 0), NULL) AS est
    FROM homes JOIN home_replicates r USING (id, survey_year)
    GROUP BY ALL
),
errors AS (
    SELECT b.*, count(repl) AS n_repl,
        if(n_unmatched = 0 AND count(r.est) = count(*), 2 * sqrt(avg(pow(r.est - b.est, 2))), NULL) AS raw_se,
        if(raw_se < 1e-9, 0, raw_se) AS se
    FROM base b LEFT JOIN replicates r ON b.survey_year IS NOT DISTINCT FROM r.survey_year
        AND b.division IS NOT DISTINCT FROM r.division
        AND b.rurality IS NOT DISTINCT FROM r.rurality
    GROUP BY b.survey_year, b.division, b.rurality, n, n_unmatched, b.est
)
SELECT survey_year, division, rurality, n, n_unmatched, n_repl, est, se,
    est - 1.959963984540054 * se AS lwr, est + 1.959963984540054 * se AS upr
FROM errors
