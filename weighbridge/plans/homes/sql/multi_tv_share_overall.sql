-- Share of 2015 homes with several televisions, with a 90% interval.
WITH homes AS (FROM ({{homes/matched_homes}}) WHERE survey_year = 2015 AND tv_n IS NOT NULL AND w IS NOT NULL),
base AS (
    SELECT count(*) AS n, count(*) FILTER (unmatched) AS n_unmatched,
        sum(if(tv_n >= 2, w, 0)) / nullif(sum(w), 0) AS est
    FROM homes
),
replicates AS (
    SELECT sum(if(tv_n >= 2, coalesce(r.w, 0), 0)) / sum(r.w) AS figure
    FROM homes JOIN home_replicates r USING (id, survey_year)
    GROUP BY repl
    HAVING sum(r.w) <> 0
),
errors AS (
    SELECT *, (SELECT 2 * sqrt(avg(pow(figure - est, 2))) FROM replicates) AS raw_se FROM base
)
SELECT n, n_unmatched, (SELECT count(*) FROM replicates) AS n_repl, est, if(raw_se < 1e-9, 0, raw_se) AS se,
    est - 1.6448536269514722 * se AS lwr, est + 1.6448536269514722 * se AS upr
FROM errors
