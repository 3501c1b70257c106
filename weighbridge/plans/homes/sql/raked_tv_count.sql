-- Mean televisions in 2009 on the 2015 population, raking every replicate.
WITH RECURSIVE homes AS (
    SELECT * FROM home_waves WHERE w > 0 AND division IS NOT NULL AND rurality IS NOT NULL
),
start AS (
    SELECT NULL::INTEGER AS repl, id, division, rurality, w FROM homes WHERE survey_year = 2009
    UNION ALL
    SELECT repl, id, division, rurality, greatest(r.w, 0)
    FROM homes JOIN home_replicates r USING (id, survey_year)
    WHERE survey_year = 2009
),
raked AS ({{homes/raking_steps}}),
figures AS (
    SELECT raked.rurality, repl, count(*) AS n, sum(raked.w * tv_n) / nullif(sum(raked.w), 0) AS figure
    FROM raked JOIN homes USING (id)
    WHERE step = 50 AND survey_year = 2009 AND tv_n IS NOT NULL
    GROUP BY ALL
),
errors AS (
    SELECT b.rurality, b.n, b.figure AS est, 2 * sqrt(avg(pow(r.figure - b.figure, 2))) AS se
    FROM figures b LEFT JOIN figures r ON b.rurality = r.rurality AND r.repl IS NOT NULL
    WHERE b.repl IS NULL
    GROUP BY ALL
)
SELECT rurality, n, est, if(se < 1e-9, 0, se) AS se FROM errors
