-- Standard errors of mean television counts once all replicate weights have arrived.
WITH homes AS (
    SELECT * FROM home_waves WHERE tv_n IS NOT NULL AND w > 0
),
base AS (
    SELECT survey_year, division, rurality, sum(w * tv_n) / sum(w) AS est FROM homes GROUP BY ALL
),
replicates AS (
    SELECT survey_year, division, rurality, repl, sum(r.w * tv_n) / sum(r.w) AS est
    FROM homes JOIN home_replicates r USING (id, survey_year)
    GROUP BY ALL
    HAVING sum(r.w) <> 0
),
errors AS (
    SELECT b.survey_year, b.division, b.rurality, count(*) AS n_repl, b.est, 2 * sqrt(avg(pow(r.est - b.est, 2))) AS se
    FROM base b JOIN replicates r ON b.survey_year IS NOT DISTINCT FROM r.survey_year
        AND b.division IS NOT DISTINCT FROM r.division
        AND b.rurality IS NOT DISTINCT FROM r.rurality
    GROUP BY ALL
)
SELECT * REPLACE (if(se < 1e-9, 0, se) AS se) FROM errors
