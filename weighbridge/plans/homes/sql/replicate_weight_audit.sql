-- Homes with faulty replicate weights, and weights without a home.
WITH counts AS (
    SELECT id, survey_year, count(h.id) > 0 AS on_file, count(repl) AS n_repl,
        count(repl) FILTER (r.w IS NULL) AS n_null, count(repl) FILTER (r.w <= 0) AS n_not_positive
    FROM home_waves h FULL JOIN home_replicates r USING (id, survey_year)
    GROUP BY ALL
),
judged AS (
    SELECT *, (SELECT count(DISTINCT repl) FROM home_replicates r WHERE r.survey_year = c.survey_year) AS n_expected
    FROM counts c
)
SELECT id, survey_year,
    CASE WHEN NOT on_file THEN 'no_home'
         WHEN n_repl = 0 THEN 'no_weights'
         WHEN n_repl < n_expected THEN 'incomplete'
         WHEN n_null > 0 THEN 'null_weight'
         WHEN n_not_positive > 0 THEN 'not_positive'
    END AS problem,
    n_repl, n_expected, n_null, n_not_positive
FROM judged
WHERE problem IS NOT NULL
