-- The corrected balance tests within every cohort.
WITH persons AS ({{exams/examined_persons}}),
flags AS (
    SELECT floor(seqn / 10000)::BIGINT AS cohort, is_complete, unnest(['under_20', 'gender', 'college']) AS var,
        unnest([ridageyr < 20, CASE riagendr WHEN 1 THEN true WHEN 2 THEN false END, has_college]) AS flag
    FROM persons
),
cells AS (
    SELECT cohort, var, count(flag) AS n, count(flag) FILTER (is_complete) AS n_complete,
        count(*) FILTER (flag = cell[1] AND is_complete = cell[2]) AS observed,
        count(*) FILTER (flag = cell[1]) * count(flag) FILTER (is_complete = cell[2]) / greatest(n, 1) AS expected
    FROM (SELECT *, unnest([[true, true], [true, false], [false, true], [false, false]]) AS cell FROM flags)
    GROUP BY cohort, var, cell
),
tests AS (
    SELECT cohort, var, n, n_complete, 1 AS dof,
        if(min(expected) > 0, sum(pow(observed - expected, 2) / expected), NULL) AS plain,
        if(min(expected) > 0, sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected), NULL) AS chi2
    FROM cells
    GROUP BY ALL
),
tails AS ({{exams/chi_squared_tail}})
SELECT cohort, var, n, n_complete, if(tails.chi2 < 1e-9, 0, tails.chi2) AS chi2,
    if(tail < 1e-9, 0, tail) AS p_value
FROM tails
