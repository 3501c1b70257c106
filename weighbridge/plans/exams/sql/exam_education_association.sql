-- Education against exam status: every cell, and the test of the table.
WITH persons AS ({{exams/examined_persons}}),
coded AS (
    SELECT dmdeduc2 AS education, coalesce(ohddests, 0) AS status FROM persons WHERE dmdeduc2 IS NOT NULL
),
counts AS (
    SELECT education, ohx_status, count(*) FILTER (status = ohx_status) AS observed
    FROM (SELECT *, unnest((SELECT list(DISTINCT status) FROM coded)) AS ohx_status FROM coded)
    GROUP BY education, ohx_status
),
cells AS (
    SELECT *,
        sum(observed) OVER (PARTITION BY education) * sum(observed) OVER (PARTITION BY ohx_status)
            / sum(observed) OVER () AS expected,
        ((count(DISTINCT education) OVER () - 1) * (count(DISTINCT ohx_status) OVER () - 1))::INTEGER AS dof
    FROM counts
),
tests AS (
    SELECT *,
        if(dof > 0, sum(pow(greatest(abs(observed - expected) - if(dof = 1, 0.5, 0), 0), 2) / expected) OVER (), NULL)
            AS chi2
    FROM cells
),
tails AS ({{exams/chi_squared_tail}})
SELECT education, ohx_status, observed, expected, dof, if(chi2 < 1e-9, 0, chi2) AS chi2,
    if(tail < 1e-9, 0, tail) AS p_value
FROM tails
