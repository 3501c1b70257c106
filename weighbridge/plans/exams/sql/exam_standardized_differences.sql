-- Standardised differences between persons with and without a complete exam.
WITH persons AS ({{exams/examined_persons}}),
stacked AS (
    SELECT is_complete, unnest(['age', 'under_20', 'female', 'college']) AS var,
        unnest([
            ridageyr, (ridageyr < 20)::INTEGER, CASE riagendr WHEN 1 THEN 0 WHEN 2 THEN 1 END, has_college::INTEGER
        ]) AS x
    FROM persons
    UNION ALL
    SELECT NULL, unnest(['age', 'under_20', 'female', 'college']), NULL
)
SELECT var, count(x) FILTER (is_complete) AS n_complete, count(x) FILTER (NOT is_complete) AS n_missing,
    avg(x) FILTER (is_complete) AS mean_complete, avg(x) FILTER (NOT is_complete) AS mean_missing,
    (mean_complete - mean_missing)
        / nullif(sqrt((var_pop(x) FILTER (is_complete) + var_pop(x) FILTER (NOT is_complete)) / 2), 0) AS std_diff
FROM stacked
GROUP BY var
