-- Exam completion by age group, gender and education as text, with p-values.
WITH persons AS ({{exams/examined_persons}}),
stacked AS (
    SELECT is_complete, unnest(['under_20', 'gender', 'college']) AS var,
        unnest([
            CASE WHEN ridageyr < 20 THEN '<20' WHEN ridageyr >= 20 THEN '20+' END,
            CASE riagendr WHEN 2 THEN 'Female' WHEN 1 THEN 'Male' END,
            if(has_college, 'College Graduate/Some College', 'No College/Age <20')
        ]) AS level
    FROM persons
),
counts AS (
    SELECT var, level, count(*) AS n, count(*) FILTER (is_complete) AS yes, count(*) FILTER (NOT is_complete) AS no
    FROM stacked
    GROUP BY ALL
),
cells AS (
    SELECT *, count(*) OVER block - 1 AS dof, n * sum(yes) OVER block / sum(n) OVER block AS expected
    FROM counts
    WINDOW block AS (PARTITION BY var)
),
tests AS (
    SELECT *, length(format('{:,}', greatest(yes, no)))::INTEGER AS width,
        sum(pow(greatest(abs(yes - expected) - if(dof = 1, 0.5, 0), 0), 2) * (1 / expected + 1 / (n - expected)))
            FILTER (dof > 0 AND expected > 0 AND expected < n) OVER (PARTITION BY var) AS chi2
    FROM cells
),
tails AS ({{exams/chi_squared_tail}})
SELECT var, level,
    if(yes > 0, printf('%4.1f (%s)', 100 * yes / n, lpad(format('{:,}', yes), width, ' ')), NULL) AS complete,
    if(no > 0, printf('%4.1f (%s)', 100 * no / n, lpad(format('{:,}', no), width, ' ')), NULL) AS missing,
    CASE WHEN row_number() OVER (PARTITION BY var ORDER BY level <> '<20' NULLS LAST, level) > 1 THEN ''
         WHEN tail < 0.001 THEN 'p < 0.001'
         ELSE printf('p = %.3f', tail)
    END AS pval
FROM tails
