-- Number of buildings and floor area per division.
WITH kept AS (
    SELECT * REPLACE (TRY_CAST(trim(pba) AS INTEGER) AS pba)
    FROM buildings
    WHERE finalwt > 0
),
weighted AS ({{buildings/study_weights}}),
figures AS (
    SELECT cendiv, 'buildings' AS measure, repl, is_base, count(*) AS n, sum(w) AS figure FROM weighted GROUP BY ALL
    UNION ALL
    SELECT cendiv, 'floor_area', repl, is_base, count(*), sum(w * coalesce(sqft, 0)) FROM weighted GROUP BY ALL
),
errors AS (
    SELECT b.cendiv, b.measure, b.n, b.figure AS est,
        2 * sqrt(avg(pow(r.figure - b.figure, 2))) AS raw_se
    FROM figures b JOIN figures r ON b.cendiv IS NOT DISTINCT FROM r.cendiv
        AND b.measure IS NOT DISTINCT FROM r.measure
    WHERE b.is_base AND NOT r.is_base
    GROUP BY b.cendiv, b.measure, b.n, b.figure
)
SELECT cendiv, measure, n, est, if(raw_se < 1e-9 * est, 0, raw_se) AS se,
    greatest(est - 1.959963984540054 * se, 0) AS lwr, est + 1.959963984540054 * se AS upr
FROM errors
