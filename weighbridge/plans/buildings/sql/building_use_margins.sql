-- Share of the week in use per cell, per margin and overall.
WITH kept AS ({{buildings/usable_buildings}}),
weighted AS ({{buildings/study_weights}}),
figures AS (
    SELECT ['cell', 'division', 'activity', 'all'][grouping(cendiv, pba) + 1] AS level, cendiv, pba, repl, is_base,
        count(*) AS n, sum(w * wkhrs / 168) / nullif(sum(w), 0) AS figure
    FROM weighted
    GROUP BY repl, is_base, CUBE (cendiv, pba)
),
errors AS (
    SELECT b.level, b.cendiv, b.pba, b.n, b.figure AS est,
        2 * sqrt(avg(pow(r.figure - b.figure, 2))) AS raw_se,
        if(raw_se < 1e-9, 0, raw_se) AS se
    FROM figures b JOIN figures r ON b.level IS NOT DISTINCT FROM r.level
        AND b.cendiv IS NOT DISTINCT FROM r.cendiv
        AND b.pba IS NOT DISTINCT FROM r.pba
    WHERE b.is_base AND NOT r.is_base
    GROUP BY b.level, b.cendiv, b.pba, b.n, b.figure
)
SELECT level, cendiv, pba, n, est, se, est - 1.959963984540054 * se AS lwr, est + 1.959963984540054 * se AS upr
FROM errors
