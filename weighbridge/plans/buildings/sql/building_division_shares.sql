-- Share of each division's buildings by activity and hours class.
WITH kept AS ({{buildings/reported_hours_and_class}}),
weighted AS ({{buildings/report_weights}}),
totals AS ({{buildings/class_totals}}),
figures AS (
    SELECT *, if(count(total) OVER parent = count(*) OVER parent, total / nullif(sum(total) OVER parent, 0), NULL)
        AS figure
    FROM totals
    WINDOW parent AS (PARTITION BY cendiv, repl)
),
errors AS (
    SELECT b.cendiv, b.pba, b.wkhrsc, b.n, b.figure AS est,
        if(count(r.figure) = count(*), 2 * sqrt(avg(pow(r.figure - b.figure, 2))), NULL) AS raw_se,
        if(raw_se < 1e-9, 0, raw_se) AS se
    FROM figures b JOIN figures r ON b.cendiv IS NOT DISTINCT FROM r.cendiv
        AND b.pba IS NOT DISTINCT FROM r.pba
        AND b.wkhrsc IS NOT DISTINCT FROM r.wkhrsc
    WHERE b.is_base AND NOT r.is_base
    GROUP BY b.cendiv, b.pba, b.wkhrsc, b.n, b.figure
)
SELECT cendiv, pba, wkhrsc, n, est, se,
    if(est - 1.959963984540054 * se < 0, 0, est - 1.959963984540054 * se) AS lwr,
    if(est + 1.959963984540054 * se > 1, 1, est + 1.959963984540054 * se) AS upr
FROM errors
