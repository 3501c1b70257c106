-- Mean weekly hours and hours-class shares, per building and per floor area.
WITH kept AS ({{buildings/reported_hours_and_class}}),
weighted AS ({{buildings/report_weights}}),
based AS ({{buildings/both_bases}}),
totals AS (
    SELECT basis, cendiv, pba, wkhrsc, repl, is_base,
        if(is_base AND basis = 'building', coalesce(sum(w), 0), if(count(w) = count(*), sum(w), NULL)) AS total
    FROM based
    GROUP BY basis, cendiv, pba, wkhrsc, repl, is_base
),
figures AS (
    SELECT basis, 'share' AS measure, cendiv, pba, wkhrsc, repl, is_base,
        if(count(total) OVER cell = count(*) OVER cell, total / nullif(sum(total) OVER cell, 0), NULL) AS figure
    FROM totals
    WINDOW cell AS (PARTITION BY basis, cendiv, pba, repl)
    UNION ALL
    SELECT basis, 'mean', cendiv, pba, NULL, repl, is_base,
        if(count(w * wkhrs) = count(*), sum(w * wkhrs) / nullif(sum(w), 0), NULL)
    FROM based
    GROUP BY basis, cendiv, pba, repl, is_base
),
errors AS (
    SELECT b.basis, b.measure, b.cendiv, b.pba, b.wkhrsc, b.figure AS est,
        if(count(r.figure) = count(*), 2 * sqrt(avg(pow(r.figure - b.figure, 2))), NULL) AS raw_se,
        if(raw_se < 1e-9, 0, raw_se) AS se
    FROM figures b JOIN figures r ON b.basis IS NOT DISTINCT FROM r.basis
        AND b.measure IS NOT DISTINCT FROM r.measure
        AND b.cendiv IS NOT DISTINCT FROM r.cendiv
        AND b.pba IS NOT DISTINCT FROM r.pba
        AND b.wkhrsc IS NOT DISTINCT FROM r.wkhrsc
    WHERE b.is_base AND NOT r.is_base
    GROUP BY b.basis, b.measure, b.cendiv, b.pba, b.wkhrsc, b.figure
)
SELECT basis, measure, cendiv, pba, wkhrsc, est, se,
    if(measure = 'share' AND lwr < 0, 0, lwr) AS lwr,
    if(measure = 'share' AND upr > 1, 1, upr) AS upr
FROM (SELECT *, est - 1.959963984540054 * se AS lwr, est + 1.959963984540054 * se AS upr FROM errors)
