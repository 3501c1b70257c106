-- Share of the week in use once all buildings have arrived.
WITH kept AS ({{buildings/reported_hours_and_area}}),
weighted AS ({{buildings/report_weights}}),
figures AS (
    SELECT cendiv, pba, repl, is_base, count(*) AS n,
        if(count(w * wkhrs) = count(*), sum(w * wkhrs / 168) / nullif(sum(w), 0), NULL) AS figure
    FROM weighted
    GROUP BY ALL
),
errors AS (
    SELECT b.cendiv, b.pba, b.n, b.figure AS est,
        if(count(r.figure) = count(*), 2 * sqrt(avg(pow(r.figure - b.figure, 2))), NULL) AS raw_se,
        if(raw_se < 1e-9, 0, raw_se) AS se
    FROM figures b JOIN figures r ON b.cendiv IS NOT DISTINCT FROM r.cendiv
        AND b.pba IS NOT DISTINCT FROM r.pba
    WHERE b.is_base AND NOT r.is_base
    GROUP BY b.cendiv, b.pba, b.n, b.figure
)
SELECT cendiv, pba, n, est, se, est - 1.959963984540054 * se AS lwr, est + 1.959963984540054 * se AS upr
FROM errors
