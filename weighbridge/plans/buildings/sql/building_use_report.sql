-- Share of the week in use, per building and per floor area, with replicate intervals.
WITH kept AS ({{buildings/reported_hours_and_area}}),
weighted AS ({{buildings/report_weights}}),
based AS ({{buildings/both_bases}}),
figures AS (
    SELECT basis, cendiv, pba, repl, is_base, count(*) AS n,
        if(count(w * wkhrs) = count(*), sum(w * wkhrs / 168) / nullif(sum(w), 0), NULL) AS figure
    FROM based
    GROUP BY ALL
),
errors AS (
    SELECT b.basis, b.cendiv, b.pba, b.n, b.figure AS est,
        if(count(r.figure) = count(*), 2 * sqrt(avg(pow(r.figure - b.figure, 2))), NULL) AS raw_se,
        if(raw_se < 1e-9, 0, raw_se) AS se
    FROM figures b JOIN figures r ON b.basis IS NOT DISTINCT FROM r.basis
        AND b.cendiv IS NOT DISTINCT FROM r.cendiv
        AND b.pba IS NOT DISTINCT FROM r.pba
    WHERE b.is_base AND NOT r.is_base
    GROUP BY b.basis, b.cendiv, b.pba, b.n, b.figure
),
levels AS ({{buildings/codebook_levels}})
SELECT basis, cendiv, pba,
    (SELECT arg_min(label, line_no) FROM levels WHERE var_name = 'CENDIV' AND code = cendiv) AS division,
    (SELECT arg_min(label, line_no) FROM levels WHERE var_name = 'PBA' AND code = pba) AS activity,
    n, est, se, est - 1.959963984540054 * se AS lwr, est + 1.959963984540054 * se AS upr
FROM errors
