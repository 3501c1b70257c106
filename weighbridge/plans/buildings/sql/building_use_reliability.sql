-- Effective sample size and relative error of each cell's share of the week in use.
WITH kept AS ({{buildings/usable_buildings}}),
weighted AS ({{buildings/study_weights}}),
figures AS (
    SELECT cendiv, pba, repl, is_base, count(*) AS n, pow(sum(w), 2) / sum(w * w) AS effective_n,
        sum(w * wkhrs / 168) / nullif(sum(w), 0) AS figure
    FROM weighted
    GROUP BY ALL
),
errors AS (
    SELECT b.cendiv, b.pba, b.n, b.effective_n, b.figure AS est,
        2 * sqrt(avg(pow(r.figure - b.figure, 2))) AS raw_se,
        if(raw_se < 1e-9, 0, raw_se) AS se
    FROM figures b JOIN figures r ON b.cendiv IS NOT DISTINCT FROM r.cendiv
        AND b.pba IS NOT DISTINCT FROM r.pba
    WHERE b.is_base AND NOT r.is_base
    GROUP BY b.cendiv, b.pba, b.n, b.effective_n, b.figure
)
SELECT cendiv, pba, n, effective_n, est, se, se / nullif(abs(est), 0) AS rse,
    coalesce(n >= 20 AND rse <= 0.5, false) AS publishable
FROM errors
