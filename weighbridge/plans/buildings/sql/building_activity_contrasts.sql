-- Differences in time in use between the activities of a division.
WITH kept AS ({{buildings/usable_buildings}}),
weighted AS ({{buildings/study_weights}}),
means AS (
    SELECT cendiv, pba, repl, is_base, sum(w * wkhrs / 168) / nullif(sum(w), 0) AS mean
    FROM weighted
    GROUP BY ALL
),
figures AS (
    SELECT cendiv, a.pba AS pba_a, b.pba AS pba_b, is_base, b.mean - a.mean AS figure
    FROM means a JOIN means b USING (cendiv, repl, is_base)
    WHERE a.pba < b.pba
),
errors AS (
    SELECT b.cendiv, b.pba_a, b.pba_b, b.figure AS est,
        2 * sqrt(avg(pow(r.figure - b.figure, 2))) AS raw_se,
        if(raw_se < 1e-9, 0, raw_se) AS se
    FROM figures b JOIN figures r ON b.cendiv IS NOT DISTINCT FROM r.cendiv
        AND b.pba_a IS NOT DISTINCT FROM r.pba_a
        AND b.pba_b IS NOT DISTINCT FROM r.pba_b
    WHERE b.is_base AND NOT r.is_base
    GROUP BY b.cendiv, b.pba_a, b.pba_b, b.figure
)
SELECT cendiv, pba_a, pba_b, if(abs(est) < 1e-9, 0, est) AS diff, se,
    diff - 1.959963984540054 * se AS lwr, diff + 1.959963984540054 * se AS upr
FROM errors
