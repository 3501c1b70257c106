-- Weighted median of weekly hours per activity, with its replicate error.
WITH kept AS ({{buildings/usable_buildings}}),
weighted AS ({{buildings/study_weights}}),
cumulative AS (
    SELECT pba, repl, is_base, wkhrs, count(*) AS n,
        sum(sum(w)) OVER (PARTITION BY pba, repl ORDER BY wkhrs) / nullif(sum(sum(w)) OVER (PARTITION BY pba, repl), 0)
            AS share
    FROM weighted
    GROUP BY pba, repl, is_base, wkhrs
),
figures AS (
    SELECT pba, repl, is_base, sum(n)::BIGINT AS n, min(wkhrs) FILTER (share >= 0.5 - 1e-9) AS figure
    FROM cumulative
    GROUP BY ALL
),
errors AS (
    SELECT b.pba, b.n, b.figure AS est,
        2 * sqrt(avg(pow(r.figure - b.figure, 2))) AS raw_se,
        if(raw_se < 1e-9, 0, raw_se) AS se
    FROM figures b JOIN figures r ON b.pba IS NOT DISTINCT FROM r.pba
    WHERE b.is_base AND NOT r.is_base
    GROUP BY b.pba, b.n, b.figure
)
SELECT pba, n, est AS median_hours, se FROM errors
