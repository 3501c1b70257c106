-- What dropping imputed records does to weight and mean hours.
WITH kept AS (
    SELECT * REPLACE (TRY_CAST(trim(pba) AS INTEGER) AS pba)
    FROM buildings
    WHERE finalwt > 0 AND wkhrs IS NOT NULL
),
weighted AS ({{buildings/study_weights}}),
figures AS (
    SELECT pba, repl, is_base, count(*) AS n, count(*) FILTER (reported) AS n_reported,
        coalesce(sum(w) FILTER (NOT reported), 0) / nullif(sum(w), 0) AS dropped_share,
        sum(w * wkhrs) / nullif(sum(w), 0) AS mean_all,
        sum(w * wkhrs) FILTER (reported) / nullif(sum(w) FILTER (reported), 0) AS mean_reported,
        mean_reported - mean_all AS figure
    FROM (SELECT *, coalesce(zwkhrs = 0 AND zsqft = 0, false) AS reported FROM weighted)
    GROUP BY pba, repl, is_base
),
errors AS (
    SELECT b.pba, b.n, b.n_reported, b.dropped_share, b.mean_all, b.mean_reported, b.figure AS est,
        2 * sqrt(avg(pow(r.figure - b.figure, 2))) AS raw_se,
        if(raw_se < 1e-9, 0, raw_se) AS se
    FROM figures b JOIN figures r ON b.pba IS NOT DISTINCT FROM r.pba
    WHERE b.is_base AND NOT r.is_base
    GROUP BY b.pba, b.n, b.n_reported, b.dropped_share, b.mean_all, b.mean_reported, b.figure
)
SELECT pba, n, n_reported, dropped_share, mean_all, mean_reported, if(abs(est) < 1e-9, 0, est) AS diff, se
FROM errors
