-- Weighted line of weekly hours on log floor area per activity.
WITH kept AS (FROM ({{buildings/usable_buildings}}) WHERE sqft > 0),
weighted AS (
    SELECT *, repl = 'finalwt' AS is_base, greatest(stored, 0) AS w
    FROM kept UNPIVOT INCLUDE NULLS (stored FOR repl IN (COLUMNS('^finalwt')))
),
centred AS (
    SELECT *,
        sum(w * ln(sqft)) OVER fit / nullif(sum(w) OVER fit, 0) AS mean_x,
        sum(w * wkhrs) OVER fit / nullif(sum(w) OVER fit, 0) AS mean_y
    FROM weighted
    WINDOW fit AS (PARTITION BY pba, repl)
),
figures AS (
    SELECT pba, repl, is_base, count(*) AS n,
        if(count(DISTINCT sqft) FILTER (w > 0) > 1,
            sum(w * (ln(sqft) - mean_x) * (wkhrs - mean_y)) / sum(w * pow(ln(sqft) - mean_x, 2)), NULL) AS figure,
        max(mean_y) - figure * max(mean_x) AS intercept
    FROM centred
    GROUP BY pba, repl, is_base
),
errors AS (
    SELECT b.pba, b.n, b.intercept, b.figure AS est,
        2 * sqrt(avg(pow(r.figure - b.figure, 2))) AS raw_se,
        if(raw_se < 1e-9, 0, raw_se) AS se
    FROM figures b JOIN figures r ON b.pba IS NOT DISTINCT FROM r.pba
    WHERE b.is_base AND NOT r.is_base
    GROUP BY b.pba, b.n, b.intercept, b.figure
)
SELECT pba, n, if(abs(intercept) < 1e-9, 0, intercept) AS intercept, if(abs(est) < 1e-9, 0, est) AS slope, se,
    slope - 1.959963984540054 * se AS lwr, slope + 1.959963984540054 * se AS upr
FROM errors
