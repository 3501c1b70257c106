-- Share of the week in use per floor area less that per building.
WITH kept AS (FROM ({{buildings/usable_buildings}}) WHERE sqft > 0),
weighted AS ({{buildings/study_weights}}),
figures AS (
    SELECT pba, repl, is_base, count(*) AS n,
        sum(w * wkhrs / 168) / nullif(sum(w), 0) AS building_share,
        sum(w * sqft * wkhrs / 168) / nullif(sum(w * sqft), 0) AS area_share,
        area_share - building_share AS figure
    FROM weighted
    GROUP BY pba, repl, is_base
),
errors AS (
    SELECT b.pba, b.n, b.building_share, b.area_share, b.figure AS est,
        2 * sqrt(avg(pow(r.figure - b.figure, 2))) AS raw_se,
        if(raw_se < 1e-9, 0, raw_se) AS se
    FROM figures b JOIN figures r ON b.pba IS NOT DISTINCT FROM r.pba
    WHERE b.is_base AND NOT r.is_base
    GROUP BY b.pba, b.n, b.building_share, b.area_share, b.figure
)
SELECT pba, n, building_share, area_share, if(abs(est) < 1e-9, 0, est) AS diff, se,
    diff - 1.959963984540054 * se AS lwr, diff + 1.959963984540054 * se AS upr
FROM errors
