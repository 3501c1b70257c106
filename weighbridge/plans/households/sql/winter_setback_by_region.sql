-- How far heated homes turn the temperature down.
WITH heated AS (
    SELECT * FROM households WHERE heathome = 1 AND nweight > 0 AND temphome >= 0
),
kept AS (
    SELECT *, 'gone' AS setback, temphome - tempgone AS degrees FROM heated WHERE tempgone >= 0
    UNION ALL
    SELECT *, 'night', temphome - tempnite FROM heated WHERE tempnite >= 0
),
weighted AS ({{households/household_weights}}),
figures AS (
    SELECT regionc, setback, repl, is_base, count(*) AS n, sum(w * degrees) / nullif(sum(w), 0) AS figure
    FROM weighted
    GROUP BY ALL
),
errors AS (
    SELECT b.regionc, b.setback, b.n, b.figure AS est,
        2 * sqrt(avg(pow(r.figure - b.figure, 2))) AS raw_se,
        if(raw_se < 1e-9, 0, raw_se) AS se
    FROM figures b JOIN figures r ON b.regionc IS NOT DISTINCT FROM r.regionc
        AND b.setback IS NOT DISTINCT FROM r.setback
    WHERE b.is_base AND NOT r.is_base
    GROUP BY b.regionc, b.setback, b.n, b.figure
)
SELECT regionc, setback, n, est, se, est - 1.959963984540054 * se AS lwr, est + 1.959963984540054 * se AS upr
FROM (SELECT * REPLACE (if(abs(est) < 1e-9, 0, est) AS est) FROM errors)
