-- Urban and rural internet access per division, and their gap.
WITH kept AS (
    SELECT * FROM households WHERE division IS NOT NULL AND nweight > 0 AND internet IN (0, 1) AND uatyp IN ('U', 'R')
),
weighted AS ({{households/household_weights}}),
sides AS (
    SELECT division, repl, is_base,
        count(*) FILTER (uatyp = 'U') AS n_urban, count(*) FILTER (uatyp = 'R') AS n_rural,
        sum(w * internet) FILTER (uatyp = 'U') / nullif(sum(w) FILTER (uatyp = 'U'), 0) AS urban,
        sum(w * internet) FILTER (uatyp = 'R') / nullif(sum(w) FILTER (uatyp = 'R'), 0) AS rural
    FROM weighted
    GROUP BY ALL
),
figures AS (
    SELECT division, is_base, 'urban' AS rurality, n_urban AS n, urban AS figure FROM sides
    UNION ALL SELECT division, is_base, 'rural', n_rural, rural FROM sides
    UNION ALL SELECT division, is_base, 'diff', n_urban + n_rural, urban - rural FROM sides
),
errors AS (
    SELECT b.division, b.rurality, b.n, b.figure AS est,
        2 * sqrt(avg(pow(r.figure - b.figure, 2))) AS raw_se,
        if(raw_se < 1e-9, 0, raw_se) AS se
    FROM figures b JOIN figures r ON b.division IS NOT DISTINCT FROM r.division
        AND b.rurality IS NOT DISTINCT FROM r.rurality
    WHERE b.is_base AND NOT r.is_base
    GROUP BY b.division, b.rurality, b.n, b.figure
)
SELECT division, rurality, n, est, se, est - 1.959963984540054 * se AS lwr, est + 1.959963984540054 * se AS upr
FROM (SELECT * REPLACE (if(abs(est) < 1e-9, 0, est) AS est) FROM errors)
