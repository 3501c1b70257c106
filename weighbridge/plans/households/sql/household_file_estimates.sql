-- Mean winter temperatures per delivered file and region, with errors from each file's own replicates.
WITH sound AS ({{households/sound_lines}}),
numbered AS (
    SELECT file_name, names, [TRY_CAST(regexp_extract(f, '^[0-9]+([.][0-9]+)?$') AS DOUBLE) FOR f IN fields] AS numbers
    FROM sound
    WHERE line_no > 1
),
heated AS (
    SELECT *, numbers[list_position(names, 'REGIONC')] AS code, unnest(['TEMPHOME', 'TEMPGONE', 'TEMPNITE']) AS variable
    FROM numbered
    WHERE numbers[list_position(names, 'HEATHOME')] = 1 AND numbers[list_position(names, 'NWEIGHT')] > 0
),
weighted AS (
    SELECT file_name, if(code IN (1, 2, 3, 4), code, NULL)::INTEGER AS regionc, variable,
        numbers[list_position(names, variable)] AS degrees,
        unnest([{'repl': name, 'w': coalesce(numbers[list_position(names, name)], 0)}
            FOR name IN list_distinct(names) IF regexp_full_match(name, 'NWEIGHT|BRRWT[0-9]+')], recursive := true)
    FROM heated
),
figures AS (
    SELECT file_name, regionc, variable, repl, count(*) AS n, sum(w * degrees) / nullif(sum(w), 0) AS figure
    FROM weighted
    WHERE degrees IS NOT NULL
    GROUP BY ALL
),
errors AS (
    SELECT b.file_name, b.regionc, b.variable, b.n, count(r.figure) AS n_repl, b.figure AS est,
        2 * sqrt(avg(pow(r.figure - b.figure, 2))) AS raw_se,
        if(raw_se < 1e-9, 0, raw_se) AS se
    FROM figures b LEFT JOIN figures r ON b.file_name = r.file_name AND b.regionc IS NOT DISTINCT FROM r.regionc
        AND b.variable = r.variable AND r.repl <> 'NWEIGHT'
    WHERE b.repl = 'NWEIGHT'
    GROUP BY b.file_name, b.regionc, b.variable, b.n, b.figure
)
SELECT file_name, regionc, variable, n, n_repl, est, se,
    est - 1.959963984540054 * se AS lwr, est + 1.959963984540054 * se AS upr
FROM errors
