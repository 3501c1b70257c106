-- Buildings of the chosen activities whose hours and floor area were reported.
SELECT * REPLACE (TRY_CAST(trim(pba) AS INTEGER) AS pba)
FROM buildings
WHERE zwkhrs = 0 AND zsqft = 0
    AND TRY_CAST(trim(pba) AS INTEGER) IN (2, 4, 6, 8, 18, 23, 24, 25, 26)
