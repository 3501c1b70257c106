-- Reported buildings of the chosen activities that have a division, hours and a positive weight.
SELECT * REPLACE (TRY_CAST(trim(pba) AS INTEGER) AS pba)
FROM buildings
WHERE zwkhrs = 0 AND zsqft = 0 AND finalwt > 0 AND cendiv IS NOT NULL AND wkhrs IS NOT NULL
    AND TRY_CAST(trim(pba) AS INTEGER) IN (2, 4, 6, 8, 18, 23, 24, 25, 26)
