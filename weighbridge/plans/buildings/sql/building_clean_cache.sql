-- Buildings whose hours were reported.
SELECT pubid, cendiv, TRY_CAST(trim(pba) AS INTEGER) AS pba, sqft, wkhrs, wkhrsc, finalwt
FROM buildings
WHERE zwkhrs = 0 AND zwkhrsc = 0
