-- Reported buildings of the chosen activities, with labels for their codes.
WITH kept AS ({{buildings/reported_hours_and_area}}),
levels AS ({{buildings/codebook_levels}})
SELECT pubid,
    cendiv, (SELECT arg_min(label, line_no) FROM levels WHERE var_name = 'CENDIV' AND code = cendiv) AS division,
    pba, (SELECT arg_min(label, line_no) FROM levels WHERE var_name = 'PBA' AND code = pba) AS activity,
    wkhrsc, (SELECT arg_min(label, line_no) FROM levels WHERE var_name = 'WKHRSC' AND code = wkhrsc) AS hours_class,
    sqft, wkhrs / 168 AS week_share, finalwt
FROM kept
