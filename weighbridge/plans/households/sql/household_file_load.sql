-- The typed core variables of every accepted line.
WITH sound AS ({{households/sound_lines}}),
texts AS (
    SELECT file_name, line_no,
        nullif(nullif(fields[list_position(names, 'DOEID')], ''), 'NA') AS doeid,
        nullif(nullif(fields[list_position(names, 'REGIONC')], ''), 'NA') AS regionc,
        nullif(nullif(fields[list_position(names, 'HEATHOME')], ''), 'NA') AS heathome,
        nullif(nullif(fields[list_position(names, 'TEMPHOME')], ''), 'NA') AS temphome,
        nullif(nullif(fields[list_position(names, 'TEMPGONE')], ''), 'NA') AS tempgone,
        nullif(nullif(fields[list_position(names, 'TEMPNITE')], ''), 'NA') AS tempnite,
        nullif(nullif(fields[list_position(names, 'NWEIGHT')], ''), 'NA') AS nweight
    FROM sound
    WHERE line_no > 1
)
SELECT file_name, line_no,
    TRY_CAST(doeid AS BIGINT) AS doeid,
    TRY_CAST(regionc AS INTEGER) AS regionc,
    TRY_CAST(heathome AS INTEGER) AS heathome,
    TRY_CAST(temphome AS DOUBLE) AS temphome,
    TRY_CAST(tempgone AS DOUBLE) AS tempgone,
    TRY_CAST(tempnite AS DOUBLE) AS tempnite,
    TRY_CAST(nweight AS DOUBLE) AS nweight
FROM texts t
WHERE t.doeid IS NOT NULL
    AND (t.doeid IS NULL
        OR regexp_full_match(t.doeid, '-?[0-9]+') AND TRY_CAST(t.doeid AS BIGINT) IS NOT NULL)
    AND (t.regionc IS NULL
        OR regexp_full_match(t.regionc, '-?[0-9]+') AND TRY_CAST(t.regionc AS INTEGER) IS NOT NULL)
    AND (t.heathome IS NULL
        OR regexp_full_match(t.heathome, '-?[0-9]+') AND TRY_CAST(t.heathome AS INTEGER) IS NOT NULL)
    AND (t.temphome IS NULL
        OR regexp_full_match(t.temphome, '-?[0-9]+([.][0-9]+)?') AND isfinite(TRY_CAST(t.temphome AS DOUBLE)))
    AND (t.tempgone IS NULL
        OR regexp_full_match(t.tempgone, '-?[0-9]+([.][0-9]+)?') AND isfinite(TRY_CAST(t.tempgone AS DOUBLE)))
    AND (t.tempnite IS NULL
        OR regexp_full_match(t.tempnite, '-?[0-9]+([.][0-9]+)?') AND isfinite(TRY_CAST(t.tempnite AS DOUBLE)))
    AND (t.nweight IS NULL
        OR regexp_full_match(t.nweight, '-?[0-9]+([.][0-9]+)?') AND isfinite(TRY_CAST(t.nweight AS DOUBLE)))
