-- Each home's latest record over all deliveries.
WITH sound AS ({{households/sound_lines}}),
records AS (
    SELECT *, TRY_CAST(regexp_extract(fields[list_position(names, 'DOEID')], '^[0-9]{1,18}$') AS BIGINT) AS doeid
    FROM sound
    WHERE line_no > 1
)
SELECT doeid, file_name, line_no, count(*) OVER (PARTITION BY doeid) AS n_versions,
    TRY_CAST(regexp_extract(fields[list_position(names, 'TEMPHOME')], '^-?[0-9]+([.][0-9]+)?$') AS DOUBLE) AS temphome,
    TRY_CAST(regexp_extract(fields[list_position(names, 'NWEIGHT')], '^-?[0-9]+([.][0-9]+)?$') AS DOUBLE) AS nweight
FROM records
WHERE doeid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doeid ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
