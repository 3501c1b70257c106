-- Accepted and rejected lines per file once all lines have arrived.
WITH sound AS ({{households/sound_lines}}),
accepted AS (
    SELECT * FROM sound WHERE line_no <> 1 AND regexp_full_match(fields[list_position(names, 'DOEID')], '[0-9]{1,18}')
)
SELECT file_name, count(*) FILTER (line_no <> 1) AS n_lines, count(accepted.fields) AS n_accepted,
    n_lines - n_accepted AS n_rejected
FROM household_lines LEFT JOIN accepted USING (file_name, line_no)
GROUP BY file_name
