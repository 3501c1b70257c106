-- The id and replicate weight fields of every sound line.
WITH sound AS ({{households/sound_lines}})
SELECT file_name, line_no, list_where(fields, [regexp_matches(name, 'DOEID|BRR') FOR name IN names]) AS kept_fields
FROM sound
WHERE len(kept_fields) > 0
