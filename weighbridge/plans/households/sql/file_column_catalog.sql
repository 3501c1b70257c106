-- Every file's column names with their positions.
WITH split AS ({{households/split_lines}})
SELECT file_name, col_no::INTEGER AS col_no, col_name, regexp_matches(col_name, 'DOEID|BRR') AS selected
FROM split, unnest(fields) WITH ORDINALITY AS header(col_name, col_no)
WHERE line_no = 1
