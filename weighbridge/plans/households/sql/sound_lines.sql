-- The lines that have as many fields as their file's header, with that header's names.
WITH split AS ({{households/split_lines}})
SELECT line.*, header.fields AS names
FROM split line JOIN split header ON line.file_name = header.file_name AND header.line_no = 1
WHERE len(line.fields) = len(header.fields)
