-- Variable, code and label of every codebook line.
WITH lines AS (
    SELECT var_name, line_no::INTEGER AS line_no,
        trim(replace(split_part(line, ' = ', 1), '''', '')) AS code,
        replace(substr(line, strpos(line, ' = ') + 3), '''', '') AS label
    FROM codebook, unnest(string_split(format_codes, chr(13) || chr(10))) WITH ORDINALITY AS cell(line, line_no)
    WHERE contains(line, ' = ')
)
SELECT * REPLACE (TRY_CAST(regexp_extract(code, '^-?[0-9]+([.][0-9]+)?$') AS DOUBLE) AS code) FROM lines
