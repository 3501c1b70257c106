-- Every line with its unquoted fields, which are null if it is empty or its quoting is broken.
SELECT *,
    if(line_text <> '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+'),
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)],
        NULL) AS fields
FROM household_lines
