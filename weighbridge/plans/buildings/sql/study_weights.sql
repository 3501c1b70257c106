-- The buildings of "kept" once per weight column, a missing weight counting as 0.
SELECT *, repl = 'finalwt' AS is_base, coalesce(stored, 0) AS w
FROM kept UNPIVOT INCLUDE NULLS (stored FOR repl IN (COLUMNS('^finalwt')))
