-- The buildings of "kept" once per weight column, with 0.1 added to replicate weights.
SELECT *, repl = 'finalwt' AS is_base, stored + if(repl = 'finalwt', 0, 0.1) AS w
FROM kept UNPIVOT INCLUDE NULLS (stored FOR repl IN (COLUMNS('^finalwt')))
