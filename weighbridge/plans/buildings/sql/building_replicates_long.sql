-- One row per building and replicate weight.
SELECT pubid, substr(repl, 8)::INTEGER AS repl_id, stored + 0.1 AS repl_w
FROM buildings UNPIVOT INCLUDE NULLS (stored FOR repl IN (COLUMNS('^finalwt[0-9]')))
