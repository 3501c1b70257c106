-- The weight in "weighted" per cell, hours class and replicate; a missing base weight counts as 0.
SELECT cendiv, pba, wkhrsc, repl, is_base, count(*) AS n,
    if(is_base, coalesce(sum(w), 0), if(count(w) = count(*), sum(w), NULL)) AS total
FROM weighted
GROUP BY cendiv, pba, wkhrsc, repl, is_base
