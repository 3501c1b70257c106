-- Each home with its year's replicate weights as a list.
SELECT id, survey_year, h.w, coalesce(list(r.w ORDER BY repl) FILTER (repl IS NOT NULL), []) AS weights
FROM home_waves h
LEFT JOIN (SELECT DISTINCT survey_year, repl FROM home_replicates) USING (survey_year)
LEFT JOIN home_replicates r USING (id, survey_year, repl)
GROUP BY ALL
