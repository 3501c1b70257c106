-- Each home, and whether it lacks replicate weights.
SELECT *, NOT EXISTS (FROM home_replicates r WHERE r.id = h.id AND r.survey_year = h.survey_year) AS unmatched
FROM home_waves h
