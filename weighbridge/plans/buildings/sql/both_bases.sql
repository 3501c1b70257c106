-- The rows of "weighted" per building and again per floor area.
SELECT 'building' AS basis, * FROM weighted
UNION ALL
SELECT 'area', * REPLACE (w * sqft AS w) FROM weighted
