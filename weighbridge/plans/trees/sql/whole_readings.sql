-- Readings with a tree, an age and a circumference.
SELECT * FROM tree_readings WHERE tree IS NOT NULL AND age IS NOT NULL AND circumference IS NOT NULL
