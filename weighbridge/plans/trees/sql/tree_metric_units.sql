-- Readings in years and centimetres.
SELECT reading_id, tree, age / 365 AS age_years, circumference / 10 AS circumference_cm FROM tree_readings
