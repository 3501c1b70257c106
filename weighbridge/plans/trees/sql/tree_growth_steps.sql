-- Growth and elapsed time between consecutive readings.
WITH whole AS ({{trees/whole_readings}}),
steps AS ({{trees/reading_steps}})
SELECT reading_id, tree, age, new_growth, elapsed, new_growth / nullif(elapsed, 0) AS rate FROM steps
