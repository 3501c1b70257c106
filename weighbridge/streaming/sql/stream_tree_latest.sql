-- Each tree's last reading and growth step once all readings have arrived.
WITH whole AS ({{trees/whole_readings}}),
steps AS ({{trees/reading_steps}})
SELECT tree, count(*) OVER (PARTITION BY tree) AS n, reading_id, age, circumference, new_growth, elapsed
FROM steps
QUALIFY row_number() OVER (PARTITION BY tree ORDER BY age DESC, reading_id DESC) = 1
