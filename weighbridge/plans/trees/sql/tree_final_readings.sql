-- Each tree's readings at its greatest age.
SELECT reading_id, tree, age, circumference
FROM tree_readings
WHERE tree IS NOT NULL
QUALIFY age = max(age) OVER (PARTITION BY tree)
