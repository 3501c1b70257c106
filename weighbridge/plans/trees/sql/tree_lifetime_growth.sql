-- Average growth from planting to the final reading, per tree and over all trees.
WITH whole AS ({{trees/whole_readings}}),
rates AS (
    SELECT tree, age AS final_age, avg(circumference / nullif(age, 0)) AS mm_per_day, 36.5 * mm_per_day AS cm_per_year
    FROM (FROM whole QUALIFY age = max(age) OVER (PARTITION BY tree))
    GROUP BY tree, age
)
SELECT *, avg(cm_per_year) OVER () AS all_trees_cm_per_year FROM rates
