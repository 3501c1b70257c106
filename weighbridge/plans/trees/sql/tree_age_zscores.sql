-- Ages as standard scores against the whole table.
WITH scored AS (
    SELECT *, if(count(DISTINCT age) OVER () > 1, (age - avg(age) OVER ()) / stddev_samp(age) OVER (), NULL) AS z
    FROM tree_readings
)
SELECT reading_id, tree, age, if(abs(z) < 1e-9, 0, z) AS z_score FROM scored
