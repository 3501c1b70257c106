-- Circumferences as standard scores against the readings at the same age.
WITH scored AS (
    SELECT *,
        if(age IS NOT NULL AND count(DISTINCT circumference) OVER peers > 1,
            (circumference - avg(circumference) OVER peers) / stddev_samp(circumference) OVER peers, NULL) AS z
    FROM tree_readings
    WINDOW peers AS (PARTITION BY age)
)
SELECT reading_id, tree, age, circumference, if(abs(z) < 1e-9, 0, z) AS z_score FROM scored
