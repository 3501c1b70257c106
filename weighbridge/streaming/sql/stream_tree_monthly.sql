-- Monthly mean circumference over distinct readings once all have arrived.
WITH months AS (
    SELECT date_trunc('month', measured_at)::DATE AS month_start, count(*) AS n, avg(circumference) AS mean_mm,
        stddev_samp(circumference) / sqrt(n) AS se
    FROM (SELECT DISTINCT tree, circumference, measured_at FROM tree_readings)
    WHERE tree IS NOT NULL AND circumference IS NOT NULL AND measured_at IS NOT NULL
    GROUP BY month_start
)
SELECT month_start, n, mean_mm, if(se < 1e-9, 0, se) AS se FROM months
