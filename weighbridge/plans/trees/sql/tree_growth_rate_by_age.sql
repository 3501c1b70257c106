-- Mean growth rate since the previous reading at each age.
WITH whole AS ({{trees/whole_readings}}),
steps AS ({{trees/reading_steps}}),
rates AS (
    SELECT age, count(*) AS n, avg(new_growth / elapsed) AS mean, stddev_samp(new_growth / elapsed) / sqrt(n) AS se
    FROM steps
    WHERE elapsed <> 0
    GROUP BY age
)
SELECT age, n, if(abs(mean) < 1e-9, 0, mean) AS avg_rate, if(se < 1e-9, 0, se) AS se FROM rates
