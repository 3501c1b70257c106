-- Circumference and growth at whole years of age, on straight lines between the points that are no spikes.
WITH points AS (
    SELECT tree, age, avg(circumference) AS mm
    FROM tree_readings
    WHERE tree IS NOT NULL AND circumference > 0 AND age > 0 AND age < 2000000
    GROUP BY tree, age
),
screened AS (
    FROM points
    WINDOW by_age AS (PARTITION BY tree ORDER BY age)
    QUALIFY coalesce(mm - 5 * greatest(lag(mm) OVER by_age, lead(mm) OVER by_age) <= 1e-9, true)
),
lines AS (
    SELECT *, lag(age, 1, 0) OVER by_age AS from_age, lag(mm, 1, 0) OVER by_age AS from_mm
    FROM screened
    WINDOW by_age AS (PARTITION BY tree ORDER BY age)
),
birthdays AS (
    SELECT *, unnest(generate_series(floor(from_age / 365)::INTEGER + 1, floor(age / 365)::INTEGER)) AS age_year
    FROM lines
),
sizes AS (
    SELECT tree, age_year, (from_mm + (mm - from_mm) * (365 * age_year - from_age) / (age - from_age)) / 10 AS cm
    FROM birthdays
),
growths AS (SELECT *, cm - lag(cm, 1, 0) OVER (PARTITION BY tree ORDER BY age_year) AS growth FROM sizes)
SELECT tree, age_year::INTEGER AS age_year,
    if(abs(cm) < 1e-9, 0, cm) AS circumference_cm, if(abs(growth) < 1e-9, 0, growth) AS growth_cm
FROM growths
