-- The 2009 weights after 25 sweeps of raking to 2015's totals.
WITH RECURSIVE homes AS (
    SELECT * FROM home_waves WHERE w > 0 AND division IS NOT NULL AND rurality IS NOT NULL
),
start AS (
    SELECT NULL::INTEGER AS repl, id, division, rurality, w FROM homes WHERE survey_year = 2009
),
raked AS ({{homes/raking_steps}})
SELECT id, start.division, start.rurality, start.w, raked.w AS raked_w
FROM start JOIN raked USING (id)
WHERE step = 50
