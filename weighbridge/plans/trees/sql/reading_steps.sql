-- The readings of "whole" with their growth and time since the previous one.
SELECT *,
    circumference - lag(circumference, 1, 0) OVER series AS new_growth,
    age - lag(age, 1, 0) OVER series AS elapsed
FROM whole
WINDOW series AS (PARTITION BY tree ORDER BY age, reading_id)
