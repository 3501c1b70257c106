-- Examined persons by age group, gender, education and exam status.
WITH persons AS ({{exams/examined_persons}})
SELECT (ridageyr < 20)::INTEGER AS under_20, riagendr AS gender, has_college::INTEGER AS college,
    count(*) FILTER (coalesce(ohddests, 0) = 0) AS status_0,
    count(*) FILTER (ohddests = 1) AS status_1,
    count(*) FILTER (ohddests = 2) AS status_2,
    count(*) FILTER (ohddests = 3) AS status_3,
    count(*) FILTER (ohddests NOT BETWEEN 0 AND 3) AS status_other
FROM persons
GROUP BY ALL
