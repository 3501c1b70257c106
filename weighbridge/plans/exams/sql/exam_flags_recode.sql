-- Numeric analysis flags of examined persons.
WITH persons AS ({{exams/examined_persons}})
SELECT seqn AS id, riagendr AS gender, ridageyr AS age, (ridageyr < 20)::INTEGER AS under_20,
    has_college::INTEGER AS college, coalesce(ohddests, 0) AS ohx_status,
    if(is_complete, 'complete', 'incomplete') AS ohx
FROM persons
