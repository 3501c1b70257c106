-- The labelled analysis file of examined persons.
WITH persons AS ({{exams/examined_persons}})
SELECT seqn AS id, floor(seqn / 10000)::BIGINT AS cohort,
    CASE riagendr WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END AS gender,
    ridageyr AS age,
    CASE WHEN ridageyr < 20 THEN '<20' WHEN ridageyr >= 20 THEN '20+' END AS under_20,
    CASE WHEN dmdeduc2 IS NOT NULL THEN dmdeduc2 WHEN ridageyr < 20 THEN 10 END AS education,
    if(has_college, 'College Graduate/Some College', 'No College/Age <20') AS college,
    ohddests AS ohx_status,
    if(is_complete, 'complete', 'missing') AS ohx
FROM persons
