-- Exam completion by age group and education once all persons and exams have arrived.
SELECT ridageyr < 20 AS under_20, coalesce(dmdeduc2 IN (4, 5), false) AS college,
    count(*) FILTER (ohddests = 1) AS n_complete,
    count(*) - n_complete AS n_missing,
    100 * n_complete / count(*) AS pct_complete
FROM respondents LEFT JOIN (SELECT DISTINCT seqn, ohddests FROM dental_exams) USING (seqn)
WHERE ridstatr = 2
GROUP BY 1, 2
