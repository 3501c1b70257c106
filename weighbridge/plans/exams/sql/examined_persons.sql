-- Each examined person once, with the status of their dental exam.
SELECT *, coalesce(ohddests = 1, false) AS is_complete, coalesce(dmdeduc2 IN (4, 5), false) AS has_college
FROM respondents LEFT JOIN (SELECT DISTINCT seqn, ohddests FROM dental_exams) USING (seqn)
WHERE ridstatr = 2
