-- Players with more than 400 home runs since 2000, highest first.
SELECT playerid, CAST(sum(b.hr) AS BIGINT) AS hr
FROM batting b
WHERE yearid > 1999
GROUP BY playerid
HAVING sum(b.hr) > 400
ORDER BY 2 DESC
