-- Seasons with 20 home runs and 20 stolen bases once all stints are posted.
SELECT playerid, yearid, sum(b.hr)::BIGINT AS hr, sum(b.sb)::BIGINT AS sb
FROM batting b
WHERE yearid > 1999 AND playerid IS NOT NULL
GROUP BY playerid, yearid
HAVING sum(b.hr) >= 20 AND sum(b.sb) >= 20
