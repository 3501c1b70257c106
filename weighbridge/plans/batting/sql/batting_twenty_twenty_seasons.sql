-- Players per season since 2000 with 20 home runs and 20 stolen bases.
WITH seasons AS (
    SELECT playerid, yearid, sum(hr) AS home_runs, sum(sb) AS stolen_bases
    FROM batting
    WHERE yearid > 1999 AND playerid IS NOT NULL
    GROUP BY playerid, yearid
)
SELECT yearid, count(*) AS n FROM seasons WHERE home_runs >= 20 AND stolen_bases >= 20 GROUP BY yearid
