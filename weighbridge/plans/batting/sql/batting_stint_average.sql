-- Hits per at bat in every stint.
SELECT playerid, yearid, lgid AS league, h / nullif(ab, 0) AS batting_avg FROM batting
