-- Rows per season, and those that name their player.
SELECT yearid, count(*) AS n_rows, count(playerid) AS n_named FROM batting GROUP BY yearid
