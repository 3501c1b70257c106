-- Each player's stint averages added up.
SELECT playerid, count(h / nullif(ab, 0)) AS n_averages, sum(h / nullif(ab, 0)) AS avg_total
FROM batting
GROUP BY playerid
