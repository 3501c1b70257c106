-- Times hit by a pitch in every stint of 2016.
SELECT playerid, hbp FROM batting WHERE yearid = 2016
