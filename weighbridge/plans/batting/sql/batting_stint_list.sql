-- Every stint with its player, season and league.
SELECT playerid, yearid, lgid AS league, stint FROM batting
