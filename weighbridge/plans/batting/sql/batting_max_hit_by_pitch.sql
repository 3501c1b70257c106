-- The most times hit by a pitch in one stint.
SELECT max(hbp) AS max_hbp FROM batting
