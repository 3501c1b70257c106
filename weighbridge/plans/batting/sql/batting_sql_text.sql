-- Totals of each league and season; the average is over stints with both counts.
SELECT yearid, lgid AS league, count(*) AS n_stints, CAST(sum(hr) AS BIGINT) AS home_runs,
    sum(h) FILTER (WHERE ab IS NOT NULL) / nullif(sum(ab) FILTER (WHERE h IS NOT NULL), 0) AS batting_avg
FROM batting
GROUP BY yearid, lgid
