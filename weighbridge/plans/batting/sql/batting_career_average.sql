-- Total hits over total at bats; a total is null if one of its counts is.
WITH careers AS (
    SELECT playerid,
        if(count(h) = count(*), CAST(sum(h) AS BIGINT), NULL) AS hits,
        if(count(ab) = count(*), CAST(sum(ab) AS BIGINT), NULL) AS at_bats
    FROM batting
    GROUP BY playerid
)
SELECT playerid, hits, at_bats, hits / nullif(at_bats, 0) AS batting_avg FROM careers
