-- Weights capped within their division, by capping and spreading until nothing changes.
WITH RECURSIVE kept AS (
    SELECT pubid, cendiv, finalwt, 3.5 * avg(finalwt) OVER (PARTITION BY cendiv) AS cap
    FROM buildings
    WHERE finalwt > 0
),
factors AS (
    SELECT DISTINCT cendiv, 1::DOUBLE AS k, 0::BIGINT AS n_capped FROM kept
    UNION ALL
    SELECT f.cendiv,
        (sum(finalwt) - sum(cap) FILTER (k * finalwt > cap)) / sum(finalwt) FILTER (k * finalwt <= cap),
        count(*) FILTER (k * finalwt > cap)
    FROM factors f JOIN kept ON f.cendiv IS NOT DISTINCT FROM kept.cendiv
    GROUP BY f.cendiv, n_capped
    HAVING count(*) FILTER (k * finalwt > cap) > n_capped
)
SELECT *, least(cap, finalwt * (SELECT max(k) FROM factors f WHERE f.cendiv IS NOT DISTINCT FROM kept.cendiv))
    AS trimmed_wt
FROM kept
