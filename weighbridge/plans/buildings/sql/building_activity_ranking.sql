-- The activities of each division in order of time in use.
WITH kept AS (FROM ({{buildings/usable_buildings}}) WHERE sqft > 0),
shares AS (
    SELECT cendiv, pba, count(*) AS n,
        sum(finalwt * wkhrs / 168) / sum(finalwt) AS building_share,
        sum(finalwt * sqft * wkhrs / 168) / sum(finalwt * sqft) AS area_share
    FROM kept
    GROUP BY ALL
)
SELECT *,
    (SELECT 1 + count(*) FROM shares o
        WHERE o.cendiv = s.cendiv AND o.building_share - s.building_share > 1e-9)::INTEGER AS building_place,
    (SELECT 1 + count(*) FROM shares o
        WHERE o.cendiv = s.cendiv AND o.area_share - s.area_share > 1e-9)::INTEGER AS area_place
FROM shares s
