-- Weighted mean temperature by setting and region, under both rules for gaps.
WITH core AS ({{households/household_core_clean}}),
means AS (
    SELECT temp_type, region, count(*) AS n, count(degrees * weight) AS n_known,
        sum(degrees * weight) / nullif(sum(weight) FILTER (degrees IS NOT NULL), 0) AS temp_known
    FROM core
    UNPIVOT INCLUDE NULLS (degrees FOR temp_type IN (temp_home AS 'home', temp_gone AS 'gone', temp_night AS 'night'))
    GROUP BY ALL
)
SELECT temp_type, region, n, n_known, if(n_known = n, temp_known, NULL) AS temp_strict, temp_known FROM means
