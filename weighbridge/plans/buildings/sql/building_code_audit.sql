-- Stored codes that the codebook does not list.
WITH levels AS ({{buildings/codebook_levels}}),
stored AS (
    SELECT 'CENDIV' AS var_name, cendiv::VARCHAR AS raw_value FROM buildings
    UNION ALL SELECT 'PBA', pba::VARCHAR FROM buildings
    UNION ALL SELECT 'WKHRSC', wkhrsc::VARCHAR FROM buildings
    UNION ALL SELECT 'ZSQFT', zsqft::VARCHAR FROM buildings
    UNION ALL SELECT 'ZWKHRS', zwkhrs::VARCHAR FROM buildings
    UNION ALL SELECT 'ZWKHRSC', zwkhrsc::VARCHAR FROM buildings
)
SELECT var_name, raw_value, count(*) AS n
FROM stored s
WHERE NOT EXISTS (FROM levels l WHERE l.var_name = s.var_name AND l.code = TRY_CAST(trim(raw_value) AS BIGINT))
GROUP BY ALL
