-- Total weight and mean weekly hours of each cell under each replicate.
WITH kept AS ({{buildings/reported_hours_and_class}}),
weighted AS ({{buildings/report_weights}})
SELECT cendiv, pba, substr(repl, 8)::INTEGER AS repl_id,
    if(count(w) = count(*), sum(w), NULL) AS total_weight,
    if(count(w * wkhrs) = count(*), sum(w * wkhrs) / nullif(sum(w), 0), NULL) AS mean_hours,
    if(count(w * sqft * wkhrs) = count(*), sum(w * sqft * wkhrs) / nullif(sum(w * sqft), 0), NULL) AS area_mean_hours
FROM weighted
WHERE NOT is_base
GROUP BY ALL
