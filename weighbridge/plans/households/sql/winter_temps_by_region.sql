-- Weighted mean winter temperatures by region; any gap makes a mean null.
WITH core AS ({{households/household_core_clean}})
SELECT region, count(*) AS n,
    if(count(weight * temp_home) = count(*), sum(weight * temp_home) / nullif(sum(weight), 0), NULL) AS temp_home,
    if(count(weight * temp_gone) = count(*), sum(weight * temp_gone) / nullif(sum(weight), 0), NULL) AS temp_gone,
    if(count(weight * temp_night) = count(*), sum(weight * temp_night) / nullif(sum(weight), 0), NULL) AS temp_night
FROM core
GROUP BY region
