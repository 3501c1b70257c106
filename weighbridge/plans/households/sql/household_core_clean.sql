-- Cleaned core variables of heated homes.
SELECT doeid AS id, if(nweight >= 0, nweight, NULL) AS weight,
    CASE regionc WHEN 1 THEN 'Northeast' WHEN 2 THEN 'Midwest' WHEN 3 THEN 'South' WHEN 4 THEN 'West' END AS region,
    'Yes' AS heat_home,
    if(temphome >= 0, temphome, NULL) AS temp_home,
    if(tempgone >= 0, tempgone, NULL) AS temp_gone,
    if(tempnite >= 0, tempnite, NULL) AS temp_night
FROM households
WHERE heathome = 1
