-- Share of the week in use as text, activities down and divisions across.
WITH bounded AS ({{buildings/building_use_report}}),
texts AS ({{buildings/interval_texts}})
SELECT basis, pba, activity,
    max(text) FILTER (cendiv = 1) AS div_1,
    max(text) FILTER (cendiv = 2) AS div_2,
    max(text) FILTER (cendiv = 3) AS div_3,
    max(text) FILTER (cendiv = 4) AS div_4,
    max(text) FILTER (cendiv = 5) AS div_5,
    max(text) FILTER (cendiv = 6) AS div_6,
    max(text) FILTER (cendiv = 7) AS div_7,
    max(text) FILTER (cendiv = 8) AS div_8,
    max(text) FILTER (cendiv = 9) AS div_9
FROM texts
GROUP BY ALL
