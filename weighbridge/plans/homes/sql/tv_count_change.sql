-- Change from 2009 to 2015 in the mean number of televisions.
WITH errors AS ({{homes/tv_count_by_wave}}),
changes AS (
    SELECT a.division, a.rurality, (b.est - a.est) AS gap, sqrt(a.se * a.se + b.se * b.se) AS se
    FROM errors a JOIN errors b ON a.division IS NOT DISTINCT FROM b.division
        AND a.rurality IS NOT DISTINCT FROM b.rurality
    WHERE a.survey_year = 2009 AND b.survey_year = 2015
)
SELECT division, rurality, if(abs(gap) < 1e-9, 0, gap) AS diff, se,
    diff - 1.959963984540054 * se AS lwr, diff + 1.959963984540054 * se AS upr
FROM changes
