-- The body of the recursive table "raked": the weights of "start" after each of 50 alternating scalings.
SELECT 0 AS step, repl, id, division, rurality, w,
    (SELECT sum(t.w) FROM homes t WHERE t.survey_year = 2015 AND t.division = s.division) AS division_target,
    (SELECT sum(t.w) FROM homes t WHERE t.survey_year = 2015 AND t.rurality = s.rurality) AS rurality_target
FROM start s
UNION ALL
SELECT step + 1, repl, id, division, rurality,
    w * coalesce(
        if(step % 2 = 0, division_target, rurality_target)
            / nullif(sum(w) OVER (PARTITION BY repl, if(step % 2 = 0, division, rurality)), 0),
        1),
    division_target, rurality_target
FROM raked
WHERE step < 50
