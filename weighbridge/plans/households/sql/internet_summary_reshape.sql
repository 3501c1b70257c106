-- The published summary with one row per area and rurality.
SELECT division, 'diff' AS rurality, p_intdiff AS est, p_intdiff_lwr AS lwr, p_intdiff_upr AS upr
FROM internet_summary
UNION ALL SELECT division, 'urban', p_inturban, p_inturban_lwr, p_inturban_upr FROM internet_summary
UNION ALL SELECT division, 'rural', p_intrural, p_intrural_lwr, p_intrural_upr FROM internet_summary
