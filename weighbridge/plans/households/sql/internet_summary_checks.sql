-- Faults of the published summary.
WITH figures AS (
    SELECT division, 'diff' AS rurality, p_intdiff AS est, p_intdiff_lwr AS lwr, p_intdiff_upr AS upr
    FROM internet_summary
    UNION ALL SELECT division, 'urban', p_inturban, p_inturban_lwr, p_inturban_upr FROM internet_summary
    UNION ALL SELECT division, 'rural', p_intrural, p_intrural_lwr, p_intrural_upr FROM internet_summary
)
SELECT division, rurality, 'incomplete' AS problem FROM figures WHERE list_count([est, lwr, upr]) IN (1, 2)
UNION ALL
SELECT division, rurality, 'out_of_order' FROM figures WHERE lwr > est OR est > upr
UNION ALL
SELECT division, rurality, 'asymmetric' FROM figures WHERE abs(lwr + upr - 2 * est) > 1e-6
UNION ALL
SELECT division, 'diff', 'wrong_difference' FROM internet_summary
WHERE abs(p_intdiff - (p_inturban - p_intrural)) > 1e-6
