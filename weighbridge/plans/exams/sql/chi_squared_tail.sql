-- The rows of "tests" with the upper tail of chi2 on dof degrees of freedom.
-- One less the power series of the lower incomplete gamma function.
SELECT *,
    CASE WHEN chi2 < 1e-9 THEN 1
         WHEN chi2 > 100 + 3 * dof THEN 0
         ELSE 1 - list_sum([
             exp((dof / 2 + k) * ln(chi2 / 2) - chi2 / 2 - lgamma(dof / 2 + k + 1)) FOR k IN range(1000)
         ])
    END AS tail
FROM tests
