"""Exact logistic regression of a boolean outcome on boolean terms.

Trial and success counts per combination of terms are sufficient statistics, so a single aggregation
replaces the scan per iteration that a general-purpose solver needs. This solver also detects
separation, where no finite fit exists (Albert and Anderson, 1984).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted, sql_array, sql_double
from weighbridge.validation import require_columns

# Limits the table collected to the driver to 2 ** 12 combinations.
MAX_TERMS = 12


@dataclass(frozen=True)
class LogisticFit:
    """A fitted logistic model and the observed combinations of terms.

    ``x`` is the design matrix, with one row per combination: 1 for the intercept, then the terms. If there
    is no unique finite fit, ``coef`` and ``se`` are None and ``fitted`` holds the limiting probabilities.
    """

    terms: tuple[str, ...]
    x: np.ndarray
    trials: np.ndarray
    successes: np.ndarray
    fitted: np.ndarray
    coef: np.ndarray | None
    se: np.ndarray | None

    def probability(self) -> Column:
        """Return each row's fitted probability, or null for a combination not seen during fitting."""
        probs = dict(
            zip(self.x[:, 1:] @ (1 << np.arange(len(self.terms))), self.fitted)
        )
        lookup = sql_array(
            sql_double(probs[i]) if i in probs else "double(NULL)"
            for i in range(1 << len(self.terms))
        )
        return F.expr(f"get({lookup}, {_combination_bitmask_sql(self.terms)})")


def fit_logistic(df: DataFrame, outcome: str, terms: Sequence[str]) -> LogisticFit:
    """Fit by unweighted, unpenalised maximum likelihood, dropping rows with a null outcome or term."""
    require_columns(df, [outcome, *terms])
    if not 1 <= len(terms) <= MAX_TERMS:
        raise ValueError(f"give 1 to {MAX_TERMS} terms")
    counts = (
        df.dropna(subset=[outcome, *terms])
        .groupBy(F.expr(_combination_bitmask_sql(terms)))
        .agg(F.count("*"), F.count_if(outcome))
        .collect()
    )
    bitmasks, trials, successes = (
        np.array(sorted(counts), dtype=np.int64).reshape(-1, 3).T
    )
    x = np.column_stack(
        [np.ones_like(bitmasks), *((bitmasks >> bit) & 1 for bit in range(len(terms)))]
    )
    return fit_counts(terms, x, trials, successes)


def fit_counts(
    terms: Sequence[str], x: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> LogisticFit:
    """Fit the model to per-combination counts using Newton's method."""
    fitted, coef, se = successes / trials, None, None
    non_separated = _non_separated_mask(x, trials, successes)
    if non_separated.any():
        beta, _, beta_se = _fit_newton(
            x[non_separated],
            trials[non_separated],
            successes[non_separated],
            tolerance=1e-18,
        )
        fitted[non_separated] = _expit(x[non_separated] @ beta)
        if non_separated.all() and np.linalg.matrix_rank(x) == x.shape[1]:
            coef, se = beta, beta_se
    return LogisticFit(tuple(terms), x, trials, successes, fitted, coef, se)


def _combination_bitmask_sql(terms: Sequence[str]) -> str:
    return " + ".join(
        f"{1 << bit} * int({quoted(term)})" for bit, term in enumerate(terms)
    )


def _expit(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _non_separated_mask(
    x: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Return a mask of the combinations whose fitted probability does not tend to 0 or 1.

    Once the likelihood converges, the Newton step in log odds vanishes for those combinations but
    stays near 1 in magnitude for separated ones, which are removed iteratively until none remain.
    """
    mask = np.ones(len(x), dtype=bool)
    outcome_sign = (successes == trials).astype(int) - (successes == 0)
    # Separation depends only on which outcomes occur, so use one record of each to keep the system well conditioned.
    trials = 2 - np.abs(outcome_sign)
    successes = (outcome_sign >= 0).astype(int)
    while mask.any():
        _, step, _ = _fit_newton(x[mask], trials[mask], successes[mask], tolerance=1e-7)
        separated = mask & (outcome_sign * (x @ step) > 0.25)
        if not separated.any():
            break
        mask &= ~separated
    return mask


def _fit_newton(
    x: np.ndarray, trials: np.ndarray, successes: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return coefficients, last step and standard errors once the squared Newton decrement is below ``tolerance``."""
    failures = trials - successes

    def log_likelihood(beta: np.ndarray) -> float:
        return -(
            successes @ np.logaddexp(0, -x @ beta)
            + failures @ np.logaddexp(0, x @ beta)
        )

    beta, rank = np.zeros(x.shape[1]), np.linalg.matrix_rank(x)
    for _ in range(200):
        p, q = _expit(x @ beta), _expit(-x @ beta)
        gradient = (successes * q - failures * p) @ x
        weighted_x = x * np.sqrt(trials * p * q)[:, None]
        _, singular_values, vt = np.linalg.svd(weighted_x, full_matrices=False)
        cov_factor = vt[:rank] / singular_values[:rank, None]
        step = cov_factor @ gradient @ cov_factor
        if gradient @ step < tolerance:
            break
        # Cap the step: when large counts dominate, a rare combination can overshoot and barely affect the likelihood.
        min_log_likelihood = log_likelihood(beta) * (1 + 1e-12)
        step_size = min(1.0, 4 / np.abs(x @ step).max())
        while log_likelihood(beta + step_size * step) < min_log_likelihood:
            step_size /= 2
        beta = beta + step_size * step
    return beta, step, np.linalg.norm(cov_factor, axis=0)
