import itertools
import math
import random

import numpy as np
import pytest

from tests.support import assert_rows, read_csv_rows, connect_duckdb, latest
from weighbridge.operators.logistic import fit_counts
from weighbridge.plans import exams

TERMS = ("a", "b", "c")
X = np.array([(1, *flags) for flags in itertools.product([0, 1], repeat=3)])

PERSONS_SQL = """
    SELECT seqn, coalesce(ohddests = 1, false), 1, ridageyr < 20, riagendr = 2, coalesce(dmdeduc2 IN (4, 5), false)
    FROM respondents LEFT JOIN (SELECT DISTINCT seqn, ohddests FROM dental_exams) USING (seqn)
    WHERE ridstatr = 2 AND ridageyr IS NOT NULL AND riagendr IN (1, 2)
"""


def fit_reference_logistic(data_dir):
    respondents = np.array(
        connect_duckdb(data_dir).execute(PERSONS_SQL).fetchall(), dtype=float
    )
    ids = respondents[:, 0]
    y = respondents[:, 1]
    x = respondents[:, 2:]
    beta = np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        covariance = np.linalg.inv(x.T * (p * (1 - p)) @ x)
        beta += covariance @ x.T @ (y - p)
    return ids, y, x, p, beta.tolist(), np.sqrt(np.diag(covariance)).tolist()


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_model_and_weights_match_row_level_reference_fit(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    ids, y, x, p, beta, se = fit_reference_logistic(data_dir)
    terms = ["intercept", "under_20", "female", "college"]
    assert_rows(
        exams.exam_completion_model(spark, data_dir),
        zip(terms, [len(y)] * 4, beta, se, map(math.exp, beta)),
    )
    expected = zip(map(int, ids), map(bool, y), p.tolist(), (y / p).tolist())
    assert_rows(exams.exam_nonresponse_weights(spark, data_dir, tmp_path), expected)

    header, *shares = read_csv_rows(latest(spark, tmp_path, "nonresponse_balance"))
    assert header == ["term", "share_all", "share_complete", "share_weighted"]
    assert [row[0] for row in shares] == terms[1:]
    for row, indicator in zip(shares, x.T[1:]):
        assert list(map(float, row[1:])) == pytest.approx(
            [np.average(indicator, weights=w) for w in (None, y, y / p)]
        )


def is_separable(x, trials, successes):
    """Flag separated covariate patterns by trying every small integer direction that lowers no pattern's likelihood."""
    logit_deltas = np.array(list(itertools.product(range(-2, 3), repeat=4))) @ x.T
    is_nondecreasing = ((logit_deltas <= 0) | (successes == trials)) & (
        (logit_deltas >= 0) | (successes == 0)
    )
    return (logit_deltas[is_nondecreasing.all(axis=1)] != 0).any(axis=0)


@pytest.mark.parametrize("largest", [3, 1000, 10**9])
def test_separation_is_detected_exactly_and_limiting_fit_matches_margins(largest):
    rng = random.Random(largest)
    for _ in range(300):
        x = X[sorted(rng.sample(range(8), rng.randint(1, 8)))]
        trials = np.array([rng.choice([1, 2, rng.randint(1, largest)]) for _ in x])
        successes = np.array([rng.choice([0, n, n, rng.randint(0, n)]) for n in trials])
        fit = fit_counts(TERMS, x, trials, successes)
        separated = is_separable(x, trials, successes)
        assert (fit.fitted[separated] == (successes / trials)[separated]).all()
        assert (fit.coef is None) == (separated.any() or np.linalg.matrix_rank(x) < 4)
        assert x.T @ (trials * fit.fitted) == pytest.approx(
            x.T @ successes, rel=1e-7, abs=1e-6
        )
