"""Validation scores, error histograms and fit diagnostics against NumPy's least squares."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.functions.distributions import chi2_sf, f_sf
from panelcast.operators import diagnostics, validation

SCHEMA = "place int, fold int, a double, b double, y double"


@pytest.fixture(scope="module")
def table():
    """97 rows of a slightly curved relation whose errors grow with ``a``."""
    random = np.random.default_rng(3)
    a, b = random.uniform(0, 4, 97), random.normal(size=97)
    y = 2 + 3 * a + 0.4 * a ** 2 - b + random.normal(size=97) * (0.2 + a)
    return np.column_stack([np.arange(97), np.arange(97) % 4, a, b, y])


@pytest.fixture(scope="module")
def rows(spark, table):
    listed = [(int(p), int(f), *map(float, rest)) for p, f, *rest in table]
    return spark.createDataFrame(listed + [(97, 0, None, 1.0, 5.0), (98, 1, 1.0, 1.0, None)], SCHEMA).repartition(3).cache()


def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]


def errors(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return y - np.column_stack([np.ones(len(x)), x]) @ weights


def r2(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    return 1 - (errors(x, y, weights) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_cross_validated_scores(rows, table):
    fold, x, y = table[:, 1], table[:, 2:4], table[:, 4]
    scores = validation.cv_scores(rows, ["a", "b"], "y", "linear_regression")
    assert [s["fold"] for s in scores] == [0, 1, 2, 3]
    for s in scores:
        out = fold == s["fold"]
        weights = fit(x[~out], y[~out])
        assert s["n_test"] == out.sum()
        assert (s["train_r2"], s["test_r2"]) == pytest.approx((r2(x[~out], y[~out], weights), r2(x[out], y[out], weights)))
    train, test = (np.array([s[k] for s in scores]) for k in ("train_r2", "test_r2"))
    assert validation.summarize_cv(scores) == pytest.approx({
        "mean_train_r2": train.mean(), "mean_test_r2": test.mean(), "std_test_r2": test.std(),
        "overfit_gap": train.mean() - test.mean()})


def test_out_of_fold_predictions(rows, table):
    fold, x, y = table[:, 1], table[:, 2:4], table[:, 4]
    found = {r.place: r.prediction for r in validation.out_of_fold(rows, ["a", "b"], "y", "linear_regression").collect()}
    assert sorted(found) == list(range(97))
    for f in range(4):
        out = fold == f
        expected = y[out] - errors(x[out], y[out], fit(x[~out], y[~out]))
        assert [found[p] for p in np.flatnonzero(out)] == pytest.approx(expected.tolist())


def test_error_histogram(spark):
    values = [-1.0, -1.0, 0.1, 0.4, 2.9, 3.0]
    listed = [("one", v) for v in values] + [("same", 5.0)] * 3
    found = validation.error_histogram(spark.createDataFrame(listed, "target string, error double"), bins=8).collect()
    counts, edges = np.histogram(values, bins=8)
    one = sorted((r.bin, r.lower, r.upper, r.n) for r in found if r.target == "one")
    assert [n for *_, n in one] == counts.tolist()
    assert [low for _, low, *_ in one] + [one[-1][2]] == pytest.approx(edges.tolist())
    assert [r.n for r in sorted(found, key=lambda r: r.bin) if r.target == "same"] == [3] + [0] * 7


def test_rainbow_compares_the_middle_half_with_all_rows(rows, table):
    x, y = table[:, 2:4], table[:, 4]
    middle = slice(25, 25 + 48)  # of 97 rows, from the first quarter on
    whole = (errors(x, y, fit(x, y)) ** 2).sum()
    inner = (errors(x[middle], y[middle], fit(x[middle], y[middle])) ** 2).sum()
    statistic = (whole - inner) / (97 - 48) / (inner / (48 - 3))
    assert diagnostics.rainbow_test(rows, ["a", "b"], "y", ["place"]) == pytest.approx(
        {"statistic": statistic, "df1": 49, "df2": 45, "p_value": f_sf(statistic, 49, 45)})


def test_breusch_pagan_finds_errors_that_grow(rows, table):
    x, y = table[:, 2:4], table[:, 4]
    squares = errors(x, y, fit(x, y)) ** 2
    statistic = 97 * r2(x, squares, fit(x, squares))
    found = diagnostics.breusch_pagan_test(rows, ["a", "b"], "y")
    assert found == pytest.approx({"statistic": statistic, "df": 2, "p_value": chi2_sf(statistic, 2)})
    assert found["p_value"] < 0.01
