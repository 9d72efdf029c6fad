"""Least-squares and ridge regression from distributed moment sums.

A first pass finds the mean of every column.  A second one adds up, per group
(e.g. per fold), the rows' distances from these means and their products, which
gives the count, the means and the centred cross-product (scatter) matrix
without losing digits.  Only these p x p summaries reach the driver, however
many rows there are; groups are merged exactly with the parallel-axis rule, so
every cross-validation fold is solved from one pass.
Predictions are plain column expressions and stay in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage


@dataclass
class Moments:
    """Row count, means and centred scatter matrix of a set of columns."""

    n: float
    mean: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def merge(parts: Sequence["Moments"]) -> "Moments":
        parts = [p for p in parts if p.n > 0]
        if not parts:
            raise ValueError("no rows to fit")
        n = sum(p.n for p in parts)
        mean = sum(p.n * p.mean for p in parts) / n
        scatter = sum(p.scatter + p.n * np.outer(p.mean - mean, p.mean - mean) for p in parts)
        return Moments(n, mean, scatter)


def collect_moments(df: DataFrame, cols: Sequence[str], group: str | None = None) -> dict:
    """Moments of ``cols`` over rows where all of them are non-null, per ``group`` value."""
    k = len(cols)
    wanted = {f"_x{i}": F.col(f"`{c}`").cast("double") for i, c in enumerate(cols)}
    group_by = {"_group": F.col(group)} if group else {}
    complete = cut_lineage(df.select(*[x.alias(name) for name, x in {**wanted, **group_by}.items()]).dropna(subset=list(wanted)))
    centre = [m or 0.0 for m in complete.agg(*[F.avg(x) for x in wanted]).first()]
    apart = complete.select(*[(F.col(x) - F.lit(m)).alias(x) for x, m in zip(wanted, centre)], *group_by)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = [F.count("*").alias("n"), *[F.sum(x) for x in wanted], *[F.sum(F.col(f"_x{i}") * F.col(f"_x{j}")) for i, j in pairs]]
    out = {}
    for row in apart.groupBy(*group_by).agg(*sums).collect():
        values = list(row)
        key = values.pop(0) if group else None
        n = float(values[0])
        if n == 0:
            continue
        shift = np.array(values[1:k + 1], dtype=float) / n
        scatter = np.zeros((k, k))
        for (i, j), total in zip(pairs, values[k + 1:]):
            scatter[i, j] = scatter[j, i] = total - n * shift[i] * shift[j]
        np.fill_diagonal(scatter, np.maximum(np.diag(scatter), 0.0))
        out[key] = Moments(n, shift + centre, scatter)
    return out


@dataclass
class LinearModel:
    """An affine model ``intercept + coef . x`` on named features."""

    features: list[str]
    intercept: float
    coef: np.ndarray

    def predict(self) -> Column:
        expr = F.lit(float(self.intercept))
        for name, b in zip(self.features, self.coef):
            expr = expr + F.lit(float(b)) * F.col(name).cast("double")
        return expr

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", float(self.intercept))] + [
            (f, float(b)) for f, b in zip(self.features, self.coef)
        ]


def solve_ridge(m: Moments, n_features: int, target_index: int, alpha: float) -> tuple[float, np.ndarray]:
    """Ridge on features standardised by mean and population std; coefficients on the raw scale.

    With ``alpha`` = 0 this is ordinary least squares with an intercept
    (minimum-norm when features are collinear).  Constant features get 0.
    """
    sxx = m.scatter[:n_features, :n_features]
    sxy = m.scatter[:n_features, target_index]
    sd = np.sqrt(np.clip(np.diag(sxx) / m.n, 0.0, None))
    live = sd > 1e-12 * np.maximum(1.0, np.abs(m.mean[:n_features]))
    coef = np.zeros(n_features)
    if live.any():
        d = sd[live]
        zz = sxx[np.ix_(live, live)] / np.outer(d, d)
        zy = sxy[live] / d
        a = zz + alpha * np.eye(len(d))
        b = np.linalg.lstsq(a, zy, rcond=None)[0]
        coef[live] = b / d
    intercept = m.mean[target_index] - float(coef @ m.mean[:n_features])
    return float(intercept), coef


def fit_from_moments(
    m: Moments, features: Sequence[str], target_index: int, alpha: float = 0.0
) -> LinearModel:
    """The model solved from moments ``m`` whose column ``target_index`` is the target."""
    intercept, coef = solve_ridge(m, len(features), target_index, alpha)
    return LinearModel(list(features), intercept, coef)


def fit_linear(df: DataFrame, features: Sequence[str], target: str, alpha: float = 0.0) -> LinearModel:
    """Least squares (``alpha`` = 0) or standardised ridge of ``target`` on ``features``."""
    cols = list(features) + [target]
    m = collect_moments(df, cols)[None]
    return fit_from_moments(m, features, len(features), alpha)


def residual_ss(m: Moments, model: LinearModel, target_index: int) -> float:
    """Sum of squared residuals of ``model`` over the rows summarised by ``m``."""
    p = len(model.features)
    beta = model.coef
    mx = m.mean[:p]
    my = m.mean[target_index]
    sxx = m.scatter[:p, :p]
    sxy = m.scatter[:p, target_index]
    syy = m.scatter[target_index, target_index]
    bias = my - model.intercept - float(beta @ mx)
    sse = syy - 2 * float(beta @ sxy) + float(beta @ sxx @ beta) + m.n * bias * bias
    return float(max(sse, 0.0))


def r2_from_sums(sse: float, sst: float) -> float:
    """R^2 = 1 - SSE/SST; for a constant truth 1 if the fit is perfect, else 0."""
    if sst <= 0:
        return 1.0 if sse <= 1e-12 else 0.0
    return float(1.0 - sse / sst)
