"""Diagnostics of least-squares fits: linearity, constant variance, normality.

Each test is a few distributed aggregates (moment sums, residual moments,
ranked normal scores); only scalars reach the driver, where the p-value of
the statistic is evaluated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.distributions import chi2_sf, f_sf, norm_ppf, norm_ppf_col, norm_sf
from panelcast.operators.linear import Moments, collect_moments, fit_from_moments, residual_ss
from panelcast.operators.ranking import global_rank


def rainbow_test(rows: DataFrame, features: Sequence[str], target: str, order: Sequence[str]) -> dict:
    """Utts' rainbow test: full fit against the fit on the middle half of rows in ``order``."""
    features = list(features)
    data = rows.dropna(subset=features + [target])
    ranked = global_rank(data, list(order), name="_pos")
    n = ranked.count()
    p = len(features)
    m = math.floor(0.5 * n)
    start = math.ceil(0.25 * n)
    flagged = ranked.withColumn("_mid", ((F.col("_pos") - 1 >= start) & (F.col("_pos") - 1 < start + m)).cast("int"))
    parts = collect_moments(flagged, features + [target], group="_mid")
    full = Moments.merge(list(parts.values()))
    mid = parts[1]
    sse = residual_ss(full, fit_from_moments(full, features, p), p)
    sse_m = residual_ss(mid, fit_from_moments(mid, features, p), p)
    df1, df2 = n - m, m - p - 1
    stat = ((sse - sse_m) / df1) / (sse_m / df2) if sse_m > 0 and df2 > 0 else math.inf
    pval = f_sf(stat, df1, df2)
    return {"statistic": float(stat), "df1": int(df1), "df2": int(df2), "p_value": float(pval)}


def breusch_pagan_test(rows: DataFrame, features: Sequence[str], target: str) -> dict:
    """Koenker's studentised Breusch-Pagan test: n * R^2 of squared residuals on the features."""
    features = list(features)
    data = rows.dropna(subset=features + [target])
    p = len(features)
    full = collect_moments(data, features + [target])[None]
    model = fit_from_moments(full, features, p)
    with_e2 = data.withColumn("_e2", (F.col(target).cast("double") - model.predict()) ** 2)
    aux = collect_moments(with_e2, features + ["_e2"])[None]
    aux_model = fit_from_moments(aux, features, p)
    sse = residual_ss(aux, aux_model, p)
    sst = aux.scatter[p, p]
    r2 = 1.0 - sse / sst if sst > 0 else 0.0
    stat = aux.n * r2
    return {"statistic": float(stat), "df": p, "p_value": float(chi2_sf(stat, p))}


# Royston's (1992, 1995) Shapiro-Wilk approximation: polynomial coefficients
# of the two largest weights (c1, c2) in 1/sqrt(n), and of the mean and log
# standard deviation of the normalising transform for small samples (c3, c4,
# in n; gamma in g) and for larger samples (c5, c6, in log n).
_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_C3 = (0.5440, -0.39978, 0.025054, -6.714e-4)
_C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
_C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
_C6 = (-0.4803, -0.082676, 0.0030302)
_G = (-2.273, 0.459)


def _poly(coefs, x):
    return sum(c * x ** i for i, c in enumerate(coefs))


def shapiro_wilk(values: DataFrame, col: str) -> dict:
    """Shapiro-Wilk W and p-value of one column (Royston's algorithm), for 3 <= n <= 5000.

    Values are ranked with the distributed global rank; the normal scores and
    the weighted sum are column expressions and one aggregate.  Above 5000
    values the p-value is extrapolated and flagged.
    """
    data = values.select(F.col(col).cast("double").alias("_x")).dropna()
    ranked = global_rank(data, ["_x"], name="_i")
    stats = ranked.agg(F.count(F.lit(1)).alias("n"), F.avg("_x").alias("mean")).first()
    n = int(stats["n"])
    if n < 3:
        raise ValueError("Shapiro-Wilk needs at least three values")
    mean = stats["mean"]
    m = norm_ppf_col((F.col("_i") - 0.375) / (n + 0.25))
    sums = ranked.agg(F.sum(m * m).alias("summ2"), F.sum((F.col("_x") - mean) ** 2).alias("ssq")).first()
    ssq = float(sums["ssq"])
    if ssq <= 0:
        return {"n": n, "statistic": 1.0, "p_value": 1.0, "extrapolated": n > 5000}
    if n == 3:
        a_expr = F.when(F.col("_i") == 1, -math.sqrt(0.5)).when(F.col("_i") == 3, math.sqrt(0.5)).otherwise(0.0)
    else:
        summ2 = float(sums["summ2"])
        ssumm2 = math.sqrt(summ2)
        rsn = 1.0 / math.sqrt(n)
        m1 = norm_ppf((1 - 0.375) / (n + 0.25))
        m2 = norm_ppf((2 - 0.375) / (n + 0.25))
        a1 = _poly(_C1, rsn) - m1 / ssumm2
        if n > 5:
            a2 = -m2 / ssumm2 + _poly(_C2, rsn)
            fac = math.sqrt((summ2 - 2 * m1 * m1 - 2 * m2 * m2) / (1 - 2 * a1 * a1 - 2 * a2 * a2))
        else:
            a2 = None
            fac = math.sqrt((summ2 - 2 * m1 * m1) / (1 - 2 * a1 * a1))
        mirror = F.least(F.col("_i"), F.lit(n + 1) - F.col("_i"))
        sign = F.when(F.col("_i") <= n / 2.0, -1.0).when(F.col("_i") > (n + 1) / 2.0, 1.0).otherwise(0.0)
        magnitude = F.when(mirror == 1, F.lit(a1))
        if a2 is not None:
            magnitude = magnitude.when(mirror == 2, F.lit(a2))
        magnitude = magnitude.otherwise(F.abs(m) / fac)
        a_expr = sign * magnitude
    num = ranked.agg(F.sum(a_expr * F.col("_x")).alias("s")).first()["s"]
    w = min(1.0, num * num / ssq)
    if n == 3:
        pw = max(0.0, 1.90985931710274 * (math.asin(math.sqrt(w)) - 1.04719755119660))
    else:
        w1 = math.log(1.0 - w) if w < 1.0 else -math.inf
        if n <= 11:
            gamma = _poly(_G, n)
            if w1 >= gamma:
                pw = 1e-99
            else:
                y = -math.log(gamma - w1)
                mu, sd = _poly(_C3, n), math.exp(_poly(_C4, n))
                pw = norm_sf((y - mu) / sd)
        else:
            ln = math.log(n)
            mu, sd = _poly(_C5, ln), math.exp(_poly(_C6, ln))
            pw = norm_sf((w1 - mu) / sd) if math.isfinite(w1) else 1.0
    return {"n": n, "statistic": float(w), "p_value": float(pw), "extrapolated": n > 5000}


def least_squares_residuals(rows: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Rows with the residual of the least-squares fit on all of them."""
    features = list(features)
    data = rows.dropna(subset=features + [target])
    model = fit_from_moments(collect_moments(data, features + [target])[None], features, len(features))
    return data.withColumn("residual", F.col(target).cast("double") - model.predict())
