"""Per-entity trend forecasts.

The straight-line trend is two aggregates (``regr_slope``, ``regr_intercept``)
per entity and a generated horizon.  The piecewise-linear trend with
automatic changepoints fits each entity's short yearly series inside
``applyInPandas``: one group holds one entity's history, bounded by the
number of periods, and entities are spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.plans.enrolment import ENTITY, PERIOD


def linear_trend_forecast(panel: DataFrame, target: str, horizon: int = 5) -> DataFrame:
    """Fitted values and ``horizon`` future years of a least-squares line per entity."""
    pts = panel.filter(F.col(target).isNotNull()).select(ENTITY, PERIOD, F.col(target).cast("double").alias("_y"))
    x = F.col(PERIOD).cast("double")
    lines = pts.groupBy(ENTITY).agg(
        F.regr_slope("_y", x).alias("slope"),
        F.regr_intercept("_y", x).alias("_b0"),
        F.count_distinct(PERIOD).alias("_years"),
        F.max(PERIOD).alias("_last"),
    ).filter((F.col("_years") >= 2) & F.col("slope").isNotNull())
    fitted = pts.join(lines, ENTITY).select(ENTITY, PERIOD, F.lit("fit").alias("kind"), "slope", "_b0")
    future = lines.select(
        ENTITY, F.explode(F.sequence(F.col("_last") + 1, F.col("_last") + horizon)).alias(PERIOD),
        F.lit("forecast").alias("kind"), "slope", "_b0",
    )
    both = fitted.unionByName(future)
    return both.select(
        ENTITY, F.col(PERIOD).cast("int").alias(PERIOD), "kind",
        (F.col("_b0") + F.col("slope") * F.col(PERIOD)).alias("value"), "slope",
    )


CHANGEPOINT_SCHEMA = (
    "code_insee string, rentree int, kind string, yhat double, yhat_lower double, yhat_upper double, "
    "n_changepoints int"
)


def _hinge_fit(t: np.ndarray, y: np.ndarray, changepoints: np.ndarray, prior_scale: float,
               iters: int = 3000) -> tuple[float, float, np.ndarray, float]:
    """MAP fit of a piecewise-linear trend with Laplace(0, prior_scale) changes in slope.

    Time is scaled to [0, 1] and values by their largest magnitude; the L1
    penalty on slope changes is solved by proximal gradient (ISTA) with the
    noise scale re-estimated from the residuals.
    """
    a = (t[:, None] >= changepoints[None, :]).astype(float) * (t[:, None] - changepoints[None, :])
    design = np.column_stack([np.ones_like(t), t, a])
    coef = np.linalg.lstsq(design[:, :2], y, rcond=None)[0]
    w = np.concatenate([coef, np.zeros(len(changepoints))])
    sigma2 = max(float(np.var(y - design @ w)), 1e-6)
    step = 1.0 / max(np.linalg.norm(design, 2) ** 2, 1e-9)
    for _ in range(3):
        lam = sigma2 / prior_scale
        for _ in range(iters):
            previous = w
            w = w - step * (design.T @ (design @ w - y))
            w[2:] = np.sign(w[2:]) * np.maximum(np.abs(w[2:]) - step * lam, 0.0)
            if np.max(np.abs(w - previous)) < 1e-10:
                break
        sigma2 = max(float(np.mean((y - design @ w) ** 2)), 1e-6)
    return float(w[0]), float(w[1]), w[2:], float(np.sqrt(sigma2))


def changepoint_forecast(panel: DataFrame, target: str, horizon: int = 5, prior_scale: float = 0.1,
                         interval: float = 0.8, samples: int = 1000, seed: int = 42) -> DataFrame:
    """Piecewise-linear trend per entity with automatic changepoints and a predictive interval.

    Candidate changepoints are the observed periods in the first 80% of the
    history; future uncertainty simulates new slope changes at the observed
    rate with the fitted mean magnitude, plus observation noise.  Periods
    without a value are left out, and so are entities with fewer than two.
    """
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(PERIOD)
        code = pdf[ENTITY].iloc[0]
        years = pdf[PERIOD].to_numpy(dtype=float)
        y_raw = pdf["_y"].to_numpy(dtype=float)
        if len(years) < 2:
            return pd.DataFrame(columns=CHANGEPOINT_SCHEMA_COLS)
        t0, span = years.min(), max(years.max() - years.min(), 1.0)
        scale = max(np.abs(y_raw).max(), 1.0)
        t, y = (years - t0) / span, y_raw / scale
        n_hist = max(1, int(np.floor(0.8 * len(t))))
        cps = t[1:n_hist] if n_hist > 1 else np.array([])
        k, m, delta, sigma = _hinge_fit(t, y, cps, prior_scale)

        def trend(tt: np.ndarray, extra: np.ndarray | None = None) -> np.ndarray:
            base = k + m * tt + ((tt[:, None] >= cps[None, :]) * (tt[:, None] - cps[None, :])) @ delta if len(cps) else k + m * tt
            return base if extra is None else base + extra

        fitted = trend(t)
        future_years = years.max() + np.arange(1, horizon + 1)
        tf = (future_years - t0) / span
        rng = np.random.default_rng(seed + int(code) if str(code).isdigit() else seed)
        rate = len(cps) / max(len(t), 1)
        mag = float(np.mean(np.abs(delta))) if len(delta) and np.any(delta) else 0.0
        dt = 1.0 / span
        changes = np.zeros((samples, horizon))
        if mag > 0:
            hits = rng.random((samples, horizon)) < rate
            changes = np.where(hits, rng.laplace(0.0, mag, (samples, horizon)), 0.0)
        extra = np.cumsum(np.cumsum(changes, axis=1) * dt, axis=1)
        sims = trend(tf)[None, :] + extra + rng.normal(0.0, sigma, (samples, horizon))
        lo, hi = np.quantile(sims, [(1 - interval) / 2, (1 + interval) / 2], axis=0)
        n_cp = int(np.sum(np.abs(delta) > 1e-8))
        hist = pd.DataFrame({ENTITY: code, PERIOD: years.astype(int), "kind": "fit", "yhat": fitted * scale,
                             "yhat_lower": np.nan, "yhat_upper": np.nan, "n_changepoints": n_cp})
        fut = pd.DataFrame({ENTITY: code, PERIOD: future_years.astype(int), "kind": "forecast",
                            "yhat": trend(tf) * scale, "yhat_lower": lo * scale, "yhat_upper": hi * scale,
                            "n_changepoints": n_cp})
        return pd.concat([hist, fut], ignore_index=True)

    series = panel.select(ENTITY, PERIOD, F.col(target).cast("double").alias("_y"))
    return series.where("_y IS NOT NULL").groupBy(ENTITY).applyInPandas(fit, CHANGEPOINT_SCHEMA)


CHANGEPOINT_SCHEMA_COLS = [c.split()[0] for c in CHANGEPOINT_SCHEMA.split(", ")]
