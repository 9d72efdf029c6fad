"""Cross-validation, out-of-fold predictions, backtests and regression metrics.

Rows carry an integer ``fold`` column.  Linear families are cross-validated
from one grouped moments pass (every fold's training set is the merge of the
other folds' moments).  Tree families fit one model per fold, side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.linear import Moments, collect_moments, fit_from_moments, r2_from_sums, residual_ss
from panelcast.operators.models import DEFAULT_PARAMS, fit_model, fit_tree_models, run_parallel, tree_fit
from panelcast.operators.ranking import global_rank
from panelcast.operators.trees import held_out_scores

LINEAR = ("linear_regression", "ridge")


def _alpha(family: str, params: dict | None) -> float:
    if family != "ridge":
        return 0.0
    return float(dict(DEFAULT_PARAMS["ridge"], **(params or {}))["alpha"])


def cv_scores(
    rows: DataFrame, features: Sequence[str], target: str, family: str, params: dict | None = None,
    fold_col: str = "fold",
) -> list[dict]:
    """Per fold: train R^2 and test R^2 of a model fitted on the other folds, and the test size."""
    features = list(features)
    data = rows.dropna(subset=features + [target])
    if family in LINEAR:
        return linear_cv_scores(collect_moments(data, features + [target], group=fold_col), features, family, params)
    folds = [r[0] for r in data.select(fold_col).distinct().orderBy(fold_col).collect()]
    scores = held_out_scores(data, [tree_fit(family, params, features, target, (fold_col, f)) for f in folds])
    return [{"fold": int(f), **s} for f, s in zip(folds, scores)]


def linear_cv_scores(per_fold: dict, features: Sequence[str], family: str, params: dict | None = None) -> list[dict]:
    """:func:`cv_scores` of a linear family from the folds' moments of ``features`` and the target, in this order."""
    t, out = len(features), []
    for f in sorted(per_fold):
        train = Moments.merge([m for g, m in per_fold.items() if g != f])
        model = fit_from_moments(train, features, t, _alpha(family, params))
        test = per_fold[f]
        out.append({
            "fold": int(f),
            "train_r2": r2_from_sums(residual_ss(train, model, t), train.scatter[t, t]),
            "test_r2": r2_from_sums(residual_ss(test, model, t), test.scatter[t, t]),
            "n_test": int(test.n),
        })
    return out


def summarize_cv(scores: list[dict]) -> dict:
    """Means, population std of test R^2 and the overfitting gap."""
    n = len(scores)
    mtr = sum(s["train_r2"] for s in scores) / n
    mte = sum(s["test_r2"] for s in scores) / n
    std = (sum((s["test_r2"] - mte) ** 2 for s in scores) / n) ** 0.5
    return {"mean_train_r2": mtr, "mean_test_r2": mte, "std_test_r2": std, "overfit_gap": mtr - mte}


def out_of_fold(
    rows: DataFrame, features: Sequence[str], target: str, family: str, params: dict | None = None,
    fold_col: str = "fold", out: str = "prediction",
) -> DataFrame:
    """Rows with the prediction of the model fitted on all other folds."""
    features = list(features)
    data = rows.dropna(subset=features + [target])
    if family in LINEAR:
        cols = features + [target]
        per_fold = collect_moments(data, cols, group=fold_col)
        spark = rows.sparkSession
        coef_rows = []
        for f in per_fold:
            train = Moments.merge([m for g, m in per_fold.items() if g != f])
            model = fit_from_moments(train, features, len(features), _alpha(family, params))
            coef_rows.append((f, float(model.intercept), [float(b) for b in model.coef]))
        coefs = spark.createDataFrame(coef_rows, f"{fold_col} int, _b0 double, _b array<double>")
        pred = F.col("_b0")
        for j, name in enumerate(features):
            pred = pred + F.col("_b")[j] * F.col(name).cast("double")
        # One coefficient row per fold: a bounded broadcast.
        return data.join(F.broadcast(coefs), fold_col).withColumn(out, pred).drop("_b0", "_b")
    folds = [r[0] for r in data.select(fold_col).distinct().orderBy(fold_col).collect()]
    models = fit_tree_models(data, [tree_fit(family, params, features, target, (fold_col, f)) for f in folds])
    parts = [m.transform(data.filter(F.col(fold_col) == f), out) for f, m in zip(folds, models)]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def regression_metrics(scored: DataFrame, target: str, prediction: str = "prediction",
                       group: str | None = None) -> DataFrame:
    """RMSE, MAE, R^2 and MAPE (over rows with y != 0, else 0.0) in one aggregate."""
    y = F.col(target).cast("double")
    e = y - F.col(prediction)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        (F.coalesce(F.var_pop(y), F.lit(0.0)) * F.count(F.lit(1))).alias("_sst"),
        F.coalesce(F.avg(F.when(y != 0, 100.0 * F.abs(e) / F.abs(y))), F.lit(0.0)).alias("mape"),
    ]
    out = scored.groupBy(group).agg(*aggs) if group else scored.agg(*aggs)
    r2 = F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).when(F.col("_sse") <= 1e-12, 1.0).otherwise(0.0)
    return out.withColumn("r2", r2).drop("_sse", "_sst")


def error_histogram(errors: DataFrame, value: str = "error", bins: int = 30, group: str = "target") -> DataFrame:
    """Equal-width histogram per group from min to max, empty bins included, max in the last bin."""
    bounds = errors.groupBy(group).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = errors.join(F.broadcast(bounds), group).select(
        group,
        F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
            F.least(F.floor(bins * (F.col(value) - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))), F.lit(bins - 1))
        ).cast("int").alias("bin"),
    )
    counts = binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(group, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, [group, "bin"], "left").select(
        group, "bin",
        (F.col("_lo") + F.col("bin") * width).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def expanding_backtest(
    rows: DataFrame, features: Sequence[str], target: str, family: str = "gradient_boosting",
    params: dict | None = None, period: str = "rentree", key: str = "code_insee",
) -> list[dict]:
    """Expanding-window folds over rows sorted by period then key; each fold tests the next block."""
    features = list(features)
    data = rows.dropna(subset=features + [target])
    ranked = global_rank(data, [period, key], name="_pos")
    n = ranked.count()
    if n <= 20:
        raise ValueError("the backtest needs more than 20 rows")
    years = ranked.select(F.count_distinct(period)).first()[0]
    k = min(4, years - 2)
    if k < 1:
        raise ValueError("the backtest needs at least three periods")
    t = n // (k + 1)

    starts = [n - (k - i) * t for i in range(k)]
    marked = ranked.withColumns({f"_from{i}": F.col("_pos") > lo for i, lo in enumerate(starts)})
    if family in LINEAR:
        models = run_parallel([lambda i=i: fit_model(marked.filter(~F.col(f"_from{i}")), features, target, family, params) for i in range(k)])
    else:
        models = fit_tree_models(marked, [tree_fit(family, params, features, target, (f"_from{i}", True)) for i in range(k)])

    def one(i):
        def run():
            train, test = ranked.filter(F.col("_pos") <= starts[i]), ranked.filter(F.col("_pos").between(starts[i] + 1, starts[i] + t))
            m = regression_metrics(models[i].transform(test), target).first()
            tr = train.agg(F.min(period), F.max(period)).first()
            te = test.agg(F.min(period), F.max(period)).first()
            return {"fold": i, "train_start": tr[0], "train_end": tr[1], "test_start": te[0], "test_end": te[1],
                    "r2": float(m["r2"]), "mae": float(m["mae"]), "n_test": int(m["n"])}
        return run

    return run_parallel([one(i) for i in range(k)])


def out_of_fold_linear(
    rows: DataFrame, features: Sequence[str], targets: Sequence[str], fold_col: str = "fold", alpha: float = 0.0,
) -> DataFrame:
    """Long-format (target, y, prediction) out-of-fold least squares for several targets at once.

    One grouped moments pass over features and all targets serves every
    (target, fold) fit; predictions are column expressions over a broadcast
    table of per-fold coefficients, one row per fold and target.
    """
    features = list(features)
    targets = list(targets)
    data = rows.dropna(subset=features + targets)
    per_fold = collect_moments(data, features + targets, group=fold_col)
    p = len(features)
    coef_rows = []
    for f in per_fold:
        train = Moments.merge([m for g, m in per_fold.items() if g != f])
        for ti, t in enumerate(targets):
            model = fit_from_moments(train, features, p + ti, alpha)
            coef_rows.append((f, t, float(model.intercept), [float(b) for b in model.coef]))
    coefs = rows.sparkSession.createDataFrame(coef_rows, f"{fold_col} int, target string, _b0 double, _b array<double>")
    stacked = data.select(
        fold_col, *features,
        F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("y")) for t in targets])).alias("_t"),
    ).select(fold_col, *features, "_t.target", "_t.y")
    pred = F.col("_b0")
    for j, name in enumerate(features):
        pred = pred + F.col("_b")[j] * F.col(name).cast("double")
    # Folds x targets coefficient rows: a bounded broadcast.
    return stacked.join(F.broadcast(coefs), [fold_col, "target"]).select("target", "y", pred.alias("prediction"))
