"""Model selection: seeded random search, leaderboards, diagnostics gate, catalog.

Selection follows the enrolment workflow: per target, hold out whole
municipalities, tune each candidate with grouped folds on the rest, admit
plain least squares only if its diagnostics pass, score candidates by grouped
cross-validation over all rows, and save the winner with its metadata.
"""

from __future__ import annotations

import datetime
import itertools
import json
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import diagnostics, splits
from panelcast.operators.linear import collect_moments
from panelcast.operators.models import (
    DEFAULT_PARAMS, FAMILIES, FittedModel, fit_model, fit_tree_models, run_parallel, tree_fit,
)
from panelcast.operators.trees import tuning_scores
from panelcast.session import cut_lineage
from panelcast.operators.validation import cv_scores, linear_cv_scores, regression_metrics, summarize_cv

# Search spaces of the tuned candidates (a depth of None means unlimited).
PARAM_GRIDS = {
    "random_forest": {
        "n_estimators": [50, 100, 200, 300],
        "max_depth": [4, 6, 8, 10, None],
        "min_samples_leaf": [1, 2, 4],
        "max_features": ["sqrt", "log2", 0.5, 0.7],
    },
    "gradient_boosting": {
        "n_estimators": [50, 100, 200, 300],
        "max_depth": [2, 3, 4, 5, 6],
        "learning_rate": [0.01, 0.05, 0.1, 0.2, 0.3],
        "subsample": [0.6, 0.8, 1.0],
        "min_samples_leaf": [1, 2, 4, 8],
    },
    "ridge": {"alpha": [0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0]},
}

DIAGNOSTIC_LEVEL = 0.05
MIN_TRAINING_ROWS = 10


def sample_grid(grid: dict, n_iter: int, seed: int) -> list[dict]:
    """``n_iter`` distinct grid points drawn with a seeded generator (all points if fewer)."""
    names = sorted(grid)
    points = [dict(zip(names, values)) for values in itertools.product(*[grid[n] for n in names])]
    if len(points) <= n_iter:
        return points
    return random.Random(seed).sample(points, n_iter)


def random_search(
    rows: DataFrame, features: Sequence[str], target: str, family: str, n_iter: int = 20, seed: int = 42,
    fold_col: str = "fold",
) -> tuple[dict, float, list[dict]]:
    """Best parameters by mean test R^2 over the folds in ``fold_col`` (first sampled wins ties)."""
    grid = PARAM_GRIDS.get(family)
    if not grid:
        return dict(DEFAULT_PARAMS[family]), float("nan"), []
    candidates = [dict(DEFAULT_PARAMS[family], **p) for p in sample_grid(grid, n_iter, seed)]
    if family in ("linear_regression", "ridge"):
        moments = collect_moments(rows, [*features, target], group=fold_col)
        results = [summarize_cv(linear_cv_scores(moments, features, family, p)) for p in candidates]
    else:
        folds = [r[0] for r in rows.select(fold_col).distinct().orderBy(fold_col).collect()]
        data = rows.dropna(subset=list(features) + [target])
        fits = [tree_fit(family, p, features, target, (fold_col, f)) for p in candidates for f in folds]
        scores, k = tuning_scores(data, fits), len(folds)
        results = [{"mean_test_r2": sum(scores[i * k:(i + 1) * k]) / k} for i in range(len(candidates))]
    best = max(range(len(candidates)), key=lambda i: (results[i]["mean_test_r2"], -i))
    history = [{"params": c, "mean_test_r2": r["mean_test_r2"]} for c, r in zip(candidates, results)]
    return candidates[best], results[best]["mean_test_r2"], history


def leaderboard(
    rows: DataFrame, features: Sequence[str], targets: Sequence[str], test_flags: DataFrame,
    keys: Sequence[str] = ("code_insee", "rentree"),
) -> DataFrame:
    """Untuned families x targets fitted on train rows and scored on test rows, ranked by R^2."""
    flagged = cut_lineage(rows.join(test_flags, list(keys)))
    spark = rows.sparkSession
    cases = [(t, f) for t in targets for f in FAMILIES]
    grown = [c for c in cases if c[1] not in ("linear_regression", "ridge")]
    models = dict(zip(grown, fit_tree_models(flagged, [tree_fit(f, None, features, t, ("is_test", True)) for t, f in grown])))

    def one(target, family):
        def run():
            model = models.get((target, family)) or fit_model(flagged.filter(~F.col("is_test")), features, target, family)
            m = regression_metrics(model.transform(flagged.filter(F.col("is_test"))), target).first()
            return (target, family, float(m["rmse"]), float(m["mae"]), float(m["r2"]), float(m["mape"]))
        return run

    out = run_parallel([one(t, f) for t, f in cases])
    ranked = []
    for t in targets:
        rows_t = [r for r in out if r[0] == t]
        order = sorted(range(len(rows_t)), key=lambda i: (-rows_t[i][4], FAMILIES.index(rows_t[i][1])))
        for rank, i in enumerate(order, start=1):
            ranked.append(rows_t[i] + (rank,))
    return spark.createDataFrame(
        ranked, "target string, model_name string, rmse double, mae double, r2 double, mape double, rank int"
    )


def best_per_target(board: DataFrame) -> DataFrame:
    """The leaderboard's rank-1 row per target (ties already broken by family order)."""
    return board.filter(F.col("rank") == 1).select("target", "model_name", "r2", "rmse", "mae", "mape")


def linear_gate(rows: DataFrame, features: Sequence[str], target: str, order: Sequence[str]) -> tuple[bool, dict]:
    """Plain least squares is admitted only if rainbow, Breusch-Pagan and Shapiro-Wilk all pass."""
    rain = diagnostics.rainbow_test(rows, features, target, order)
    bp = diagnostics.breusch_pagan_test(rows, features, target)
    sw = diagnostics.shapiro_wilk(diagnostics.least_squares_residuals(rows, features, target), "residual")
    p = {"rainbow_p": rain["p_value"], "breusch_pagan_p": bp["p_value"], "shapiro_p": sw["p_value"]}
    return all(v > DIAGNOSTIC_LEVEL for v in p.values()), p


RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("admitted", T.BooleanType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

SELECTION_SCHEMA = (
    "target string, model_name string, cv_r2_mean double, cv_r2_std double, overfit_gap double, "
    "test_rmse double, test_mae double, test_r2 double, test_mape double, n_samples bigint, n_train bigint, "
    "features array<string>, selection_score double"
)


def train_and_select(
    rows: DataFrame, features: Sequence[str], targets: Sequence[str], store: str, key: str = "code_insee",
    order: Sequence[str] = ("code_insee", "rentree"), n_iter: int = 20, k: int = 5, test_size: float = 0.2,
    seed: int = 42, grouped: bool = True, flags: dict | None = None,
) -> DataFrame:
    """Tune, gate, score and save one model per target under ``store``; return the selection table.

    With ``grouped``, holdout and folds keep whole groups of ``key`` together and
    the best cross-validated R^2 wins.  Otherwise single rows are held out,
    tuning uses three folds of single rows, and the best R^2 on the held-out rows wins.

    Every candidate run (parameters, metrics, admitted or not) is appended to
    the run history at ``<store>/runs``; each winner is saved at
    ``<store>/models/<target>`` with metadata at ``<store>/meta/<target>``,
    which also records ``flags`` (how the feature rows were made).
    """
    spark = rows.sparkSession
    features, order = list(features), tuple(order)
    n_rows = rows.count()
    if n_rows < MIN_TRAINING_ROWS:
        raise ValueError(f"{n_rows} training rows; at least {MIN_TRAINING_ROWS} are needed")
    run_id = datetime.datetime.now().strftime("%Y%m%dT%H%M%S%f")
    flags = {"use_engineering": True, "use_lags": False, **(flags or {}), "use_spatial_cv": grouped}

    def split(valid):
        """Rows to train on with folds, held-out rows, and all rows with folds (grouped only)."""
        if not grouped:
            flagged = valid.join(splits.row_holdout(valid, order, test_size, seed), list(order))
            train = flagged.filter(~F.col("is_test")).drop("is_test")
            folded = train.join(splits.row_kfold(train, order, 3, seed), list(order))
            return cut_lineage(folded), cut_lineage(flagged.filter("is_test")), None
        flagged = valid.join(splits.group_holdout(valid, key, test_size, seed), key)
        train = flagged.filter(~F.col("is_test")).drop("is_test")
        folded = train.join(splits.group_kfold(train, key, k).select(key, "fold"), key)
        everything = valid.join(splits.group_kfold(valid, key, k).select(key, "fold"), key)
        return cut_lineage(folded), cut_lineage(flagged.filter("is_test")), cut_lineage(everything)

    def select(target):
        valid = rows.dropna(subset=features + [target])
        train, test, everything = split(valid)
        n_samples, n_train = valid.count(), train.count()
        results, history = [], []
        for family in FAMILIES:
            params, _, _ = random_search(train, features, target, family, n_iter, seed)
            admitted, gate = True, {}
            if family == "linear_regression":
                admitted, gate = linear_gate(train, features, target, order)
            model = fit_model(train, features, target, family, params)
            tm = regression_metrics(model.transform(test), target).first()
            metrics = {"test_rmse": float(tm["rmse"]), "test_mae": float(tm["mae"]), "test_r2": float(tm["r2"]),
                       "test_mape": float(tm["mape"]), **gate}
            if grouped:
                cv = summarize_cv(cv_scores(everything, features, target, family, params))
                metrics |= {"cv_r2_mean": cv["mean_test_r2"], "cv_r2_std": cv["std_test_r2"], "overfit_gap": cv["overfit_gap"]}
            history.append((run_id, target, family, {k2: json.dumps(v) for k2, v in params.items()}, metrics, admitted,
                            datetime.datetime.now()))
            if admitted:
                results.append((metrics["cv_r2_mean" if grouped else "test_r2"], family, model, metrics))
        score, family, model, metrics = max(results, key=lambda r: r[0])
        model.save(f"{store}/models/{target}")
        meta = {"target": target, "model_name": family, "features": features, "metrics": metrics, **flags,
                "trained_at": datetime.datetime.now().isoformat(), "n_samples": n_samples, "n_train": n_train,
                "params": model.params}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").text(f"{store}/meta/{target}")
        measured = [metrics.get(m) for m in ("cv_r2_mean", "cv_r2_std", "overfit_gap", "test_rmse", "test_mae", "test_r2", "test_mape")]
        return (target, family, *measured, n_samples, n_train, features, score), history

    found = run_parallel([(lambda t=t: select(t)) for t in targets])
    history = [run for _, runs in found for run in runs]
    spark.createDataFrame(history, RUN_SCHEMA).write.mode("append").parquet(f"{store}/runs")
    return spark.createDataFrame([selected for selected, _ in found], SELECTION_SCHEMA)


CATALOG_SCHEMA = (
    "target string, model_name string, features array<string>, metrics map<string,double>, "
    "use_engineering boolean, use_spatial_cv boolean, use_lags boolean, trained_at timestamp_ntz, n_samples bigint"
)


def _read_meta(spark: SparkSession, store: str, target: str) -> dict | None:
    try:
        return json.loads(spark.read.text(f"{store}/meta/{target}").first()[0])
    except Exception:
        return None


def load_catalog(spark: SparkSession, store: str, targets: Sequence[str],
                 default_features: Sequence[str]) -> tuple[DataFrame, dict]:
    """Saved models and their metadata; a target with metadata but no model is an error."""
    rows, models = [], {}
    for target in targets:
        meta = _read_meta(spark, store, target)
        try:
            model = FittedModel.load(f"{store}/models/{target}")
        except Exception:
            if meta is not None:
                raise FileNotFoundError(f"metadata for {target} but no saved model under {store}")
            continue
        models[target] = model
        if meta is None:
            rows.append((target, model.family, list(default_features), None, None, None, None, None, None))
        else:
            rows.append((target, meta["model_name"], meta["features"],
                         {k: float(v) for k, v in meta["metrics"].items()}, meta["use_engineering"],
                         meta["use_spatial_cv"], meta["use_lags"],
                         datetime.datetime.fromisoformat(meta["trained_at"]), int(meta["n_samples"])))
    return spark.createDataFrame(rows, CATALOG_SCHEMA), models


def read_runs(spark: SparkSession, store: str) -> DataFrame:
    """The run history appended by :func:`train_and_select`."""
    return spark.read.schema(RUN_SCHEMA).parquet(f"{store}/runs")
