"""Regressor families behind one interface: fit on a DataFrame, predict as a column.

Linear families (least squares, ridge) are solved from distributed moment
sums (:mod:`panelcast.operators.linear`); tree families are grown side by side
in tasks of their own (:mod:`panelcast.operators.trees`).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.linear import LinearModel, fit_linear
from panelcast.operators.trees import TreeEnsemble, TreeFit, fit_trees, grow_table, predictions, table_predictions
from panelcast.session import cut_lineage

FAMILIES = ["linear_regression", "ridge", "random_forest", "gradient_boosting"]

# Default hyper-parameters of each family, as in the untuned candidates.
DEFAULT_PARAMS = {
    "linear_regression": {},
    "ridge": {"alpha": 1.0},
    "random_forest": {"n_estimators": 100, "max_depth": 8, "min_samples_leaf": 1, "max_features": 1.0, "seed": 42},
    "gradient_boosting": {"n_estimators": 100, "max_depth": 4, "learning_rate": 0.1, "subsample": 1.0,
                          "min_samples_leaf": 1, "seed": 42},
}

@dataclass
class FittedModel:
    """A fitted regressor: its family, parameters, ordered features and target.

    Trees are either in ``trees`` or, if they may be many, in the table ``grown``.
    """

    family: str
    params: dict
    features: list[str]
    target: str
    linear: LinearModel | None = None
    trees: TreeEnsemble | None = None
    grown: DataFrame | None = None

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Append the prediction column ``out`` to ``df``."""
        if self.linear is not None:
            return df.withColumn(out, self.linear.predict())
        fit = TreeFit(self.family, self.params, tuple(self.features), self.target)
        if self.trees is not None:
            return df.withColumn(out, predictions(df, [fit], [self.trees])[0])
        numbered = cut_lineage(df.withColumn("_row", F.monotonically_increasing_id()))
        found = table_predictions(numbered, "_row", [fit], self.grown).select("_row", F.col("prediction").alias(out))
        return numbered.join(found, "_row").drop("_row")

    def describe(self) -> dict:
        return {"family": self.family, "params": self.params, "features": self.features, "target": self.target}

    def save(self, path: str) -> None:
        """Write the model under ``path``: metadata and linear terms as JSON, trees as a table of nodes or of pieces."""
        spark = SparkSession.getActiveSession()
        meta = dict(self.describe())
        if self.linear is not None:
            meta["intercept"] = self.linear.intercept
            meta["coef"] = [float(b) for b in self.linear.coef]
        elif self.grown is not None:
            meta["in_pieces"] = True
            self.grown.write.mode("overwrite").parquet(f"{path}/pieces")
        else:
            t = self.trees
            meta["intercept"] = t.base
            nodes = pa.table({"node": np.arange(len(t.left)), "is_root": np.isin(np.arange(len(t.left)), t.roots),
                              "feature": t.feature, "threshold": t.threshold, "left": t.left, "value": t.value, "cover": t.cover})
            spark.createDataFrame(nodes).write.mode("overwrite").parquet(f"{path}/nodes")
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").text(f"{path}/meta")

    @staticmethod
    def load(path: str) -> "FittedModel":
        spark = SparkSession.getActiveSession()
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        model = FittedModel(meta["family"], meta["params"], meta["features"], meta["target"])
        if "coef" in meta:
            model.linear = LinearModel(meta["features"], meta["intercept"], np.array(meta["coef"], dtype=float))
        elif meta.get("in_pieces"):
            model.grown = spark.read.parquet(f"{path}/pieces")
        else:
            nodes = spark.read.parquet(f"{path}/nodes").toPandas().sort_values("node")
            columns = {c: nodes[c].to_numpy() for c in ("feature", "threshold", "left", "value", "cover")}
            model.trees = TreeEnsemble(meta["intercept"], np.flatnonzero(nodes["is_root"]), **columns)
        return model


def tree_fit(family: str, params: dict | None, features: Sequence[str], target: str,
             held: tuple[str, object] | None = None) -> TreeFit:
    """A tree model to fit, with the family's defaults for parameters that are not given."""
    return TreeFit(family, dict(DEFAULT_PARAMS[family], **(params or {})), tuple(features), target, held)


def fit_tree_models(rows: DataFrame, fits: Sequence[TreeFit]) -> list[FittedModel]:
    """Fit all of ``fits`` side by side."""
    return [FittedModel(f.family, f.params, list(f.features), f.target, trees=m) for f, m in zip(fits, fit_trees(rows, fits))]


def fit_model(rows: DataFrame, features: Sequence[str], target: str, family: str,
              params: dict | None = None) -> FittedModel:
    """Fit one family on complete rows of ``features`` and ``target``.

    Forests may get a leaf for every row, so they stay a table.
    """
    if family == "random_forest":
        fit = tree_fit(family, params, features, target)
        return FittedModel(family, fit.params, list(features), target, grown=grow_table(rows, [fit]))
    if family not in ("linear_regression", "ridge"):
        return fit_tree_models(rows, [tree_fit(family, params, features, target)])[0]
    params = dict(DEFAULT_PARAMS[family], **(params or {}))
    features = list(features)
    alpha = float(params.get("alpha", 0.0)) if family == "ridge" else 0.0
    lin = fit_linear(rows.dropna(subset=features + [target]), features, target, alpha)
    return FittedModel(family, params, features, target, linear=lin)


def run_parallel(tasks: Sequence[Callable[[], object]], max_workers: int = 16) -> list:
    """Run independent Spark jobs from driver threads; results keep the task order."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))
