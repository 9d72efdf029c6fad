"""Shapley explanations of fitted regressors.

``tree_shap`` gives the exact path-dependent Shapley values (Lundberg et al.
2018) of every row: the node table of the boosted model (split feature,
threshold, children, training counts) is turned once into one rule per leaf,
and the rules are applied to whole Arrow batches; only the model, never the
data, passes through the driver.

``permutation_shap`` is model-agnostic: each explained row is expanded, in
Spark, into one forward and one reverse pass over a seeded feature order
against a bounded background sample, scored with one ``transform`` and
averaged, so the model is evaluated 2(p+1) x background times per row.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.models import FittedModel
from panelcast.operators.ranking import seeded_hash


def tree_tables(model: FittedModel) -> list[dict]:
    """Node arrays of every tree of a fitted ensemble."""
    nodes, trees = model.trees, []
    for start, end in zip(nodes.roots, [*nodes.roots[1:], len(nodes.left)]):
        left = np.where(nodes.left[start:end] >= 0, nodes.left[start:end] - start, -1)
        trees.append({"left": left, "right": np.where(left >= 0, left + 1, -1), "feature": nodes.feature[start:end],
                      "threshold": nodes.threshold[start:end], "value": nodes.value[start:end], "cover": nodes.cover[start:end]})
    return trees


def leaf_rules(tree: dict) -> list[tuple]:
    """Per leaf: the distinct features on its path, their bounds, and their shares when unknown.

    A row meets feature ``j`` of a leaf if ``low < x <= high``.  The share is the
    part of the training rows that the path's splits on that feature let
    through.  The last item is the leaf's value.
    """
    rules, open_nodes = [], [(0, {})]
    while open_nodes:
        node, met = open_nodes.pop()
        children = int(tree["left"][node]), int(tree["right"][node])
        if children[0] < 0:
            if met:
                low, high, share = np.array(list(met.values())).T
                rules.append((np.array(list(met)), low, high, share, float(tree["value"][node])))
            continue
        j, threshold = int(tree["feature"][node]), float(tree["threshold"][node])
        low, high, share = met.get(j, (-np.inf, np.inf, 1.0))
        for child, bounds in zip(children, ((low, min(high, threshold)), (max(low, threshold), high))):
            passed = float(tree["cover"][child] / tree["cover"][node])
            open_nodes.append((child, met | {j: (*bounds, share * passed)}))
    return rules


def add_contributions(x: np.ndarray, rules: list[tuple], phi: np.ndarray) -> None:
    """Add the leaves' exact Shapley values for the rows ``x`` to ``phi`` (both rows by features).

    Shapley's weight of a coalition of ``k`` among ``d`` features is the
    integral of t^k (1-t)^(d-1-k) over [0, 1].  The sum over all coalitions is
    therefore the integral of one product, a polynomial of degree d - 1, which
    Gauss-Legendre quadrature on (d + 1) // 2 points gives exactly.
    """
    points = {}
    for features, low, high, share, value in rules:
        d = len(features)
        if d not in points:
            t, w = np.polynomial.legendre.leggauss((d + 1) // 2)
            points[d] = (t + 1) / 2, w / 2
        t, w = points[d]
        met = ((x[:, features] > low) & (x[:, features] <= high)).astype(float)
        factors = share[None, :, None] * (1 - t) + met[:, :, None] * t
        others = (factors.prod(axis=1, keepdims=True) / factors) @ w
        phi[:, features] += value * (met - share) * others


def tree_contributions(x: np.ndarray, tree: dict, phi: np.ndarray) -> None:
    """Add one tree's path-dependent Shapley values for row ``x`` to ``phi``."""
    add_contributions(x[None, :], leaf_rules(tree), phi[None, :])


def expected_value(tree: dict) -> float:
    """Cover-weighted mean leaf value: the tree's prediction with no feature known."""
    leaves = tree["left"] < 0
    return float(np.sum(tree["value"][leaves] * tree["cover"][leaves]) / tree["cover"][0])


def tree_shap(rows: DataFrame, model: FittedModel, keys: Sequence[str]) -> DataFrame:
    """Long-format contributions (keys, feature, value, shap_value, base_value, prediction) for every row.

    ``prediction`` is the model's own; base value and contributions add up to it.
    """
    trees = tree_tables(model)
    features, keys = list(model.features), list(keys)
    base = float(model.trees.base + sum(expected_value(t) for t in trees))
    rules = [rule for t in trees for rule in leaf_rules(t)]
    shared = rows.sparkSession.sparkContext.broadcast(rules)
    types = dict(rows.dtypes)
    schema = ", ".join([f"{k} {types[k]}" for k in keys]) + (
        ", feature string, feature_value double, shap_value double, base_value double, prediction double"
    )

    def explain(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            phi = np.zeros_like(x)
            add_contributions(x, shared.value, phi)
            out = pdf[keys].loc[pdf.index.repeat(len(features))].reset_index(drop=True)
            yield out.assign(feature=features * len(pdf), feature_value=x.ravel(), shap_value=phi.ravel(),
                             base_value=base, prediction=pdf["_prediction"].repeat(len(features)).to_numpy())

    scored = model.transform(rows.select(*dict.fromkeys(keys + features)), out="_prediction")
    return scored.mapInPandas(explain, schema)


def permutation_shap(rows: DataFrame, model: FittedModel, keys: Sequence[str], background: int = 50,
                     seed: int = 42) -> DataFrame:
    """Permutation Shapley values against up to ``background`` seeded background rows."""
    features = list(model.features)
    p = len(features)
    keys = list(keys)
    bg_rows = (
        rows.select(*features, seeded_hash(seed, *keys).alias("_h"), *keys)
        .orderBy("_h", *keys).limit(background).select(*features).collect()
    )
    bg = F.array(*[F.array(*[F.lit(float(r[f])) for f in features]) for r in bg_rows])
    order = list(range(p))
    random.Random(seed).shuffle(order)
    pos_forward = [order.index(j) for j in range(p)]
    steps = rows.select(*keys, *[F.col(f).cast("double").alias(f) for f in features]).select(
        "*",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dir"), F.lit(s).alias("step")) for d in (0, 1) for s in range(p + 1)])).alias("_m"),
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit(len(bg_rows) - 1))).alias("_b"))
    masked = []
    for j, f in enumerate(features):
        pos = F.when(F.col("_m.dir") == 0, F.lit(pos_forward[j])).otherwise(F.lit(p - 1 - pos_forward[j]))
        masked.append(F.when(pos < F.col("_m.step"), F.col(f)).otherwise(bg[F.col("_b")][j]).alias(f))
    expanded = steps.select(*keys, F.col("_m.dir").alias("_dir"), F.col("_m.step").alias("_step"), "_b", *masked)
    scored = model.transform(expanded, out="_f")
    means = scored.groupBy(*keys, "_dir", "_step").agg(F.avg("_f").alias("_f"))
    w = Window.partitionBy(*keys, "_dir").orderBy("_step")
    gains = means.withColumn("_gain", F.lead("_f").over(w) - F.col("_f")).filter(F.col("_step") < p)
    feature_at = F.when(
        F.col("_dir") == 0, F.element_at(F.array(*[F.lit(features[j]) for j in order]), F.col("_step") + 1)
    ).otherwise(F.element_at(F.array(*[F.lit(features[j]) for j in reversed(order)]), F.col("_step") + 1))
    per_feature = gains.withColumn("feature", feature_at).groupBy(*keys, "feature").agg(
        F.avg("_gain").alias("shap_value")
    )
    base = means.filter(F.col("_step") == 0).groupBy(*keys).agg(F.avg("_f").alias("base_value"))
    full = means.filter(F.col("_step") == p).groupBy(*keys).agg(F.avg("_f").alias("prediction"))
    return per_feature.join(base, keys).join(full, keys)


def global_importance(contributions: DataFrame, top: int = 15) -> DataFrame:
    """Mean absolute contribution per feature, largest first, ``top`` shown."""
    agg = contributions.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    ranked = agg.orderBy(F.desc("mean_abs_shap"), F.asc("feature")).limit(top)
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_abs_shap"), F.asc("feature"))).cast("int"))


def local_explanation(contributions: DataFrame, filters: dict) -> DataFrame:
    """One row's features, values and contributions, largest magnitude first."""
    cond = F.lit(True)
    for k, v in filters.items():
        cond = cond & (F.col(k) == v)
    return contributions.filter(cond).orderBy(F.abs("shap_value").desc(), F.asc("feature"))
