"""Explanation jobs: Shapley contributions of a boosted-tree enrolment model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import explain
from panelcast.operators.models import FittedModel, fit_model
from panelcast.plans.enrolment import ENTITY, PERIOD
from panelcast.plans.modelling import DEFAULT_TARGET, model_rows
from panelcast.plans.workspace import EnrolmentWorkspace
from panelcast.sources.store import content_key, lasting_store

KEYS = [ENTITY, PERIOD]


def explained_model(spark: SparkSession, root: str, target: str = DEFAULT_TARGET,
                    stages: int = 200) -> tuple[DataFrame, FittedModel]:
    """Model rows and a boosted-tree model (depth 4, rate 0.1), fitted once for the same rows and then stored."""
    rows, feats = model_rows(EnrolmentWorkspace(spark, root))
    store, name = lasting_store(spark), f"explained/{content_key(rows)}-{target}-{stages}"
    version = store.current_version(name)
    if version:
        return rows, FittedModel.load(f"{store.root}/{name}/v={version}")
    model = fit_model(rows, feats, target, "gradient_boosting",
                      {"n_estimators": stages, "max_depth": 4, "learning_rate": 0.1})
    version = store.new_version()
    model.save(f"{store.root}/{name}/v={version}")
    store.commit(name, version)
    return rows, model


def tree_shap(spark: SparkSession, root: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Exact path-dependent Shapley values of every row for a 200-stage boosted model."""
    rows, model = explained_model(spark, root, target)
    return explain.tree_shap(rows, model, KEYS)


def permutation_shap(spark: SparkSession, root: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Model-agnostic Shapley values against a seeded background of up to 50 rows."""
    rows, model = explained_model(spark, root, target)
    return explain.permutation_shap(rows, model, KEYS)


def global_importance(spark: SparkSession, root: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Mean absolute TreeSHAP value per feature, top 15."""
    return explain.global_importance(tree_shap(spark, root, target))


def local_explanation(spark: SparkSession, root: str, code: str | None = None, rentree: int | None = None,
                      target: str = DEFAULT_TARGET) -> DataFrame:
    """One municipality-year's feature values and contributions (default: smallest code, latest year)."""
    rows, model = explained_model(spark, root, target)
    if code is None:
        code = rows.agg(F.min(ENTITY)).first()[0]
    if rentree is None:
        rentree = rows.filter(F.col(ENTITY) == code).agg(F.max(PERIOD)).first()[0]
    wanted = rows.filter((F.col(ENTITY) == code) & (F.col(PERIOD) == rentree))
    return explain.local_explanation(explain.tree_shap(wanted, model, KEYS), {ENTITY: code, PERIOD: rentree})
