"""Scoring: enrolment predictions per municipality and housing-project impact.

Every municipality is scored once per target (one ``transform`` per model
over the whole serving table); projects are then joined to those scores, so
a batch of any size costs one join instead of one model call per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import py_round
from panelcast.operators.features import serving_lags
from panelcast.operators.models import FittedModel
from panelcast.session import DIMENSION_ROW_LIMIT, bounded_broadcast
from panelcast.plans.enrolment import (
    CHILDREN_PER_DWELLING,
    ENTITY,
    PRESCHOOL_SHARE,
    PUPILS_PER_CLASS,
    REFERENCE_ROOMS,
    REFERENCE_SURFACE_M2,
    ROOMS_FACTOR_CAP,
    SURFACE_FACTOR_CAP,
)

LAG_MARKERS = ("_lag", "_rolling", "_delta")


def validate_projects(projects: DataFrame) -> DataFrame:
    """Projects with ``reasons`` (broken rules, in rule order) and ``is_valid``."""
    rules = [
        ("code_insee", F.col("code_insee").isNull()),
        ("surface_m2", F.col("surface_m2").isNull() | (F.col("surface_m2") <= 0)),
        ("nb_pieces", F.col("nb_pieces").isNull() | (F.col("nb_pieces") < 1)),
        ("nb_logements", F.col("nb_logements").isNull() | (F.col("nb_logements") < 1)),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return projects.withColumn("reasons", reasons).withColumn("is_valid", F.size("reasons") == 0)


def housing_impact(valid: DataFrame) -> DataFrame:
    """Children, preschool and elementary pupils and classes added by each project."""
    s = F.when(F.col("surface_m2") > 0, F.least(F.col("surface_m2") / REFERENCE_SURFACE_M2, F.lit(SURFACE_FACTOR_CAP))).otherwise(1.0)
    r = F.when(F.col("nb_pieces") > 0, F.least(F.col("nb_pieces") / REFERENCE_ROOMS, F.lit(ROOMS_FACTOR_CAP))).otherwise(1.0)
    children = F.col("nb_logements") * F.lit(CHILDREN_PER_DWELLING) * s * r
    return valid.withColumn("_children", children).select(
        "*",
        py_round(F.col("_children"), 2).alias("enfants_estimes"),
        py_round(F.col("_children") * PRESCHOOL_SHARE, 2).alias("maternelle_estimee"),
        py_round(F.col("_children") * (1 - PRESCHOOL_SHARE), 2).alias("elementaire_estimee"),
        py_round(F.col("_children") / PUPILS_PER_CLASS, 2).alias("classes_supplementaires"),
    ).drop("_children")


def serving_table(latest: DataFrame, cold: DataFrame, panel: DataFrame | None, models: Mapping[str, FittedModel]) -> DataFrame:
    """One feature row per municipality: newest panel row, else cold-start row, plus lags if needed."""
    cols = [c for c in cold.columns if c in latest.columns]
    table = latest.select(*cols).unionByName(cold.select(*cols))
    needs_lags = any(any(m in f for m in LAG_MARKERS) for model in models.values() for f in model.features)
    if needs_lags and panel is not None:
        table = table.join(serving_lags(panel), ENTITY, "left")
    return table


def score_entities(
    municipalities: DataFrame, serving: DataFrame, models: Mapping[str, FittedModel],
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Predictions per municipality: each target's model on its ordered features, absent or null as 0."""
    names = names or {"nb_eleves_maternelle": "pred_maternelle", "nb_eleves_elementaire": "pred_elementaire",
                      "nb_classes": "pred_classes"}
    scored = municipalities.select(ENTITY, "nom_commune").join(
        serving.drop("nom_commune"), ENTITY, "left"
    )
    raw = {}
    for target, out in names.items():
        model = models[target]
        fill = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) if f in scored.columns else F.lit(0.0).alias(f)
                for f in model.features]
        keep = [c for c in scored.columns if c not in model.features]
        prepared = scored.select(*keep, *fill)
        scored = model.transform(prepared, out=f"_raw_{out}")
        raw[out] = f"_raw_{out}"

    def clip0(c):
        return F.when(c < 0, F.lit(0.0)).otherwise(c)

    total = F.col(raw["pred_maternelle"]) + F.col(raw["pred_elementaire"])
    return scored.select(
        ENTITY, "nom_commune",
        *[clip0(py_round(F.col(raw[o]), 1)).alias(o) for o in names.values()],
        clip0(py_round(total, 1)).alias("pred_total"),
    )


def score_projects(projects: DataFrame, entity_scores: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Scored valid projects and rejected projects with reasons.

    A well-formed code that is not a municipality gives ``known`` = false
    and null municipality columns; with ``strict`` it fails the batch.
    """
    checked = validate_projects(projects)
    rejected = checked.filter(~F.col("is_valid")).select("projet_id", "code_insee", "surface_m2", "nb_pieces",
                                                          "nb_logements", "reasons")
    valid = housing_impact(checked.filter(F.col("is_valid")))
    scores = entity_scores.select(
        ENTITY, "nom_commune", F.col("pred_maternelle").alias("effectif_maternelle_commune"),
        F.col("pred_elementaire").alias("effectif_elementaire_commune"), F.lit(True).alias("_known"),
    )
    # One score row per municipality: a bounded table, broadcast after its size check.
    joined = valid.join(bounded_broadcast(scores, DIMENSION_ROW_LIMIT), ENTITY, "left").withColumn("known", F.coalesce(F.col("_known"), F.lit(False)))
    if strict:
        joined = joined.withColumn(
            "known", F.when(F.col("known"), F.col("known")).otherwise(F.raise_error(F.concat(F.lit("unknown municipality code "), F.col(ENTITY))).cast("boolean"))
        )
    scored = joined.select(
        "projet_id", ENTITY, "nom_commune", "known", "surface_m2", "nb_pieces", "nb_logements",
        "enfants_estimes", "maternelle_estimee", "elementaire_estimee", "classes_supplementaires",
        "effectif_maternelle_commune", "effectif_elementaire_commune",
    )
    return scored, rejected
