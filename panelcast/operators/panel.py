"""Panel construction: per-entity, per-period aggregates joined into one table.

All fact tables are aggregated to (entity, period) *before* they are joined,
so the joins only ever see one row per key; partial (map-side) aggregation
keeps a dominant entity from overloading a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.plans.enrolment import PANEL_STATISTICS
from panelcast.session import DIMENSION_ROW_LIMIT, bounded_broadcast


def enrolment_by_year(schools: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per (year, code, name): sums, sums by school type, priority flags and school count."""
    names = bounded_broadcast(
        municipalities.select("code_insee", F.col("nom_commune").alias("_name")), DIMENSION_ROW_LIMIT
    )
    per_key = schools.groupBy("rentree", "code_insee").agg(
        F.sum("nb_classes").alias("nb_classes"),
        F.sum("nb_eleves_total").alias("nb_eleves_total"),
        F.sum("nb_eleves_maternelle").alias("nb_eleves_maternelle"),
        F.sum("nb_eleves_elementaire").alias("nb_eleves_elementaire"),
        F.sum(
            F.when(F.col("type_ecole") == "MATERNELLE", F.col("nb_eleves_maternelle")).otherwise(F.lit(0.0))
        ).alias("nb_eleves_ecoles_mat"),
        F.sum(
            F.when(F.col("type_ecole") == "ELEMENTAIRE", F.col("nb_eleves_elementaire")).otherwise(F.lit(0.0))
        ).alias("nb_eleves_ecoles_elem"),
        F.count_if(F.col("rep") == 1).alias("nb_ecoles_rep"),
        F.count_if(F.col("rep_plus") == 1).alias("nb_ecoles_rep_plus"),
        F.count(F.lit(1)).alias("nb_ecoles"),
    )
    return per_key.join(names, "code_insee", "left").select(
        "rentree",
        "code_insee",
        F.col("_name").alias("nom_commune"),
        "nb_classes",
        "nb_eleves_total",
        "nb_eleves_maternelle",
        "nb_eleves_elementaire",
        "nb_eleves_ecoles_mat",
        "nb_eleves_ecoles_elem",
        "nb_ecoles_rep",
        "nb_ecoles_rep_plus",
        "nb_ecoles",
    )


def permit_totals(permits: DataFrame) -> DataFrame:
    """All-time dwellings created per non-null code, whatever the date or state."""
    return (
        permits.filter(F.col("code_insee").isNotNull())
        .groupBy("code_insee")
        .agg(F.sum(F.coalesce(F.col("logements_crees"), F.lit(0)).cast("bigint")).alias("nb_permis_logements"))
    )


def trailing_counts(
    events: DataFrame,
    key: str = "code_insee",
    period: str = "rentree",
    event_period: str = "annee",
    window: int = 3,
    name: str = "nb_mutations",
) -> DataFrame:
    """Per (key, period): the events whose period lies in ``period-window .. period-1``.

    A range join rewritten as an equi-join: events are first counted per
    (key, event period) with map-side partial aggregation, then each count is
    fanned out to the ``window`` later periods it contributes to and summed.
    The result has one row per key and period, however many events there are.
    """
    counts = (
        events.filter(F.col(event_period).isNotNull() & F.col(key).isNotNull())
        .groupBy(key, event_period)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    fanned = counts.select(
        key,
        F.explode(F.sequence(F.col(event_period) + 1, F.col(event_period) + window)).alias(period),
        "_n",
    )
    return fanned.groupBy(key, period).agg(F.sum("_n").alias(name))


def trailing_event_count(
    keys: DataFrame,
    events: DataFrame,
    key: str = "code_insee",
    period: str = "rentree",
    event_period: str = "annee",
    window: int = 3,
    name: str = "nb_mutations",
) -> DataFrame:
    """Trailing event counts for the distinct (key, period) pairs of ``keys``; pairs without events are absent."""
    per_target = trailing_counts(events, key, period, event_period, window, name)
    return keys.select(key, period).distinct().join(per_target, [key, period], "inner")


def school_periods(schools: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Distinct (code, year) pairs of loaded schools whose code is a municipality."""
    codes = bounded_broadcast(municipalities.select("code_insee").distinct(), DIMENSION_ROW_LIMIT)
    return schools.select("code_insee", "rentree").join(codes, "code_insee", "left_semi").distinct()


def global_stock_counts(parcels: DataFrame, buildings: DataFrame) -> DataFrame:
    """One row: whole-table row counts of parcel dwellings and buildings."""
    n_parcels = parcels.select(F.count(F.lit(1)).alias("nb_logements_parcelle"))
    return n_parcels.select(
        "nb_logements_parcelle",
        buildings.select(F.count(F.lit(1))).scalar().alias("nb_batiments"),
    )


def build_panel(
    schools: DataFrame,
    municipalities: DataFrame,
    stats: DataFrame,
    sales: DataFrame,
    permits: DataFrame,
    parcels: DataFrame,
    buildings: DataFrame,
) -> DataFrame:
    """The municipality-by-school-year panel of targets and features (16 columns)."""
    targets = schools.groupBy("code_insee", "rentree").agg(
        F.sum("nb_eleves_maternelle").alias("nb_eleves_maternelle"),
        F.sum("nb_eleves_elementaire").alias("nb_eleves_elementaire"),
        F.sum("nb_classes").alias("nb_classes"),
    )
    munis = bounded_broadcast(municipalities.select("code_insee", "population"), DIMENSION_ROW_LIMIT)
    stat_cols = bounded_broadcast(
        stats.select("code_insee", *[F.col(src).alias(dst) for dst, src in PANEL_STATISTICS]),
        DIMENSION_ROW_LIMIT,
    )
    sales_counts = trailing_counts(sales)
    permits_per_code = permit_totals(permits)
    return (
        targets.join(munis, "code_insee", "inner")
        .join(stat_cols, "code_insee", "left")
        .join(sales_counts, ["code_insee", "rentree"], "left")
        .join(permits_per_code, "code_insee", "left")
        .select(
            F.col("code_insee"),
            F.col("rentree").cast("int"),
            F.col("nb_eleves_maternelle").cast("double"),
            F.col("nb_eleves_elementaire").cast("double"),
            F.col("nb_classes").cast("double"),
            F.col("population").cast("bigint"),
            F.col("pop_0_14_pct").cast("double"),
            F.col("natalite").cast("double"),
            F.col("densite").cast("double"),
            F.col("log_collectif").cast("bigint"),
            F.col("log_individuel").cast("bigint"),
            F.col("plh_logements").cast("bigint"),
            F.coalesce(F.col("nb_mutations"), F.lit(0)).cast("bigint").alias("nb_mutations"),
            parcels.select(F.count(F.lit(1))).scalar().alias("nb_logements_parcelle"),
            buildings.select(F.count(F.lit(1))).scalar().alias("nb_batiments"),
            F.coalesce(F.col("nb_permis_logements"), F.lit(0)).cast("bigint").alias("nb_permis_logements"),
        )
    )


def coverage_gaps(municipalities: DataFrame, schools: DataFrame) -> DataFrame:
    """Municipalities with no loaded school row."""
    return municipalities.join(
        schools.select("code_insee").distinct(), "code_insee", "left_anti"
    ).select("code_insee", "nom_commune")
