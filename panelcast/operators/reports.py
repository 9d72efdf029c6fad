"""Dashboard reports: yearly totals, top-k lists, lookups and name resolution.

Top-k lists sort with an explicit tie-break and a limit, which Spark plans as
a per-partition top-k followed by a final merge (no full sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import normalize_lower, normalize_upper
from panelcast.plans.enrolment import ENTITY, PERIOD
from panelcast.session import DIMENSION_ROW_LIMIT, bounded_broadcast


def yearly_totals(enrolment: DataFrame) -> DataFrame:
    """Territory totals per school year and pupils per class (a ratio of sums)."""
    per_year = enrolment.groupBy(PERIOD).agg(
        F.sum("nb_eleves_maternelle").alias("nb_eleves_maternelle"),
        F.sum("nb_eleves_elementaire").alias("nb_eleves_elementaire"),
        F.sum("nb_classes").alias("nb_classes"),
    )
    total = F.col("nb_eleves_maternelle") + F.col("nb_eleves_elementaire")
    return per_year.select(
        PERIOD,
        "nb_eleves_maternelle",
        "nb_eleves_elementaire",
        "nb_classes",
        total.alias("total"),
        F.when(F.col("nb_classes") != 0, total / F.col("nb_classes")).alias("eleves_par_classe"),
    )


def panel_coverage(panel: DataFrame) -> DataFrame:
    """Rows, entities, periods, the sorted period list and rows per entity."""
    return panel.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(ENTITY).alias("n_entities"),
        F.count_distinct(PERIOD).alias("n_periods"),
        F.sort_array(F.collect_set(PERIOD)).alias("periods"),
    ).withColumn("rows_per_entity", F.try_divide(F.col("n_rows").cast("double"), F.col("n_entities")))


def etl_status(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest load-log rows and how many of them are ok."""
    newest = log.orderBy(
        F.desc("loaded_at"), F.asc("table_name"), F.asc("status"), F.asc("rows_loaded"), F.asc("message")
    ).limit(n)
    # At most n rows remain, so one window over them is bounded.
    everything = Window.partitionBy()
    return newest.select(
        "table_name", "rows_loaded", "status", "message", "loaded_at",
        F.count_if(F.col("status") == "ok").over(everything).alias("n_ok"),
    )


def school_mix(schools: DataFrame) -> DataFrame:
    """Loaded school rows per school type with priority-education flag totals."""
    return schools.groupBy("type_ecole").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("rep").cast("bigint").alias("n_rep"),
        F.sum("rep_plus").cast("bigint").alias("n_rep_plus"),
    )


def list_entities(municipalities: DataFrame) -> DataFrame:
    """All municipalities by name (code-point order), code for homonyms."""
    return municipalities.select(ENTITY, "nom_commune", "population", "densite_hab_km2").orderBy(
        "nom_commune", ENTITY
    )


def top_latest_period(enrolment: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` entities by pupils in the latest period of the whole table."""
    latest = enrolment.select(F.max(PERIOD)).scalar()
    return (
        enrolment.filter(F.col(PERIOD) == latest)
        .orderBy(F.col("nb_eleves_total").desc_nulls_first(), F.asc(ENTITY))
        .limit(n)
        .select(ENTITY, "nom_commune", PERIOD, "nb_eleves_maternelle", "nb_eleves_elementaire",
                "nb_classes", "nb_eleves_total")
    )


def top_permit_names(permits: DataFrame, n: int = 15) -> DataFrame:
    """Top ``n`` raw permit names by dwellings created, resolved or not."""
    return (
        permits.groupBy("commune")
        .agg(F.sum("logements_crees").cast("bigint").alias("logements"))
        .orderBy(F.col("logements").desc_nulls_last(), F.col("commune").asc_nulls_last())
        .limit(n)
    )


def top_sale_names(sales: DataFrame, n: int = 15) -> DataFrame:
    """Top ``n`` raw sale names by resolved sale lines, with mean price per m2."""
    return (
        sales.groupBy("nom_commune")
        .agg(F.count(F.lit(1)).alias("mutations"), F.avg("prix_bati_m2").alias("prix_m2"))
        .orderBy(F.desc("mutations"), F.asc("nom_commune"))
        .limit(n)
    )


def min_history(panel: DataFrame, min_periods: int = 5) -> DataFrame:
    """Entities with at least ``min_periods`` panel rows."""
    return (
        panel.groupBy(ENTITY)
        .agg(F.count(F.lit(1)).alias("n_periods"))
        .filter(F.col("n_periods") >= min_periods)
    )


def top_series(panel: DataFrame, target: str, n: int = 4, min_periods: int = 5) -> DataFrame:
    """Among entities with enough history, the ``n`` with the highest mean target."""
    eligible = panel.join(min_history(panel, min_periods).select(ENTITY), ENTITY, "left_semi")
    top = (
        eligible.groupBy(ENTITY)
        .agg(F.avg(F.col(target).cast("double")).alias("mean_value"))
        .filter(F.col("mean_value").isNotNull())
        .orderBy(F.desc("mean_value"), F.asc(ENTITY))
        .limit(n)
    )
    # At most n rows: a bounded window numbers them.
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("mean_value"), F.asc(ENTITY))).cast("int")
    )


def demographic_profile(municipalities: DataFrame, stats: DataFrame) -> DataFrame:
    """Municipalities with their census statistics, largest population first."""
    s = bounded_broadcast(
        stats.select(ENTITY, "natalite_2022", "cat_0_14_2020", "densite_2021", "pop_proj_2030"),
        DIMENSION_ROW_LIMIT,
    )
    return (
        municipalities.select(ENTITY, "nom_commune", "population")
        .join(s, ENTITY, "inner")
        .orderBy(F.col("population").desc_nulls_first(), F.asc(ENTITY))
    )


def entity_lookup(municipalities: DataFrame, stats: DataFrame, code: str) -> DataFrame:
    """One municipality's reference row and statistics; an unknown code fails the job."""
    probe = municipalities.sparkSession.range(1).select(F.lit(code).alias(ENTITY))
    muni = municipalities.filter(F.col(ENTITY) == code).select(
        ENTITY, "nom_commune", "population", "densite_hab_km2", F.lit(True).alias("_found")
    )
    s = stats.filter(F.col(ENTITY) == code).select(
        ENTITY, "pop_2020", "cat_0_14_2020", "natalite_2022", "densite_2021"
    )
    found = probe.join(muni, ENTITY, "left").join(s, ENTITY, "left")
    checked = F.when(F.col("_found").isNull(), F.raise_error(F.lit(f"unknown municipality code {code}")))
    return found.select(
        F.coalesce(checked.cast("string"), F.col(ENTITY)).alias(ENTITY),
        "nom_commune", "population", "densite_hab_km2", "pop_2020", "cat_0_14_2020",
        "natalite_2022", "densite_2021",
    )


def entity_history(enrolment: DataFrame, code: str) -> DataFrame:
    """One municipality's yearly classes and pupils, oldest first; no row fails the job."""
    rows = enrolment.filter(F.col(ENTITY) == code).select(
        PERIOD, "nb_classes", "nb_eleves_total", "nb_eleves_maternelle", "nb_eleves_elementaire"
    )
    probe = enrolment.sparkSession.range(1).select(F.lit(code).alias("_code"))
    guard = F.when(F.col(PERIOD).isNull(), F.raise_error(F.lit(f"no enrolment history for code {code}")))
    found = probe.join(rows.withColumn("_code", F.lit(code)), "_code", "left").drop("_code")
    return found.withColumn(PERIOD, F.coalesce(guard.cast("int"), F.col(PERIOD))).orderBy(PERIOD)


def resolve_names(
    schools_raw: DataFrame, sales_raw: DataFrame, permits_raw: DataFrame, aliases: DataFrame
) -> DataFrame:
    """How every raw name of schools, sales and permits resolves, with row counts."""
    def source(df: DataFrame, label: str, col: str, lookup: str) -> DataFrame:
        counted = df.groupBy(F.col(col).alias("raw_name")).agg(F.count(F.lit(1)).alias("n_rows"))
        norm = normalize_upper("raw_name") if lookup == "upper" else normalize_lower("raw_name")
        keys = bounded_broadcast(
            aliases.filter(F.col("lookup") == lookup)
            .select(F.col("alias").alias("normalized_name"), F.col("code_insee"))
            .distinct(),
            DIMENSION_ROW_LIMIT,
        )
        return (
            counted.withColumn("normalized_name", norm)
            .join(keys, "normalized_name", "left")
            .select(F.lit(label).alias("source"), "raw_name", "normalized_name", "code_insee", "n_rows")
        )

    return (
        source(schools_raw, "schools", "commune", "upper")
        .unionByName(source(sales_raw, "sales", "nom_commune", "upper"))
        .unionByName(source(permits_raw, "permits", "commune", "lower"))
    )
