"""Load jobs over a folder of raw tables: each returns the typed table as a DataFrame.

These are the entry points a scheduler calls with a Spark session and the
folder that holds the raw tables.  The loads of source tables and of the panel
replace the stored table, add a row to the load log and return what they
stored.  :mod:`panelcast.plans.etl` runs them all in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import panel as panel_ops
from panelcast.plans.etl import load_table
from panelcast.plans.workspace import EnrolmentWorkspace
from panelcast.sources.store import lasting_store


def load_municipalities(spark: SparkSession, root: str) -> DataFrame:
    """Typed municipality reference table with padded codes."""
    return load_table(lasting_store(spark), "communes", lambda: EnrolmentWorkspace(spark, root).municipalities)


def load_municipal_stats(spark: SparkSession, root: str) -> DataFrame:
    """Census snapshot with padded codes and every listed statistic column."""
    return load_table(lasting_store(spark), "stats_communes", lambda: EnrolmentWorkspace(spark, root).stats)


def load_schools(spark: SparkSession, root: str) -> DataFrame:
    """Schools of the territory with resolved codes, school type and typed counts.

    Municipalities without any school go to the stored table
    ``communes_sans_ecole``.  If no row remains, the stored schools stay.
    """
    ws, store = EnrolmentWorkspace(spark, root), lasting_store(spark)
    schools = load_table(store, "ecoles_effectifs", lambda: ws.schools, keep_if_empty=True)
    store.replace("communes_sans_ecole", panel_ops.coverage_gaps(ws.municipalities, schools))
    return schools


def load_population(spark: SparkSession, root: str) -> DataFrame:
    """Census head counts for the territory's municipalities."""
    return load_table(lasting_store(spark), "population_2014", lambda: EnrolmentWorkspace(spark, root).population)


def load_sales(spark: SparkSession, root: str) -> DataFrame:
    """Resolved, typed property-sale lines."""
    return load_table(lasting_store(spark), "mutations_dvf", lambda: EnrolmentWorkspace(spark, root).sales)


def load_permits(spark: SparkSession, root: str) -> DataFrame:
    """Typed building permits, unresolved ones kept with a null code."""
    return load_table(lasting_store(spark), "permis_construire", lambda: EnrolmentWorkspace(spark, root).permits)


def load_parcels(spark: SparkSession, root: str) -> DataFrame:
    """Dwellings per parcel."""
    return load_table(lasting_store(spark), "logements_parcelle", lambda: EnrolmentWorkspace(spark, root).parcels)


def load_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Building register."""
    return load_table(lasting_store(spark), "referentiel_batiment", lambda: EnrolmentWorkspace(spark, root).buildings)


def load_projects(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded housing projects, cleaned and typed."""
    return EnrolmentWorkspace(spark, root).projects


def build_panel(spark: SparkSession, root: str) -> DataFrame:
    """The municipality-by-school-year panel of targets and features."""
    return load_table(lasting_store(spark), "ml_dataset_commune", lambda: EnrolmentWorkspace(spark, root).panel)


def enrolment_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per municipality and school year: enrolment totals, type totals and school counts."""
    return EnrolmentWorkspace(spark, root).enrolment


def permit_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time dwellings permitted per municipality code."""
    return panel_ops.permit_totals(EnrolmentWorkspace(spark, root).permits)


def trailing_sales_count(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines of the three calendar years before each (municipality, school year)."""
    ws = EnrolmentWorkspace(spark, root)
    keys = panel_ops.school_periods(ws.schools, ws.municipalities)
    return panel_ops.trailing_event_count(keys, ws.sales)


def global_stock_counts(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table row counts of parcel dwellings and buildings."""
    ws = EnrolmentWorkspace(spark, root)
    return panel_ops.global_stock_counts(ws.raw("parcel_dwellings"), ws.raw("buildings"))


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities without any loaded school row."""
    ws = EnrolmentWorkspace(spark, root)
    return panel_ops.coverage_gaps(ws.municipalities, ws.schools)
