"""The audited load: eight source loads then the panel, one log row per step.

Each step writes its table as a new version and commits it only once the
write is complete; the panel is built from the committed tables, so it sees
exactly what was stored.  A failing step is logged under ``load_<table>`` and
stops the run; the schools step keeps the previous table when nothing passes
its filters.  Every run reloads every table from its raw source.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import panel as panel_ops
from panelcast.plans.enrolment import NO_ROWS_MESSAGE
from panelcast.session import scratch_path
from panelcast.sources import loaders
from panelcast.sources.published import PublishedTables
from panelcast.sources.store import TableStore, lasting_store
from panelcast.sources.tables import SourceTables

LOG_SCHEMA = "table_name string, rows_loaded int, status string, message string, loaded_at timestamp_ntz"


LogRow = tuple[str, int, str, str, datetime.datetime]


def replace_table(store: TableStore, table: str, build: Callable[[], DataFrame],
                  keep_if_empty: bool = False) -> tuple[DataFrame, LogRow]:
    """Replace one stored table; return the rows as stored and the row for the load log."""
    rows, n = store.store(table, build(), keep_if_empty)
    if keep_if_empty and n == 0:
        return rows, (table, 0, "warning", NO_ROWS_MESSAGE, datetime.datetime.now())
    return rows, (table, n, "ok", "", datetime.datetime.now())


def failed_row(table: str, error: Exception) -> LogRow:
    """The log row of a load step that raised ``error``."""
    return f"load_{table}", 0, "error", str(error) or type(error).__name__, datetime.datetime.now()


def load_table(store: TableStore, table: str, build: Callable[[], DataFrame], keep_if_empty: bool = False) -> DataFrame:
    """One load on its own: replace the table and log it, or log the failure and raise it."""
    try:
        rows, entry = replace_table(store, table, build, keep_if_empty)
    except Exception as error:
        store.append("etl_runs", store.spark.createDataFrame([failed_row(table, error)], LOG_SCHEMA))
        raise
    store.append("etl_runs", store.spark.createDataFrame([entry], LOG_SCHEMA))
    return rows


def run_audited_load(spark: SparkSession, raw: SourceTables, store: TableStore, without: Sequence[str] = ()) -> DataFrame:
    """Run every load step but those in ``without`` into ``store`` and return the log rows of this run."""
    log: list[LogRow] = []
    stored: dict[str, DataFrame] = {}

    steps: list[tuple[str, Callable[[], DataFrame]]] = [
        ("communes", lambda: loaders.load_municipalities(raw.raw("municipalities"))),
        ("stats_communes", lambda: loaders.load_municipal_stats(raw.raw("municipal_stats"))),
        ("ecoles_effectifs",
         lambda: loaders.load_schools(raw.raw("school_enrolment"), stored["communes"], raw.raw("name_aliases"))),
        ("population_2014", lambda: loaders.load_population(raw.raw("population_census"), stored["communes"])),
        ("mutations_dvf", lambda: loaders.load_sales(raw.raw("property_sales"), raw.raw("name_aliases"))),
        ("permis_construire", lambda: loaders.load_permits(raw.raw("building_permits"), raw.raw("name_aliases"))),
        ("logements_parcelle", lambda: loaders.load_parcels(raw.raw("parcel_dwellings"))),
        ("referentiel_batiment", lambda: loaders.load_buildings(raw.raw("buildings"))),
        ("ml_dataset_commune", lambda: panel_ops.build_panel(
            stored["ecoles_effectifs"], stored["communes"], stored["stats_communes"], stored["mutations_dvf"],
            stored["permis_construire"], stored["logements_parcelle"], stored["referentiel_batiment"],
        )),
    ]
    for table, build in steps:
        if table in without:
            continue
        try:
            rows, entry = replace_table(store, table, build, keep_if_empty=table == "ecoles_effectifs")
            # Without new school rows the panel is built from the schools stored before.
            stored[table] = store.read(table) if entry[2] == "warning" else rows
        except Exception as error:
            log.append(failed_row(table, error))
            break
        log.append(entry)
    result = spark.createDataFrame(log, LOG_SCHEMA)
    store.append("etl_runs", result)
    return result


def etl_audited_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw tables under ``root`` into the lasting store; the run's log rows."""
    return run_audited_load(spark, SourceTables(spark, root), lasting_store(spark))


PANEL_SOURCES = ("municipalities", "municipal_stats", "school_enrolment", "property_sales", "building_permits",
                 "parcel_dwellings", "buildings")


def load_published(spark: SparkSession, files: PublishedTables, store: TableStore) -> DataFrame:
    """Load the published source files of the panel into ``store``, logging every step; the stored panel."""
    log = run_audited_load(spark, files, store, without=["population_2014"])
    failed = log.where("status = 'error'").select("table_name", "message").first()
    if failed:
        raise RuntimeError(f"{failed[0]}: {failed[1]}")
    return store.read("ml_dataset_commune")


def csv_to_panel(spark: SparkSession, root: str) -> DataFrame:
    """Publish the raw tables as CSV files, load them from there and build the panel.

    The alias dictionary is no published file and is used as it is.
    """
    tables = SourceTables(spark, root)
    files = PublishedTables(spark, scratch_path(spark, "published"), {"name_aliases": tables.raw("name_aliases")})
    for name in PANEL_SOURCES:
        files.publish(name, tables.raw(name))
    return load_published(spark, files, lasting_store(spark))
