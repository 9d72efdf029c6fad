"""The audited load: step order, row counts, warning and error paths, reruns."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelcast.plans import loading
from panelcast.plans.enrolment import STORED_TABLES
from panelcast.plans.etl import run_audited_load
from panelcast.sources.store import TableStore, lasting_store
from panelcast.sources.tables import RAW_TABLES, SourceTables


def _copy_tables(spark, src: str, dst: str, transform=None, skip=()):
    for t in RAW_TABLES:
        if t in skip:
            continue
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        if transform and t in transform:
            df = transform[t](df)
        df.write.parquet(os.path.join(dst, f"{t}.parquet"))


def test_audited_load_logs_every_step(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    log = run_audited_load(spark, SourceTables(spark, small_dir), store).collect()
    assert [r.table_name for r in log] == STORED_TABLES
    assert all(r.status == "ok" and r.message == "" for r in log)
    assert [r.loaded_at for r in log] == sorted(r.loaded_at for r in log)
    assert log[-1].rows_loaded == loading.build_panel(spark, small_dir).count()
    assert log[2].rows_loaded == loading.load_schools(spark, small_dir).count()
    again = run_audited_load(spark, SourceTables(spark, small_dir), store).collect()
    assert [r.rows_loaded for r in again] == [r.rows_loaded for r in log]
    assert store.read("ml_dataset_commune").count() == log[-1].rows_loaded
    assert spark.read.parquet(f"{store.root}/etl_runs").count() == 18


def test_empty_schools_keep_previous_table(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = run_audited_load(spark, SourceTables(spark, small_dir), store).collect()
    # Made-up input for the test: every school row moved to a department outside the territory.
    raw = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _copy_tables(spark, small_dir, raw, {"school_enrolment": lambda d: d.withColumn("code_departement", F.lit("2A"))})
    log = run_audited_load(spark, SourceTables(spark, raw), store).collect()
    schools = log[2]
    assert (schools.table_name, schools.rows_loaded, schools.status, schools.message) == (
        "ecoles_effectifs", 0, "warning", "Aucune donnée filtrée")
    assert store.read("ecoles_effectifs").count() == first[2].rows_loaded
    assert log[-1].status == "ok"


def test_failing_step_stops_the_run(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    raw = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _copy_tables(spark, small_dir, raw, skip=("property_sales",))
    log = run_audited_load(spark, SourceTables(spark, raw), store).collect()
    assert [r.table_name for r in log] == STORED_TABLES[:4] + ["load_mutations_dvf"]
    assert (log[-1].status, log[-1].rows_loaded) == ("error", 0)
    assert log[-1].message


def test_first_load_without_schools_gives_an_empty_panel(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # Made-up input for the test: every school row moved to a department outside the territory.
    raw = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _copy_tables(spark, small_dir, raw, {"school_enrolment": lambda d: d.withColumn("code_departement", F.lit("2A"))})
    log = run_audited_load(spark, SourceTables(spark, raw), store).collect()
    assert [r.table_name for r in log] == STORED_TABLES
    assert log[2].status == "warning"
    assert (log[-1].status, log[-1].rows_loaded) == ("ok", 0)


def test_single_loads_replace_their_table_and_log_it(spark, small_dir):
    store = lasting_store(spark)
    schools = loading.load_schools(spark, small_dir)
    assert store.read("ecoles_effectifs").count() == schools.count() > 0
    gaps = {r.code_insee for r in store.read("communes_sans_ecole").collect()}
    assert gaps == {r.code_insee for r in loading.coverage_gaps(spark, small_dir).collect()}
    before = store.read_appended("etl_runs").count()
    n = loading.load_parcels(spark, small_dir).count()
    loading.load_parcels(spark, small_dir)
    assert store.read("logements_parcelle").count() == n
    log = store.read_appended("etl_runs").orderBy("loaded_at").collect()
    assert len(log) == before + 2
    assert (log[-1].table_name, log[-1].rows_loaded, log[-1].status) == ("logements_parcelle", n, "ok")


def test_failing_single_load_is_logged_and_raised(spark):
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(Exception):
        loading.load_parcels(spark, empty)
    last = lasting_store(spark).read_appended("etl_runs").orderBy(F.desc("loaded_at")).first()
    assert (last.table_name, last.rows_loaded, last.status) == ("load_logements_parcelle", 0, "error")
