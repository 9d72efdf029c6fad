"""CSV sources, header conforming, delimiter sniffing, the table store and parameterised SQL."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from panelcast.operators import splits
from panelcast.sources.csv import CENSUS_HEADERS, conform_columns, csv_scan, normalize_headers, sniff_delimiter
from panelcast.sources.loaders import load_municipalities, load_population
from panelcast.sources.store import TableStore, run_sql


def test_csv_scan_round_trip_matches_parquet(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "municipalities.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw.write.option("header", True).option("sep", ";").mode("overwrite").csv(f"{folder}/communes")
    back = csv_scan(spark, f"{folder}/communes", sep=";")
    got = sorted(map(tuple, load_municipalities(back).collect()), key=str)
    want = sorted(map(tuple, load_municipalities(raw).collect()), key=str)
    assert got == want


def test_published_headers_are_conformed(spark, small_dir):
    munis = load_municipalities(spark.read.parquet(os.path.join(small_dir, "municipalities.parquet")))
    census = spark.read.parquet(os.path.join(small_dir, "population_census.parquet"))
    published = census.select(
        F.col("code_geographique").alias("code géographique"),
        F.col("tranche_age").alias("âge regroupé (4 classes d'âges)"),
        F.col("nationalite").alias("indicateur de nationalité condensé (Français/Étranger)"),
        "sexe", "nb",
    )
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    published.write.option("header", True).option("sep", ";").csv(f"{folder}/pop")
    conformed = conform_columns(csv_scan(spark, f"{folder}/pop", sep=";"), CENSUS_HEADERS)
    assert load_population(conformed, munis).count() == load_population(census, munis).count()


def test_sniffed_delimiter_and_headers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/upload.csv", "w") as fh:
        fh.write(" Code_INSEE |Surface_m2|nb_pieces\n35238|80|4\n")
    assert sniff_delimiter(spark, f"{folder}/upload.csv") == "|"
    df = normalize_headers(csv_scan(spark, f"{folder}/upload.csv", sep="|"))
    assert df.columns == ["code_insee", "surface_m2", "nb_pieces"]


def test_store_replaces_only_complete_versions_and_sql_params(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert store.replace("t", spark.range(5)) == 5
    assert store.replace("t", spark.range(0), keep_if_empty=True) == 0
    assert store.read("t").count() == 5
    assert store.replace("t", spark.range(3)) == 3
    assert store.read("t").count() == 3
    out = run_sql(spark, {"t": store.read("t")}, "SELECT count(*) AS n FROM t WHERE id >= :lo", {"lo": 1})
    assert out.first().n == 2


def test_split_overlap(spark):
    df = spark.createDataFrame([(c, i) for c in "ABCDEFGH" for i in range(3)], "code_insee string, v int")
    flags = df.join(splits.group_holdout(df, "code_insee", 0.25, 42), "code_insee")
    train, test = flags.filter(~F.col("is_test")), flags.filter(F.col("is_test"))
    assert splits.split_overlap(train, test).count() == 0
    assert splits.split_overlap(df, df.filter(F.col("code_insee") == "A")).count() == 1
