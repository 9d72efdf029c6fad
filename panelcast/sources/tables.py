"""Raw source tables: one Parquet file (or folder) per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of the municipal school-enrolment panel.
RAW_TABLES = (
    "municipalities",
    "municipal_stats",
    "name_aliases",
    "population_census",
    "etl_runs",
    "school_enrolment",
    "property_sales",
    "building_permits",
    "parcel_dwellings",
    "buildings",
    "housing_projects",
)


class SourceTables:
    """Lazy access to the raw tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]
