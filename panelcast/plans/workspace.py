"""A workspace wires the raw tables of one folder to the loaders and the panel.

Every property is a lazy DataFrame plan; nothing runs until a result is
written or collected.  Plans are built once per workspace and reused, so a
query that needs both the panel and a loaded table shares the same scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import panel as panel_ops
from panelcast.sources import loaders
from panelcast.sources.tables import SourceTables


class EnrolmentWorkspace:
    """Loaded tables and the panel for the raw tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.sources = SourceTables(spark, root)

    def raw(self, name: str) -> DataFrame:
        return self.sources.raw(name)

    @cached_property
    def aliases(self) -> DataFrame:
        return self.raw("name_aliases")

    @cached_property
    def municipalities(self) -> DataFrame:
        return loaders.load_municipalities(self.raw("municipalities"))

    @cached_property
    def stats(self) -> DataFrame:
        return loaders.load_municipal_stats(self.raw("municipal_stats"))

    @cached_property
    def schools(self) -> DataFrame:
        return loaders.load_schools(self.raw("school_enrolment"), self.municipalities, self.aliases)

    @cached_property
    def population(self) -> DataFrame:
        return loaders.load_population(self.raw("population_census"), self.municipalities)

    @cached_property
    def sales(self) -> DataFrame:
        return loaders.load_sales(self.raw("property_sales"), self.aliases)

    @cached_property
    def permits(self) -> DataFrame:
        return loaders.load_permits(self.raw("building_permits"), self.aliases)

    @cached_property
    def parcels(self) -> DataFrame:
        return loaders.load_parcels(self.raw("parcel_dwellings"))

    @cached_property
    def buildings(self) -> DataFrame:
        return loaders.load_buildings(self.raw("buildings"))

    @cached_property
    def projects(self) -> DataFrame:
        return loaders.load_projects(self.raw("housing_projects"))

    @cached_property
    def enrolment(self) -> DataFrame:
        return panel_ops.enrolment_by_year(self.schools, self.municipalities)

    @cached_property
    def panel(self) -> DataFrame:
        return panel_ops.build_panel(
            self.schools,
            self.municipalities,
            self.stats,
            self.sales,
            self.permits,
            self.parcels,
            self.buildings,
        )
