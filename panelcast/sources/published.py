"""Source files in the form in which they are published: headed CSV with French column names.

Text comes through unchanged, also with delimiters, quotes or line breaks in
it.  An empty field is null and a quoted empty one is empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.csv import CENSUS_HEADERS, PERMIT_HEADERS, SALES_HEADERS, SCHOOL_HEADERS, conform_columns, csv_scan
from panelcast.sources.loaders import STAT_COLUMNS
from panelcast.sources.tables import SourceTables

STAT_HEADERS = {
    "code_insee": ["code_insee"], "nom_commune": ["nom_commune"], "geo_point": ["Geo Point", "geo_point"],
    **{name: [name] for name, _ in STAT_COLUMNS},
}
HEADERS = {
    "school_enrolment": SCHOOL_HEADERS, "property_sales": SALES_HEADERS, "building_permits": PERMIT_HEADERS,
    "population_census": CENSUS_HEADERS, "municipal_stats": STAT_HEADERS,
}
DELIMITERS = {"building_permits": "|"}  # all others use a semicolon


class PublishedTables(SourceTables):
    """Raw tables read from ``<root>/<name>.csv``; those in ``given`` are used as they are."""

    def __init__(self, spark, root: str, given: dict[str, DataFrame] | None = None):
        super().__init__(spark, root)
        self._frames.update(given or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.csv"

    def raw(self, name: str) -> DataFrame:
        if name not in self._frames:
            found = csv_scan(self.spark, self.path(name), DELIMITERS.get(name, ";"), multi_line=True)
            if name in HEADERS:
                found = conform_columns(found, HEADERS[name])
            if name == "municipal_stats":
                found = found.withColumns({c: F.col(c).try_cast(kind) for c, kind in STAT_COLUMNS})
            self._frames[name] = found
        return self._frames[name]

    def publish(self, name: str, rows: DataFrame) -> None:
        """Write ``rows`` as the source file of ``name``, under its published headers."""
        headers = HEADERS.get(name, {})
        named = rows.select(*[F.col(f"`{c}`").alias(headers[c][0] if c in headers else c) for c in rows.columns])
        (named.write.option("header", True).option("sep", DELIMITERS.get(name, ";")).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(self.path(name)))
