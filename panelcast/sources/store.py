"""A folder of versioned Parquet tables with replace-after-complete semantics.

Each replacement writes a new version folder; only when that write has
finished is a commit marker appended, and readers always take the newest
committed version.  A failed or empty load therefore never exposes partial
data, and the previous version stays readable.  Row counts are observed
during the write itself, without a second pass over the data.  Every write has
a folder of its own, so jobs that load at the same time do not disturb each
other.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class TableStore:
    """Versioned tables under ``root``: ``<root>/<table>/v=<version>`` plus ``_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def new_version() -> str:
        """A version name that sorts after all earlier ones."""
        return datetime.datetime.now().strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]

    def write_version(self, name: str, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` as a new, not yet visible version; return it and its row count."""
        version = self.new_version()
        obs = Observation(f"rows_{name}_{version[-8:]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("error").parquet(
            f"{self.root}/{name}/v={version}"
        )
        return version, int(obs.get["rows"])

    def commit(self, name: str, version: str) -> None:
        """Make ``version`` the current one by writing its commit marker."""
        self.spark.createDataFrame([(version,)], "version string").coalesce(1).write.text(
            f"{self.root}/{name}/_commits/of={version}"
        )

    def read_version(self, name: str, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}/v={version}")

    def store(self, name: str, df: DataFrame, keep_if_empty: bool = False) -> tuple[DataFrame, int]:
        """Write and commit a new version; return it as stored, and its row count.

        With ``keep_if_empty`` an empty result replaces no earlier version;
        it is committed only as the first one.
        """
        version, n = self.write_version(name, df)
        if n > 0 or not keep_if_empty or self.current_version(name) is None:
            self.commit(name, version)
        return self.read_version(name, version), n

    def replace(self, name: str, df: DataFrame, keep_if_empty: bool = False) -> int:
        """Like :meth:`store`, for callers that need only the row count."""
        return self.store(name, df, keep_if_empty)[1]

    def current_version(self, name: str) -> str | None:
        """The newest committed version, or None for a table never stored."""
        try:
            return self.spark.read.text(f"{self.root}/{name}/_commits/*").agg(F.max("value")).first()[0]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read(self, name: str) -> DataFrame:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.read_version(name, version)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an append-only table (e.g. the load log)."""
        df.write.parquet(f"{self.root}/{name}/part={self.new_version()}")

    def read_appended(self, name: str) -> DataFrame:
        """All rows ever appended to an append-only table."""
        return self.spark.read.parquet(f"{self.root}/{name}").drop("part")


def lasting_store(spark: SparkSession) -> TableStore:
    """The store that outlives a session: ``panelcast.store.dir``, by default a folder of the warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return TableStore(spark, spark.conf.get("panelcast.store.dir", f"{warehouse}/panelcast"))


def content_key(df: DataFrame) -> str:
    """A name for exactly these rows, in any order: changed data get another one, whatever their folder."""
    columns = sorted(df.columns)
    n, total = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()
    return f"{n}-{int(total or 0) % (1 << 64):016x}"


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], query: str, params: dict | None = None) -> DataFrame:
    """Run SQL with named ``:name`` parameters over the given tables, each registered as a temp view."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=params or {})
