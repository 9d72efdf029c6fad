"""Session-level helpers: the shared scratch folder, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and scratch tables.

    It is the one that ``spark.checkpoint.dir`` or the Spark context names.
    Only a session whose executors run inside the driver may do without and
    gets a fresh local folder; on a cluster a missing setting is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured = spark.conf.get(CHECKPOINT_CONF, None)
        if not configured:
            if context.master.split("[")[0] != "local":
                raise RuntimeError(f"{CHECKPOINT_CONF} is not set; executors need a shared folder for intermediate results")
            configured = tempfile.mkdtemp(prefix="run-")
        context.setCheckpointDir(configured)
    return spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder for written tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/panelcast/{name}-{uuid.uuid4().hex}"


def _located(spark: SparkSession, name: str) -> tuple:
    """A path and the file system that holds it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_written(spark: SparkSession, name: str) -> None:
    """Delete a folder that this run has written itself."""
    path, system = _located(spark, name)
    system.delete(path, True)


_open_scopes: list[list[str]] = []

PART_BYTES = 4 << 20  # a partition of a cut holds about so much, unless there are fewer than four for each core


def cut_lineage(df: DataFrame, fold: bool = True) -> DataFrame:
    """Write ``df`` to the shared folder and go on from there, so that a lost executor costs no earlier stage.

    Tiny partitions are read together, so that small results don't go through
    later stages as hundreds of tasks.  Without ``fold`` they stay as they are,
    for tables whose rows become many more in the next step.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    out = df.checkpoint(eager=True)
    rdd = out._jdf.queryExecution().logical().rdd()
    if not rdd.getCheckpointFile().isDefined():
        return out
    name = rdd.getCheckpointFile().get()
    if _open_scopes:
        _open_scopes[-1].append(name)
    path, system = _located(spark, name)
    enough = max(4 * spark.sparkContext.defaultParallelism, -(-system.getContentSummary(path).getLength() // PART_BYTES))
    return out.coalesce(enough) if fold and enough < rdd.getNumPartitions() else out


@contextmanager
def temporary_cuts(spark: SparkSession) -> Iterator[None]:
    """Delete what :func:`cut_lineage` writes inside the block once the block ends.

    Results that build on it have to be written before that.
    """
    _open_scopes.append([])
    try:
        yield
    finally:
        for path in _open_scopes.pop():
            remove_written(spark, path)


_proven_sizes: dict[tuple, int] = {}


def _file_states(df: DataFrame) -> tuple:
    """Path, length and time of change of every file that ``df`` reads."""
    states = []
    for file in sorted(df.inputFiles()):
        path, system = _located(df.sparkSession, file)
        status = system.getFileStatus(path)
        states.append((file, status.getLen(), status.getModificationTime()))
    return tuple(states)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after proving it has at most ``max_rows`` rows.

    A frame over the bound is returned unhinted and joins by shuffle instead.
    The check reads at most ``max_rows + 1`` rows.  Its result holds for the
    same plan over the same unchanged files, so repeated jobs don't repeat it.
    """
    files = _file_states(df)
    key = (df.semanticHash(), files, max_rows)
    n = _proven_sizes.get(key)
    if n is None:
        n = df.limit(max_rows + 1).count()
        if files:
            _proven_sizes[key] = n
    return F.broadcast(df) if n <= max_rows else df


# Reference tables (municipalities, aliases, statistics) are one row per
# municipality or alias; a few hundred thousand rows at most, even nationwide.
DIMENSION_ROW_LIMIT = 500_000
