"""Global ranks without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here rows are range-partitioned on the sort order, sorted inside each
partition and numbered locally; a tiny per-partition count table then gives
each partition its offset.  The only data shuffle is the range exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import DIMENSION_ROW_LIMIT, bounded_broadcast, cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "rank",
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based rank column following ``order`` (which must be a total order).

    With ``partition_by`` the rank restarts at 1 inside every group.  The
    result is materialised (checkpointed when a checkpoint folder is set) so
    that its numbering is stable across later actions.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    sort_cols = [F.col(c) for c in partition_by] + [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_rk_pid", F.spark_partition_id())
        .withColumn(
            "_rk_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_rk_pid").cast("bigint"), _LOCAL_BITS),
        )
    )
    staged = cut_lineage(ranged)
    sizes = staged.groupBy("_rk_pid").agg(F.count(F.lit(1)).alias("_rk_n"))
    # One row per range partition: a bounded table, so an unpartitioned window is fine here.
    offsets = sizes.select(
        "_rk_pid",
        (F.sum("_rk_n").over(Window.orderBy("_rk_pid").rowsBetween(Window.unboundedPreceding, -1))).alias(
            "_rk_off"
        ),
    )
    ranked = staged.join(F.broadcast(offsets), "_rk_pid").withColumn(
        "_rk_global", F.coalesce(F.col("_rk_off"), F.lit(0)) + F.col("_rk_local") + 1
    )
    if partition_by:
        starts = ranked.groupBy(*partition_by).agg(F.min("_rk_global").alias("_rk_start"))
        starts = starts.select(*[F.col(c).alias(f"_rk_key{i}") for i, c in enumerate(partition_by)], "_rk_start")
        same_group = None
        for i, c in enumerate(partition_by):
            cond = ranked[c].eqNullSafe(starts[f"_rk_key{i}"])
            same_group = cond if same_group is None else same_group & cond
        ranked = (
            ranked.join(bounded_broadcast(starts, DIMENSION_ROW_LIMIT), same_group)
            .withColumn(name, F.col("_rk_global") - F.col("_rk_start") + 1)
            .drop(*[f"_rk_key{i}" for i in range(len(partition_by))])
        )
    else:
        ranked = ranked.withColumn(name, F.col("_rk_global"))
    return ranked.drop("_rk_pid", "_rk_local", "_rk_off", "_rk_global", "_rk_start")


def group_quantiles(df: DataFrame, groups: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles of the non-null values: one row per group with the array ``quantiles``.

    The values are ranked over all tasks, so a group of any size is never held in one.
    """
    ranked = global_rank(df.filter(F.col(value).isNotNull()).select(*groups, value), [value], "_rank", groups)
    sizes = ranked.groupBy(*groups).agg(F.max("_rank").alias("_n")).select(
        *[F.col(g).alias(f"_of_{g}") for g in groups], "_n")
    same = F.lit(True)
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    sized = ranked.join(bounded_broadcast(sizes, DIMENSION_ROW_LIMIT), same)
    found = []
    for share in shares:
        at = (F.col("_n") - 1) * F.lit(float(share))
        low = F.max(F.when(F.col("_rank") - 1 == F.floor(at), F.col(value)))
        high = F.max(F.when(F.col("_rank") - 1 == F.ceil(at), F.col(value)))
        part = F.max(at - F.floor(at))
        found.append(F.when(part == 0, low).otherwise((1 - part) * low + part * high))
    return sized.groupBy(*groups).agg(F.array(*found).alias("quantiles"))


def seeded_hash(seed: int, *cols: str) -> Column:
    """A reproducible pseudo-random sort key from a seed and key columns (md5 hex)."""
    parts: list[Column] = [F.lit(str(seed))]
    for c in cols:
        parts += [F.lit(":"), F.col(c).cast("string")]
    return F.md5(F.concat(*parts))
