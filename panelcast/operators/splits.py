"""Train/test splits and fold assignments for panel rows.

Memberships depend only on a seed and the row or group key (an md5 sort key),
never on row order or partitioning, so a split is reproducible on any
cluster layout.  Ranks come from :func:`panelcast.operators.ranking.global_rank`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.ranking import global_rank, seeded_hash


def group_holdout(
    rows: DataFrame, key: str = "code_insee", test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """One row per group: ``is_test`` for exactly max(1, floor(G * test_size)) groups."""
    groups = rows.select(key).distinct().withColumn("_h", seeded_hash(seed, key))
    ranked = global_rank(groups, ["_h", key], name="_r")
    n_groups = ranked.select(F.max("_r")).scalar()
    n_test = F.greatest(F.lit(1), F.floor(n_groups * F.lit(test_size)))
    return ranked.select(key, (F.col("_r") <= n_test).alias("is_test"))


def row_holdout(
    rows: DataFrame, keys: tuple[str, ...] = ("code_insee", "rentree"), test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """One row per row key: ``is_test`` for exactly ceil(n * test_size) rows."""
    keyed = rows.select(*keys).withColumn("_h", seeded_hash(seed, *keys))
    ranked = global_rank(keyed, ["_h", *keys], name="_r")
    n_rows = ranked.select(F.max("_r")).scalar()
    n_test = F.ceil(n_rows * F.lit(test_size))
    return ranked.select(*keys, (F.col("_r") <= n_test).alias("is_test"))


def row_kfold(
    rows: DataFrame, keys: tuple[str, ...] = ("code_insee", "rentree"), k: int = 5, seed: int = 42
) -> DataFrame:
    """Shuffled contiguous folds: the first n mod k folds get floor(n/k)+1 rows, the rest floor(n/k)."""
    keyed = rows.select(*keys).withColumn("_h", seeded_hash(seed, *keys))
    ranked = global_rank(keyed, ["_h", *keys], name="_r")
    n = ranked.select(F.max("_r")).scalar()
    q = F.floor(n / F.lit(k))
    rem = n - q * F.lit(k)
    pos = F.col("_r") - 1
    big = rem * (q + 1)
    fold = F.when(pos < big, F.floor(pos / (q + 1))).otherwise(rem + F.floor((pos - big) / q))
    return ranked.select(*keys, fold.cast("int").alias("fold"))


def _class_schedule(loads: list[int], size: int, count: int) -> tuple[list[int], list[int], list[int]]:
    """Greedy placement of ``count`` equal groups of ``size`` rows into folds with ``loads``.

    Each group goes to the fold with the fewest rows, lowest number on ties.
    Returns the fold of each of the first P placements (P bounded by
    k * (max load gap / size + 1)), the repeating fold order after them, and
    the loads once all ``count`` groups are placed.
    """
    k = len(loads)
    top = max(loads)
    prefix_slots = []
    for j, a in enumerate(loads):
        m = 0
        while a + m * size < top:
            prefix_slots.append((a + m * size, j))
            m += 1
    prefix_slots.sort()
    prefix = [j for _, j in prefix_slots]
    first_after = sorted(
        ((a + max(0, math.ceil((top - a) / size)) * size, j) for j, a in enumerate(loads))
    )
    cycle = [j for _, j in first_after]
    placed = [0] * k
    for j in prefix[:count]:
        placed[j] += 1
    rest = max(0, count - len(prefix))
    full, extra = divmod(rest, k)
    for i, j in enumerate(cycle):
        placed[j] += full + (1 if i < extra else 0)
    return prefix, cycle, [a + size * p for a, p in zip(loads, placed)]


def group_kfold(rows: DataFrame, key: str = "code_insee", k: int = 5) -> DataFrame:
    """Greedy balanced group folds: largest groups first, each into the lightest fold.

    Groups are ordered by row count descending, then key.  Groups of equal
    size form a class; within a class the greedy choice follows a short
    prefix then a fixed cycle, so only one small schedule per distinct group
    size reaches the driver and every group's fold is computed in Spark from
    its rank inside its class.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    classes = sizes.groupBy("n_rows").agg(F.count(F.lit(1)).alias("_c")).orderBy(F.desc("n_rows")).collect()
    n_groups = sum(r["_c"] for r in classes)
    folds = max(1, min(k, n_groups))
    loads = [0] * folds
    schedule = []
    for r in classes:
        prefix, cycle, loads = _class_schedule(loads, int(r["n_rows"]), int(r["_c"]))
        schedule.append((int(r["n_rows"]), prefix, cycle))
    spark = rows.sparkSession
    plan = spark.createDataFrame(
        schedule, "n_rows bigint, _prefix array<int>, _cycle array<int>"
    )
    ranked = global_rank(sizes, [key], name="_t", partition_by=["n_rows"])
    t = F.col("_t") - 1
    p = F.size("_prefix")
    fold = F.when(t < p, F.element_at("_prefix", (t + 1).cast("int"))).otherwise(
        F.element_at("_cycle", ((t - p) % F.lit(folds) + 1).cast("int"))
    )
    return ranked.join(F.broadcast(plan), "n_rows").select(key, fold.cast("int").alias("fold"), "n_rows")


def fold_membership(assignment: DataFrame, key: str = "code_insee", k: int = 5) -> DataFrame:
    """Group-by-fold 0/1 matrix; ``n_folds`` > 1 marks a group split across folds."""
    wide = assignment.groupBy(key).pivot("fold", list(range(k))).agg(F.count(F.lit(1)))
    cols = [F.when(F.col(str(i)) > 0, 1).otherwise(0).cast("int").alias(f"fold_{i}") for i in range(k)]
    out = wide.select(key, *cols)
    return out.withColumn("n_folds", sum((F.col(f"fold_{i}") for i in range(k)), F.lit(0)).cast("int"))


def split_overlap(train: DataFrame, test: DataFrame, key: str = "code_insee") -> DataFrame:
    """Groups present on both sides of a split; empty for a correct group split."""
    return train.select(key).intersect(test.select(key))
