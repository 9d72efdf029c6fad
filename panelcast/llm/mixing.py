"""Mix sources to target weights with hash-threshold histograms.

Each document has a fixed hash.  A source takes the documents whose hash lies
below a threshold, so a larger budget always takes a superset.  Thresholds come
from word sums by source and hash bucket; only the bucket in which a budget
ends is summed again in finer buckets.  Nothing is sorted by document, and only
the per-source table is broadcast, after its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """Words that each source should give.

    ``sizes`` has source and source_size.  Sources take the weights in turn, by
    code point with null last, and share the total; no target passes
    ``most_copies`` times its source, and what is over goes to the others by
    weight.  That is one common level times weight, cut at each source's
    ceiling; the level is read off the sources in the order in which they fill.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ceiling = F.col("source_size") * most_copies
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sizes.withColumn("weight", weight.cast("double")).withColumn("fills_at", ceiling / F.col("weight"))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    full = F.coalesce(F.sum(ceiling).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(everything) - full) / open_weight
    levels = ranked.withColumn("level", level)
    common = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything)
    return levels.withColumn("common", common).select(
        "source", "source_size", F.least(ceiling.cast("double"), F.col("common") * F.col("weight")).alias("target"))


def _boundary(histogram: DataFrame) -> DataFrame:
    """Per source the bucket in which its budget ends, and the words below that bucket.

    ``histogram`` has source, bucket, words, and budget and below (words under the first bucket).
    """
    order = Window.partitionBy("source").orderBy("bucket")
    upto = F.col("below") + F.sum("words").over(order)
    return (
        histogram.withColumn("upto", upto)
        .groupBy("source")
        .agg(
            F.coalesce(F.min(F.when(F.col("upto") > F.col("budget"), F.col("bucket"))), F.max("bucket") + 1).alias("bucket"),
            F.coalesce(F.max(F.when(F.col("upto") <= F.col("budget"), F.col("upto"))), F.first("below")).alias("below"),
            F.min(F.when(F.col("upto") > F.col("budget"), F.col("upto"))).alias("above"),
        )
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    most_copies: int = 3,
    text: str = "text",
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """``documents`` with size, source_size, target, copies and taken.

    ``copies`` says how often the mix repeats a document, ``taken`` the words
    this gives.  A source's words end next to its target, within the documents
    of one bucket in 2**24.  Ids decide which documents get one copy more, so
    reruns agree and rows that repeat an id are treated alike; null ids share
    one place.  Null sources form one source, null texts have size 0, and an
    empty table gives an empty mix.  Input columns with the names of new ones
    are replaced.
    """
    new = ["size", "source_size", "target", "copies", "taken"]
    place = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(doc_id)), 64 - 2 * BUCKET_BITS)
    rows = documents.drop(*new).withColumns({"size": word_count(F.col(text)), "_place": place})
    counted = cut_lineage(
        rows.groupBy(F.col(source).alias("source"), F.col("_place").alias("place")).agg(F.sum("size").alias("words")))
    sizes = counted.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, most_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = cut_lineage(targets.withColumn("whole", whole).withColumn(
        "budget", F.col("target") - F.col("whole") * F.col("source_size")))

    def join(left: DataFrame, right: DataFrame, name: str = "source") -> DataFrame:
        right = right.withColumnRenamed("source", "_source")
        return left.join(right, left[name].eqNullSafe(right["_source"])).drop("_source")

    coarse = F.shiftright("place", BUCKET_BITS)
    first = _boundary(join(
        counted.groupBy("source", coarse.alias("bucket")).agg(F.sum("words").alias("words")),
        targets.select("source", "budget", F.lit(0).cast("long").alias("below"))))
    inside = join(counted, first.select("source", F.col("bucket").alias("edge"), "below")).where(coarse == F.col("edge"))
    fine = _boundary(join(
        inside.groupBy("source", F.col("place").alias("bucket"), "below").agg(F.sum("words").alias("words")),
        targets.select("source", "budget")))
    nearer = F.col("above") - F.col("budget") < F.col("budget") - F.col("below")
    limits = join(
        targets,
        first.select("source", F.shiftleft("bucket", BUCKET_BITS).alias("start"))
        .join(fine.withColumnRenamed("source", "_fine"), F.col("source").eqNullSafe(F.col("_fine")), "left")
        .join(targets.select(F.col("source").alias("_target"), "budget"), F.col("source").eqNullSafe(F.col("_target")))
        .select("source", F.coalesce(F.col("bucket") + F.when(nearer, 1).otherwise(0), F.col("start")).alias("limit")))
    limits = cut_lineage(limits.select(F.col("source").alias("_of"), "source_size", "target", "whole", "limit"))
    if limits.count() <= BROADCAST_SOURCES:
        limits = F.broadcast(limits)
    copies = (F.col("whole") + F.when(F.col("_place") < F.col("limit"), 1).otherwise(0)).cast("int")
    return (
        rows.join(limits, F.col(source).eqNullSafe(F.col("_of")))
        .withColumn("copies", copies)
        .withColumn("taken", F.col("size") * F.col("copies"))
        .drop("_of", "whole", "limit", "_place")
    )
