"""Near-duplicate detection with tensored MinHash bands.

A document is a set of word shingles.  Instead of one group of MinHash values
per hash table, two small collections of groups are computed and every pair of
groups, one from each side, is a table key.  ``sides`` squared tables thus cost
only twice ``sides`` groups.

Documents with equal sets are merged first.  Only documents that share a group
on both sides can meet in a table, so only these get table keys.  The lowest
document of each table bucket is compared with the others, and what that links
is merged.  Then documents that still lie in different components of a shared
bucket are compared, except pairs that the triangle inequality rules out and
pairs inside the bucket's largest component.  So a bucket of thousands of
copies costs about one comparison for each, and no candidate pair is lost.
Every link is confirmed on the full shingle sets.

Crowded buckets also hold many variants that are close but not close enough.
For their documents, rare shingles are told from common ones.  Two documents
that share no rare shingle can be no more alike than their common ones allow,
which rules most pairs out; those that share one are found through it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import append_columns
from panelcast.llm.components import connected_components
from panelcast.llm.exact_dedup import one_row_each, plain_ids, without_ids
from panelcast.llm.words import lower_ascii, mix, spaced_words, split_words, text_buffer, windows
from panelcast.session import cut_lineage

CROWD = 64  # a bucket with more members is crowded
RARE = 4  # a shingle in so many documents of crowded buckets, or fewer, is rare


def _shingles(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's shingles begin."""
    data, offsets = text_buffer(column)
    split = split_words(lower_ascii(data), offsets, spaced_words())
    hashes, first = windows(split, words, short=True)
    bounds = np.searchsorted(first, split.bounds)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
    return np.concatenate([np.empty(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _signature(part: pa.RecordBatch, text: str, words: int, sides: int, width: int) -> dict[str, pa.Array]:
    """Set size, a 128-bit fingerprint of the set and the MinHash groups of both sides."""
    hashes, bounds = _shingles(part.column(text), words)
    sizes = np.diff(bounds)
    full, groups = np.flatnonzero(sizes), np.zeros((len(sizes), 2 * sides), np.uint64)
    prints = np.zeros((len(sizes), 2), np.uint64)
    if full.size:
        begin = bounds[:-1][full]
        seeds = mix(np.arange(1, 2 * sides * width + 3, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        for k in range(2):
            prints[full, k] = np.add.reduceat(mix(hashes ^ seeds[-1 - k]), begin)
        for k in range(2 * sides):
            for seed in seeds[k * width:(k + 1) * width]:
                least = np.minimum.reduceat((hashes ^ seed) * (seed | np.uint64(1)), begin)
                groups[full, k] = mix(groups[full, k] * np.uint64(31) + least)
    return {
        "n_shingles": pa.array(sizes, pa.int64()),
        "print_a": pa.array(prints[:, 0].view(np.int64)), "print_b": pa.array(prints[:, 1].view(np.int64)),
        "groups": _lists(groups.ravel(), np.arange(len(sizes) + 1) * 2 * sides),
    }


def _compare(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """``pairs`` (a, b) with their distance (one minus the Jaccard similarity) and whether they are linked."""
    left = sets.select(F.col("class_id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("class_id").alias("b"), F.col("shingles").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b")).cast("long")
    union = F.size("_a") + F.size("_b") - F.col("common")
    return (
        pairs.join(right, "b").join(left, "a").withColumn("common", common).withColumn("union", union)
        .select("a", "b", (1 - F.col("common") / F.col("union")).alias("distance"),
                (100 * F.col("common") >= similarity * F.col("union")).alias("linked"))
    )


def near_duplicates(
    documents: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 5, similarity: int = 80,
    width: int = 3, missed: float = 2e-4,
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    A set holds the distinct runs of ``words`` words, A-Z lower-cased and split
    at white space; a text of fewer words is one shingle.  Documents are linked
    when their sets are at least ``similarity`` percent alike, and
    ``component_id`` is the smallest id reached over links.  A group joins
    ``width`` MinHash values, and there are as many groups on a side as it takes
    to miss a pair that is just similar enough with a chance of ``missed`` at
    most; closer pairs are missed far more seldom.

    Null texts and texts without words have an empty set and are linked with
    nothing.  Where ids repeat or are null, rows are told apart by id and text:
    each is compared and returned, rows with the component's id and text are all
    kept, and a component of null ids only has a null name.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    options = dict(words=words, similarity=similarity, width=width, missed=missed)
    if plain_ids(rows.select("doc_id")):
        return _near_duplicates(rows, **options)
    found = _near_duplicates(rows.withColumn("doc_id", _row_key("doc_id", "text")), **options)
    return found.select(F.col("doc_id.id").alias("doc_id"), "n_shingles", F.col("component_id.id").alias("component_id"), "kept")


def _row_key(doc_id: str, text: str) -> Column:
    """Tells rows apart whose ids repeat or are null; rows with an id come first."""
    return F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"),
                    F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text"))


def _near_duplicates(documents: DataFrame, words: int, similarity: int, width: int, missed: float) -> DataFrame:
    """:func:`near_duplicates` of ``doc_id`` and ``text``, where a text has one id and no id is null."""
    sides = math.ceil(math.log(missed / 2) / math.log(1 - (similarity / 100) ** width))
    signed = cut_lineage(append_columns(
        documents, lambda part: _signature(part, "text", words, sides, width),
        "n_shingles long, print_a long, print_b long, groups array<long>", keep=["doc_id"]))
    same = ["print_a", "print_b", "n_shingles"]
    classes = cut_lineage(signed.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("class_id"), F.first("groups").alias("groups")))
    members = signed.select("doc_id", *same).join(classes.drop("groups"), same, "left")
    chosen = classes.select("class_id", F.col("n_shingles").alias("size"), "groups")

    # Where one row becomes hundreds, a stated number of partitions keeps Spark from joining the small ones before that.
    spread = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # Groups that at least two classes share; a class goes on only with some on either side.
    grouped = chosen.select("class_id", "size", F.posexplode("groups").alias("place", "value"))
    shared = grouped.groupBy("place", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    active = grouped.join(shared, ["place", "value"]).repartition(spread, "class_id").groupBy("class_id", "size").agg(
        F.collect_set(F.struct("place", "value")).alias("held"))

    def side(of: Column) -> Column:
        return F.filter("held", lambda g: of(g["place"]))

    keys = F.flatten(F.transform(side(lambda p: p < sides), lambda x: F.transform(
        side(lambda p: p >= sides), lambda y: F.struct(
            F.xxhash64(x["place"], x["value"], y["place"], y["value"]).alias("bucket"), x["place"].alias("one"), y["place"].alias("two")))))
    tables = active.select("class_id", "size", F.inline(keys))
    counts = tables.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    buckets = cut_lineage(tables.join(counts, "bucket").withColumn("crowded", F.col("members") > CROWD).drop("members"))

    wanted = buckets.select("class_id").distinct().withColumnRenamed("class_id", "_wanted")
    sets = cut_lineage(append_columns(
        documents.select(F.col("doc_id").alias("class_id"), "text")
        .join(wanted, F.col("class_id") == F.col("_wanted"), "left_semi").dropDuplicates(["class_id"]),
        lambda part: {"shingles": _lists(*_shingles(part.column("text"), words))}, "shingles array<long>", keep=["class_id"]), fold=False)
    crowd = buckets.where("crowded").select("class_id").distinct()
    held = cut_lineage(sets.repartition(spread, "class_id").join(crowd, "class_id", "left_semi").select(
        "class_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")), fold=False)
    rare = cut_lineage(held.join(held.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") <= RARE), "shingle"))
    own = rare.groupBy("class_id").agg(F.count("*").alias("own"), F.first("size").alias("size"))

    def possible(size: str, own: str, shared: Column = F.lit(0)) -> Column:
        """Whether two sets can be alike enough, by their sizes and, where known for both, their rare shingles."""
        common = F.least(F.col("size") - F.col("own"), F.col(size) - F.col(own)) + shared
        most = F.coalesce(common, F.least("size", size))
        return 100 * most >= similarity * (F.col("size") + F.col(size) - most)

    other = rare.where("n > 1").select("shingle", F.col("class_id").alias("b"))
    akin = (
        rare.where("n > 1").join(other, "shingle").where("class_id < b").groupBy("class_id", "b").agg(F.count("*").alias("shared"))
        .join(own, "class_id").join(own.select(F.col("class_id").alias("b"), F.col("own").alias("_own"), F.col("size").alias("_size")), "b")
        .where(possible("_size", "_own", F.col("shared"))).select(F.col("class_id").alias("a"), "b"))
    hopeless = F.col("crowded") & (100 * (F.col("size") - F.col("own")) < similarity * F.col("size"))
    in_crowd = crowd.join(own.drop("size"), "class_id", "left").select("class_id", F.coalesce("own", F.lit(0)).alias("own"))
    buckets = buckets.join(in_crowd, "class_id", "left").where(~F.coalesce(hopeless, F.lit(False)))
    leaders = buckets.groupBy("bucket").agg(F.min(F.struct("class_id", "size", "own")).alias("first")).select(
        "bucket", F.col("first.class_id").alias("leader"), F.col("first.size").alias("_size"), F.col("first.own").alias("_own"))
    buckets = cut_lineage(buckets.join(leaders, "bucket"))
    first = cut_lineage(_compare(
        buckets.where(F.col("leader") < F.col("class_id")).where(possible("_size", "_own"))
        .select(F.col("leader").alias("a"), F.col("class_id").alias("b")).unionByName(akin).distinct(),
        sets, similarity))
    merged = connected_components(first.where("linked"))

    # What lies in different components of one bucket is compared as well.
    placed = (
        buckets.join(first.select(F.col("a").alias("leader"), F.col("b").alias("class_id"), "distance"), ["leader", "class_id"], "left")
        .join(merged.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("bucket", "one", "two", "class_id", "size", "own", F.coalesce("component", "class_id").alias("component"),
                F.when(F.col("class_id") == F.col("leader"), 0.0).otherwise(F.col("distance")).alias("distance")))
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts")).where(
        "parts > 1").select("bucket", F.col("top.component").alias("top"))
    # Half of each value is enough to tell where two documents meet first.
    mixed = cut_lineage(placed.join(largest, "bucket").join(
        chosen.select("class_id", F.transform("groups", lambda g: g.bitwiseAND(0x7FFFFFFF).cast("int")).alias("groups")), "class_id"))
    near = (100 - similarity) / 100 + 1e-9
    other = mixed.select("bucket", F.col("class_id").alias("b"), F.col("component").alias("_part"),
                         F.col("distance").alias("_far"), F.col("size").alias("_size"), F.col("own").alias("_own"),
                         F.col("groups").alias("_groups"))

    def met(start: Column, stop: Column) -> Column:
        """Whether two documents share a group at one of these places."""
        return F.arrays_overlap(F.slice("groups", start + 1, stop - start), F.slice("_groups", start + 1, stop - start))

    # A pair that meets in several buckets is taken from the first.
    rest = (
        mixed.where("component != top").join(other, "bucket")
        .where((F.col("component") != F.col("_part")) & possible("_size", "_own"))
        .where(F.coalesce(F.abs(F.col("distance") - F.col("_far")) <= near, F.lit(True)))
        .where(~met(F.lit(0), F.col("one")) & ~met(F.lit(sides), F.col("two")))
        .select(F.least("class_id", "b").alias("a"), F.greatest("class_id", "b").alias("b")).distinct()
        .join(first.select("a", "b"), ["a", "b"], "left_anti"))
    second = _compare(rest, sets, similarity)
    links = first.where("linked").select("a", "b").unionByName(second.where("linked").select("a", "b"))
    final = connected_components(links).withColumnRenamed("node", "class_id")
    component = F.coalesce("component", "class_id", "doc_id")
    return members.join(final, "class_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """One row of each component of :func:`near_duplicates`, with all its columns.

    Where ids repeat or are null, rows are told apart by id and text.
    """
    if plain_ids(documents.select(doc_id)):
        dropped = near_duplicates(documents, text, doc_id, **options).where("NOT kept").select("doc_id")
        return without_ids(documents, doc_id, dropped)
    key = _row_key(doc_id, text)
    kept = near_duplicates(documents.select(key.alias("doc_id"), F.col(text).alias("text")), **options)
    return one_row_each(documents, key, kept.where("kept").select("doc_id").distinct())
