"""Fixity audit of WARC replicas with hash trees.

Every record of a WARC file is a leaf.  A node above covers a fixed range of
byte offsets and hashes what lies in it, in order of offset; each level covers
``fanout`` times as much as the one below.  Two replicas are compared from the
top: only under ranges that differ are the next level's nodes looked at.  In
these ranges records are matched by id, because one lost or shortened record
moves all that follow it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import cut_lineage

RANGE_BYTES = 1 << 20
FANOUT = 32


def warc_record(url: Column, payload: Column, record_id: Column) -> Column:
    """The bytes of a WARC/1.0 resource record; null parts count as empty."""
    body = F.coalesce(payload.cast("binary"), F.lit(b""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x-record:"), F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit(b"\r\n\r\n"))


def record_index(records: DataFrame) -> DataFrame:
    """Where each record lies: file, record_id, offset, size and digest.

    ``records`` has file, record_id and record (the bytes); records lie in a
    file by id, those that repeat an id by digest.  Only the index is sorted,
    not the records.  A file holds what an archive keeps in one, a few GB.
    """
    short = records.select("file", "record_id", F.length("record").cast("long").alias("size"), F.sha2("record", 256).alias("digest"))
    order = Window.partitionBy("file").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return short.withColumn("offset", F.coalesce(F.sum("size").over(order), F.lit(0)))


def hash_tree(index: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes (file, node, digest) of each level, lowest first; node numbers count offset ranges."""
    part = F.struct(F.col("offset").alias("at"), "digest")
    node = F.floor(F.col("offset") / RANGE_BYTES).alias("node")
    tree = []
    for _ in range(levels):
        hashed = F.sha2(F.to_json(F.sort_array(F.collect_list(part))), 256).alias("digest")
        index = cut_lineage(index.groupBy("file", node).agg(hashed))
        tree.append(index)
        part = F.struct(F.col("node").alias("at"), "digest")
        node = F.floor(F.col("node") / FANOUT).alias("node")
    return tree


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Damaged records of ``replica``: file, offset, record_id, expected, found and damage.

    Both sides are indexes as :func:`record_index` makes them; ``damage`` is
    ``missing``, ``extra`` or ``changed``.  A record that only lies elsewhere in
    its file is intact; ``offset`` is its place in the original, or in the
    replica if it is extra.  Equal replicas and two empty ones give no row.  A
    null file name is a file like any other.
    """
    farthest = original.unionByName(replica).agg(F.max("offset")).first()[0] or 0
    levels, covered = 1, RANGE_BYTES
    while covered <= farthest:
        levels, covered = levels + 1, covered * FANOUT
    trees = list(zip(hash_tree(original, levels), hash_tree(replica, levels)))

    def differing(left: DataFrame, right: DataFrame) -> DataFrame:
        """Nodes of either side that the other lacks or has otherwise."""
        right = right.select(*[F.col(c).alias(f"_{c}") for c in right.columns])
        same = F.col("file").eqNullSafe(F.col("_file")) & (F.col("node") == F.col("_node"))
        return left.join(right, same, "full").where(~F.col("digest").eqNullSafe(F.col("_digest")))

    def under(table: DataFrame, suspects: DataFrame, node: Column) -> DataFrame:
        """Entries that lie in a suspect range."""
        return table.join(suspects, F.col("file").eqNullSafe(F.col("in_file")) & (node == F.col("in_node")), "left_semi")

    def ranges(found: DataFrame) -> DataFrame:
        file = F.when(F.col("node").isNull(), F.col("_file")).otherwise(F.col("file"))
        return cut_lineage(found.select(file.alias("in_file"), F.coalesce("node", "_node").alias("in_node")))

    suspects = ranges(differing(*trees[-1]))
    for left, right in reversed(trees[:-1]):
        parent = F.floor(F.col("node") / FANOUT)
        suspects = ranges(differing(under(left, suspects, parent), under(right, suspects, parent)))
    place = F.floor(F.col("offset") / RANGE_BYTES)
    columns = ["file", "record_id", "offset", "digest"]
    both = (
        under(original, suspects, place).select(*columns, F.lit(True).alias("ours"))
        .unionByName(under(replica, suspects, place).select(*columns, F.lit(False).alias("ours"))).repartition("file", "record_id"))

    def numbered(table: DataFrame, *keys: str) -> DataFrame:
        return table.withColumn("nth", F.row_number().over(Window.partitionBy(*keys, "ours").orderBy("offset")))

    # Equal records cancel out; what is left under an id was changed, lost or added.
    equal = ["file", "record_id", "digest"]
    left = numbered(both, *equal).groupBy(*equal, "nth").agg(
        F.count("*").alias("n"), F.first("offset").alias("offset"), F.first("ours").alias("ours")).where("n = 1").drop("n", "nth")
    of = lambda ours, column: F.max(F.when(F.col("ours") == ours, F.col(column)))
    return numbered(left, "file", "record_id").groupBy("file", "record_id", "nth").agg(
        F.coalesce(of(True, "offset"), of(False, "offset")).alias("offset"),
        of(True, "digest").alias("expected"), of(False, "digest").alias("found"),
    ).select("file", "offset", "record_id", "expected", "found",
             F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed").alias("damage"))
