"""Exact deduplication: group by a 128-bit content hash and the bytes themselves.

One shuffle brings equal texts together.  The hash comes first in the grouping
key and the text second, so Spark compares bytes wherever hashes agree and a
hash collision can never merge two texts.  Copies are combined before the
shuffle; a text that a third of all rows share crosses it once per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import bounded_broadcast, cut_lineage

SENT_IDS = 2_000_000  # ids or hashes that go to every task at once, up to about 100 MB


def group_copies(
    documents: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    largest: bool = False,
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    The smallest id of equal texts stays, or with ``largest`` the largest.
    Null texts equal empty ones.  Ids should be unique: rows that repeat an id
    count towards ``group_size`` and are marked alike; :func:`drop_copies` keeps
    one of them.  A null id stays only where its group has no other.
    """
    rows = documents.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    pick = F.max if largest else F.min
    groups = (
        rows.groupBy(content_hash(F.col("text")).alias("content_hash"), "text")
        .agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("content_hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    keyed = rows.select("doc_id", content_hash(F.col("text")).alias("content_hash"),
                        F.sha2("text", 256).alias("text_sha256"))
    return keyed.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def plain_ids(ids: DataFrame) -> bool:
    """Whether the only column of ``ids`` has no null and no value twice."""
    return ids.toDF("id").groupBy("id").count().where("count > 1 OR id IS NULL").isEmpty()


def without_ids(documents: DataFrame, doc_id: str, dropped: DataFrame) -> DataFrame:
    """``documents`` less those whose id is in the only column of ``dropped``.

    Up to ``SENT_IDS`` ids go to every task, so that no text has to move; more
    are joined by shuffle.
    """
    gone = bounded_broadcast(cut_lineage(dropped.toDF("id")), SENT_IDS)
    return documents.join(gone, documents[doc_id] == gone["id"], "left_anti")


def one_row_each(documents: DataFrame, key: Column, kept: DataFrame) -> DataFrame:
    """One row of ``documents`` for each ``key`` that ``kept`` has in its only column.

    Where several rows have a key, a hash of their columns decides.  The rows
    are already dealt out by key for the join, so the choice moves none.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    hashed = F.xxhash64(*[F.col(f"`{c}`") for c, kind in documents.dtypes if "map<" not in kind])
    found = documents.select(key.alias("key"), row.alias("row"), hashed.alias("hash")).join(kept.toDF("key"), "key", "left_semi")
    first = F.row_number().over(Window.partitionBy("key").orderBy("hash"))
    return found.withColumn("nth", first).where("nth = 1").select("row.*")


def drop_copies(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", largest: bool = False) -> DataFrame:
    """One row of ``documents`` for each text, with all its columns, even if ids repeat or are null.

    Hashes come first: only texts whose hash occurs more than once are brought
    together and compared.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    if plain_ids(rows.select("doc_id")):
        often = rows.groupBy(F.md5("text").alias("hash")).count().where("count > 1").select("hash")
        often = bounded_broadcast(cut_lineage(often), SENT_IDS)
        copies = group_copies(rows.join(often, F.md5("text") == often["hash"], "left_semi"), largest=largest)
        return without_ids(documents, doc_id, copies.where("NOT kept").select("doc_id"))
    kept = group_copies(rows, largest=largest).where("kept").select(
        F.struct(F.col("doc_id").alias("id"), F.col("text_sha256").alias("text")))
    key = F.struct(F.col(doc_id).alias("id"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text"))
    return one_row_each(documents, key, kept)
