"""Ranked lexical search: the best documents for every query text.

Documents are searched where they lie.  A first pass counts in how many
documents each query term occurs; a second one turns every block of documents
into posting lists of the query terms and works through them one term at a time,
rarest first.  A document gets an accumulator when a term first meets it.  Once
the terms that are left can't lift a new document to the score that the
``top``-th one has already, no more accumulators are created, and only those
that exist are updated, so their scores stay exact.  Scores of earlier blocks
count as well, which leaves long lists of common terms mostly untouched.

Each task hands on its best ``top`` documents for each query, and these are
ranked together.  Queries go to every task in groups of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.words import letter_digit_words, lower_ascii, slices, split_words, text_buffer
from panelcast.session import cut_lineage

BLOCK_BYTES = 8 << 20
UNIT = 1_000_000_000


@dataclass
class Queries:
    """Terms of a group of queries, as sorted hashes, and the numbers of each query's terms."""

    hashes: np.ndarray
    terms: list[np.ndarray]
    weights: np.ndarray | None = None  # of each term, once document counts are known

    def ordered(self) -> list[np.ndarray]:
        """Each query's terms, rarest first."""
        return [t[np.argsort(-self.weights[t], kind="stable")] for t in self.terms]


def _hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and where each text's terms begin."""
    data, offsets = text_buffer(column)
    words = split_words(lower_ascii(data), offsets, letter_digit_words())
    return words.hashes, words.bounds


def read_queries(texts: list[str]) -> Queries:
    """The distinct terms of each text."""
    hashes, bounds = _hashes(pa.array(texts, pa.string()))
    known, number = np.unique(hashes, return_inverse=True)
    return Queries(known, [np.unique(number[a:b]) for a, b in zip(bounds, bounds[1:])])


def _occurrences(column: pa.Array, known: np.ndarray) -> tuple[np.ndarray, ...]:
    """Length of each document in terms, and the (term, document, count) of query terms in order of term."""
    hashes, bounds = _hashes(column)
    length = np.diff(bounds)
    if not len(known):
        return length, *[np.empty(0, np.int64)] * 3
    term = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = np.flatnonzero(known[term] == hashes)
    document = np.repeat(np.arange(len(length)), length)[hit]
    pair, count = np.unique(term[hit] * len(length) + document, return_counts=True)
    return length, pair // max(1, len(length)), pair % max(1, len(length)), count


def best_in_block(
    queries: Queries, order: list[np.ndarray], term: np.ndarray, document: np.ndarray, gain: np.ndarray, n: int, top: int,
    least: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its number, and the documents of a block that can still be among the ``top`` best, with their scores.

    ``gain`` is what a term adds to a document.  ``least`` has the score that
    each query's ``top``-th document of earlier blocks reached.
    """
    edges = np.searchsorted(term, np.arange(len(queries.hashes) + 1))
    full = np.flatnonzero(np.diff(edges))
    most = np.zeros(len(queries.hashes), np.int64)
    if full.size:
        most[full] = np.maximum.reduceat(gain, edges[full])
    for q, terms in enumerate(order):
        terms = terms[most[terms] > 0]
        left = most[terms].sum() - np.cumsum(most[terms])
        score, creating, bar = np.zeros(n, np.int64), True, int(least[q])
        if left.size and left[0] + most[terms[0]] < bar:
            continue
        for t, rest in zip(terms, left):
            at, add = document[edges[t]:edges[t + 1]], gain[edges[t]:edges[t + 1]]
            if not creating:
                held = score[at] > 0
                at, add = at[held], add[held]
            score[at] += add
            if creating and rest:
                if rest >= bar and n > top:
                    bar = max(bar, int(np.partition(score, n - top)[n - top]))
                creating = rest >= bar
        found = np.flatnonzero(score >= max(1, bar))
        if found.size:
            yield q, found, score[found]


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, documents: int, terms: int, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of one task: query number, doc_id and score."""
    order, least = queries.ordered(), np.zeros(len(queries.terms), np.int64)
    held: dict[int, tuple[np.ndarray, pa.Array]] = {}
    kind = None
    for part in slices(batches, "text", BLOCK_BYTES):
        kind = part.column("doc_id").type
        length, term, document, count = _occurrences(part.column("text"), queries.hashes)
        norm = 10 + (90 * length * documents) // max(1, terms)
        gain = queries.weights[term] * ((UNIT * count) // (1000 * count + 8 * norm[document]))
        seen = gain > 0
        for q, found, score in best_in_block(queries, order, term[seen], document[seen], gain[seen], len(part), top, least):
            ids = part.column("doc_id").take(pa.array(found))
            if q in held:
                score, ids = np.append(held[q][0], score), pa.concat_arrays([held[q][1], ids])
            best = pa.table({"score": score, "id": ids}).sort_by([("score", "descending"), ("id", "ascending")]).slice(0, top)
            held[q] = best.column("score").to_numpy(), best.column("id").combine_chunks()
            if len(best) == top:
                least[q] = held[q][0][-1]
    for q, (score, ids) in held.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(score), q, np.int32)), ids, pa.array(score)], ["query", "doc_id", "score"])


def _counted(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents by query term; at -1 documents with any term, at -2 all terms."""
    total = np.zeros(len(known) + 2, np.int64)
    for part in slices(batches, "text", BLOCK_BYTES):
        length, term, _, _ = _occurrences(part.column("text"), known)
        total[:len(known)] += np.bincount(term, minlength=len(known))
        total[-2:] += length.sum(), np.count_nonzero(length)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.where(some < len(known), some, some - len(total))), pa.array(total[some])], ["term", "n"])


def rank_documents(
    documents: DataFrame, queries: DataFrame, top: int = 10, text: str = "text", doc_id: str = "doc_id",
    query_id: str = "item_id", query_text: str = "text", group_bytes: int = 8 << 20,
) -> DataFrame:
    """The ``top`` best documents of each query: item_id, rank, doc_id and score.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, A-Z lower-cased.  With N documents that have terms, L terms in all, n
    of them in a document, df documents that hold a term and tf its occurrences,
    a term's weight is w = floor(1000 * ln((2N + 2) / (2df + 1))), and it adds
    w * (10^9 * tf div (1000 * tf + 8m)) with m = 10 + 90 * n * N div L.  A query's
    distinct terms count once each.

    Only scores above 0 are returned, and equal ones rank by id.  Null texts
    have no terms; queries without any find nothing, and equal queries are
    answered each.  Queries with a null or repeated id should be told apart
    before.  Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).alias("item_id"), F.coalesce(F.col(query_text), F.lit("")).alias("text"))
    groups = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes + 1
    kinds, found = {**dict(rows.dtypes), "item_id": dict(asked.dtypes)["item_id"]}, None
    for group in range(groups):
        own = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        read = read_queries([r["text"] for r in own])
        known = read.hashes
        counts = {r["term"]: r["n"] for r in rows.select("text").mapInArrow(
            lambda batches, known=known: _counted(batches, known), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()}
        n, total = counts.get(-1, 0), counts.get(-2, 0)
        read.weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(known))], np.int64)
        sent = spark.sparkContext.broadcast(vars(read))
        hits = rows.mapInArrow(
            lambda batches, sent=sent, n=n, total=total: _search(batches, Queries(**sent.value), n, total, top),
            f"query int, doc_id {kinds['doc_id']}, score bigint")
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(own)], f"query int, item_id {kinds['item_id']}")
        ranked = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id")))
        # As many names as the group has queries, which is bounded.
        best = cut_lineage(hits.withColumn("rank", ranked).where(F.col("rank") <= top).join(F.broadcast(names), "query").select(
            "item_id", "rank", "doc_id", "score"))
        found = best if found is None else found.unionByName(best)
    return found
