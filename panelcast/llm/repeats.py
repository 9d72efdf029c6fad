"""Remove long passages that occur more than once anywhere in a corpus.

A passage is a string of ``length`` bytes.  Equal passages hold the same
anchor, the string of a third of their length with the smallest hash, so only
texts around equal anchors have to be compared.  Consecutive passages with one
anchor form a stretch.  Stretches that occur twice as a whole are settled by
counting.  The others are cut out of their documents, brought together by
anchor and put into suffix arrays; passages whose neighbour in suffix order
shares their first ``length`` bytes are repeats.

An anchor with very many different stretches is dealt to several tasks.  Each
hands on one fingerprint for every passage it has seen, and counting these
finds the repeats between tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import append_columns
from panelcast.llm.suffixes import suffix_array
from panelcast.llm.words import mix, powers, slices, text_buffer
from panelcast.session import cut_lineage

BASE = 0xD1342543DE82EF95
CROWD = 4096  # different stretches of one anchor that one suffix array takes, about 2 MB
BLOCK = 1 << 18


class _Prints:
    """Hashes of any spans of a byte buffer."""

    def __init__(self, data: np.ndarray):
        self.down = powers(pow(BASE, -1, 1 << 64), len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * powers(BASE, len(data)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:len(values) - width + 1], left[width - 1:len(values)])


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of passages with one anchor: where they lie, and hashes of the anchor and of the whole stretch."""
    third = length // 3
    for part in slices(batches, "text"):
        data, offsets = text_buffer(part.column("text"))
        if len(data) < length:
            continue
        prints = _Prints(data)
        place = np.arange(len(data) - third + 1)
        bits = np.uint64(int(len(data)).bit_length())
        ranked = (prints.of(place, place + third) >> bits << bits) | place.astype(np.uint64)
        anchor = (_sliding_minimum(ranked, length - third + 1) & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
        change = np.zeros(len(data) + 1, np.int64)
        long = np.flatnonzero(np.diff(offsets) >= length)
        change[offsets[long]] += 1
        change[offsets[long + 1] - length + 1] -= 1
        inside = np.cumsum(change)[:len(anchor)] > 0
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1])])
        new[offsets[long]] = True
        first = np.flatnonzero(inside & new)
        last = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
        row = np.searchsorted(offsets, first, "right") - 1
        yield pa.RecordBatch.from_arrays([
            part.column("row_id").take(pa.array(row)), part.column("version").take(pa.array(row)), pa.array((first - offsets[row]).astype(np.int32)),
            pa.array((last - first + length).astype(np.int32)),
            pa.array(prints.of(anchor[first], anchor[first] + third).view(np.int64)),
            pa.array(prints.of(first, last + length).view(np.int64))], ["row_id", "version", "start", "size", "anchor", "stretch"])


def _repeats_in(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of the given stretches that a suffix array shows twice, and one print of each passage of split anchors."""
    data = b"\xff".join(rows.column("bytes").to_pylist())
    size = rows.column("size").to_numpy()
    begin = np.cumsum(size + 1) - size - 1
    change = np.zeros(len(data) + 1, np.int64)
    change[begin] += 1
    change[begin + size - length + 1] -= 1
    order = suffix_array(data, length)
    order = order[np.cumsum(change)[order] > 0]
    prints = _Prints(np.frombuffer(data, np.uint8)).of(order, order + length)
    same = prints[1:] == prints[:-1]
    again = np.append(same, False) | np.append(False, same)
    owner = np.searchsorted(begin, order, "right") - 1
    single = rows.column("single").to_numpy(zero_copy_only=False)[owner]

    repeated = np.zeros(len(data) + 2, np.int8)
    repeated[order[again & single] + 1] = 1
    edge = np.diff(repeated)
    first, after = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    told = np.append(True, ~same) & rows.column("split").to_numpy(zero_copy_only=False)[owner]
    start, stop = np.append(first, order[told]), np.append(after - 1 + length, order[told] + length)
    row = np.searchsorted(begin, start, "right") - 1
    moved = rows.column("start").to_numpy()[row] - begin[row]
    return pa.RecordBatch.from_arrays([
        *(rows.column(c).combine_chunks().take(pa.array(row)) for c in ("row_id", "version")),
        pa.array((start + moved).astype(np.int32)), pa.array((stop + moved).astype(np.int32)),
        pa.array(np.append(np.ones(len(first), bool), (again | ~single)[told])),
        pa.array(np.append(np.zeros(len(first), np.int64), prints[told].view(np.int64)),
                 mask=np.append(np.ones(len(first), bool), np.zeros(int(told.sum()), bool)))],
        ["row_id", "version", "start", "stop", "settled", "print"])


def _sorted_groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Suffix arrays over whole groups at a time, of about ``BLOCK`` bytes; rows come sorted by group."""
    held: list[pa.RecordBatch] = []

    def blocks() -> Iterator[pa.Table]:
        for part in slices(batches, "bytes", BLOCK):
            held.append(part)
            group = pa.Table.from_batches(held)
            keys = np.stack([group.column(c).to_numpy() for c in ("anchor", "share")])
            edge = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0))
            if edge.size:
                yield group.slice(0, edge[-1] + 1)
                held[:] = group.slice(edge[-1] + 1).to_batches()
        if held:
            yield pa.Table.from_batches(held)

    for block in blocks():
        yield _repeats_in(block, length)


def _remove(part: pa.RecordBatch) -> dict[str, pa.Array]:
    """Take the bytes under repeated passages out of each text."""
    data, offsets = text_buffer(part.column("text"))
    n_removed, n_spans, digests, kept = [], [], [], []
    for begin, end, spans in zip(offsets, offsets[1:], part.column("spans")):
        whole, pieces, at, gaps = data[begin:end], [], 0, 0
        for start, stop in sorted((x["start"], x["stop"]) for x in spans.as_py() or ()):
            if start > at or not gaps:
                pieces.append(whole[at:start].tobytes())
                gaps += 1
            at = max(at, stop)
        left = b"".join([*pieces, whole[at:].tobytes()])
        n_removed.append(len(whole) - len(left))
        n_spans.append(gaps)
        digests.append(hashlib.sha256(left).hexdigest())
        kept.append(left)
    return {"n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(n_removed, pa.int64()),
            "n_spans": pa.array(n_spans, pa.int64()), "kept_sha256": pa.array(digests, pa.string()),
            "kept_bytes": pa.array(kept, pa.binary()), "kept_text": pa.array([left.decode(errors="ignore") for left in kept], pa.string())}


def remove_repeats(
    documents: DataFrame, length: int = 400, text: str = "text", doc_id: str = "doc_id", left: str = "kept_bytes"
) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and what is left.

    Every byte covered by a string of ``length`` bytes that also starts
    somewhere else, in the same text or another, is removed; all copies go.
    ``n_spans`` counts the gaps.  Cuts may fall inside a character, so what is
    left is given as ``kept_bytes``, or without broken characters as ``kept_text``.

    Null and short texts lose nothing, and repeated rows are copies of each
    other.  Ids are integers or null; other columns are ignored.
    """
    key = ["row_id", "version"]
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("row_id"), F.hash("text").alias("version"), "text")
    found = cut_lineage(rows.select(*key, "text").mapInArrow(
        lambda batches: _stretches(batches, length),
        "row_id long, version int, start int, size int, anchor long, stretch long"))

    often = found.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1").select("anchor")
    found = cut_lineage(found.join(often, "anchor"))
    known = found.groupBy("anchor", "stretch").agg(F.count("*").alias("times"))
    kinds = known.groupBy("anchor").agg(F.count("*").alias("kinds"), F.count_if(F.col("times") == 1).alias("singles"))
    known = cut_lineage(known.join(kinds, "anchor"))
    whole = found.join(known.where("times > 1").select("anchor", "stretch"), ["anchor", "stretch"]).select(
        *key, "start", (F.col("start") + F.col("size")).alias("stop"))

    # One place of every different stretch that has to be compared.
    open_ones = found.join(known.where("singles > 0 AND kinds > 1"), ["anchor", "stretch"]).groupBy(
        "anchor", "stretch", "times", "kinds").agg(F.min(F.struct(*key, "start", "size")).alias("at"))
    shares = F.ceil(F.col("kinds") / CROWD)
    open_ones = open_ones.select(
        "at.*", "anchor", (F.col("times") == 1).alias("single"), (shares > 1).alias("split"),
        F.pmod(F.xxhash64("at"), shares).alias("share"))
    sorted_rows = (
        open_ones.join(rows.drop("doc_id"), key)
        .withColumn("bytes", F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("size"))).drop("text")
        .repartition("anchor", "share").sortWithinPartitions("anchor", "share"))
    seen = cut_lineage(sorted_rows.mapInArrow(
        lambda batches: _sorted_groups(batches, length),
        "row_id long, version int, start int, stop int, settled boolean, print long"))
    across = seen.where("print IS NOT NULL").groupBy("print").agg(F.count("*").alias("n")).where("n > 1")
    late = seen.where("NOT settled").join(across, "print", "left_semi")
    spans = (
        whole.unionByName(seen.where("print IS NULL").select(*whole.columns)).unionByName(late.select(*whole.columns))
        .groupBy(*key).agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    added = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, " + {"kept_bytes": "kept_bytes binary", "kept_text": "kept_text string"}[left]
    return append_columns(rows.join(spans, key, "left"), _remove, added, keep=["doc_id"], state=["spans"])
