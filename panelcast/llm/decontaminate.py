"""Benchmark decontamination: find test passages inside training texts.

The benchmark's word windows go to every task as a hash set.  A training text
is read once: its own windows are looked up, hits are compared word by word,
and the covered words are marked.  The set sent at once is bounded by
``block_bytes`` of benchmark text; a larger benchmark is scanned in several
such blocks, one after the other, over the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import append_columns
from panelcast.llm.words import Words, letter_digit_words, lower_ascii, split_words, text_buffer, windows

_FILTER_BITS = 22


@dataclass
class WindowSet:
    """The distinct item windows of one length, sorted by hash.

    ``parts`` has the hashes and ``words`` the bytes of a window's words, and
    ``items`` the ids of all items that hold it.
    """

    length: int
    hashes: np.ndarray
    parts: np.ndarray
    words: list[tuple[bytes, ...]]
    items: list[list[str]]
    seen: np.ndarray  # by the low bits of a hash, whether any window has them

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Indices of the hashes that may be in the set."""
        return np.flatnonzero(self.seen[hashes & np.uint64(len(self.seen) - 1)])


def _split(column: pa.Array) -> tuple[np.ndarray, Words]:
    data, offsets = text_buffer(column)
    data = lower_ascii(data)
    return data, split_words(data, offsets, letter_digit_words())


def window_sets(items: list[tuple[str, str]], n: int) -> list[WindowSet]:
    """Windows of ``n`` words of each (item id, text); an item of fewer words is one window."""
    data, words = _split(pa.array([text for _, text in items], pa.string()))
    hashes, first = windows(words, n, short=True)
    owner = words.documents
    length = np.minimum(np.diff(words.bounds)[owner[first]], n)
    sets = []
    for size in np.unique(length):
        rows, size = np.flatnonzero(length == size), int(size)
        holders: dict[tuple, dict[str, None]] = {}
        for r in rows:
            spelled = tuple(data[words.starts[k]:words.ends[k]].tobytes() for k in range(first[r], first[r] + size))
            holders.setdefault((int(hashes[r]), tuple(words.hashes[first[r]:first[r] + size].tolist()), spelled), {})[items[owner[first[r]]][0]] = None
        known = sorted(holders)
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[hashes[rows] & np.uint64(len(seen) - 1)] = True
        sets.append(WindowSet(size, np.array([k[0] for k in known], np.uint64), np.array([k[1] for k in known], np.uint64),
                              [k[2] for k in known], [list(holders[k]) for k in known], seen))
    return sets


def _hit_words(data: np.ndarray, words: Words, sets: list[WindowSet]) -> tuple[np.ndarray, list[set[str]]]:
    """Whether each word is covered by an occurring window, and the item ids found in each document.

    Hits are compared word hash by word hash, all at once, and the first hit of
    each window in a document also byte by byte.
    """
    owner, n_documents = words.documents, len(words.bounds) - 1
    change = np.zeros(len(words.hashes) + 1, np.int64)
    found: list[set[str]] = [set() for _ in range(n_documents)]
    for group in sets:
        n = group.length
        hashes, first = windows(words, n)
        near = group.lookup(hashes)
        low, high = (np.searchsorted(group.hashes, hashes[near], side) for side in ("left", "right"))
        for step in range(int((high - low).max(initial=0))):  # more than one only where different windows share a hash
            more = np.flatnonzero(low + step < high)
            window, at = low[more] + step, first[near[more]]
            same = (words.hashes[at[:, None] + np.arange(n)] == group.parts[window]).all(axis=1)
            window, at = window[same], at[same]
            pairs, example, which = np.unique(window * n_documents + owner[at], return_index=True, return_inverse=True)
            real = np.zeros(len(pairs), bool)
            for i, (pair, f) in enumerate(zip(pairs.tolist(), at[example])):
                w, document = divmod(pair, n_documents)
                real[i] = group.words[w] == tuple(data[s:e].tobytes() for s, e in zip(words.starts[f:f + n], words.ends[f:f + n]))
                if real[i]:
                    found[document].update(group.items[w])
            np.add.at(change, at[real[which]], 1)
            np.add.at(change, at[real[which]] + n, -1)
    return np.cumsum(change[:-1]) > 0, found


def _without(text: str, starts: np.ndarray, ends: np.ndarray, hit: np.ndarray) -> str:
    """A text without its runs of hit words."""
    raw, edge = text.encode(), np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))
    pieces, at = [], 0
    for first, after in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
        pieces.append(raw[at:starts[first]])
        at = ends[after - 1]
    return b"".join([*pieces, raw[at:]]).decode()


def _scan(part: pa.RecordBatch, text: str, sets: list[WindowSet], earlier: bool, cut: bool) -> dict[str, pa.Array]:
    """Hits of one block of the benchmark, joined with those of earlier blocks."""
    data, words = _split(part.column(text))
    hit, found = _hit_words(data, words, sets)
    spans = list(zip(words.bounds, words.bounds[1:]))
    if earlier:
        for (a, b), mask, ids, mine in zip(spans, part.column("hit_mask").to_pylist(), part.column("items").to_pylist(), found):
            hit[a:b] |= np.unpackbits(np.frombuffer(mask, np.uint8), count=b - a).astype(bool)
            mine.update(ids)
    total = np.concatenate([[0], np.cumsum(hit)])
    made = {
        "n_words": pa.array(np.diff(words.bounds), pa.int64()),
        "n_hit": pa.array(total[words.bounds[1:]] - total[words.bounds[:-1]], pa.int64()),
        "items": pa.array([sorted(x) for x in found], pa.list_(pa.string())),
        "hit_mask": pa.array([np.packbits(hit[a:b]).tobytes() for a, b in spans], pa.binary()),
    }
    if cut:
        offset = text_buffer(part.column(text))[1]
        made[text] = pa.array([
            _without(t, words.starts[a:b] - o, words.ends[a:b] - o, hit[a:b]) if hit[a:b].any() else t
            for t, o, (a, b) in zip(part.column(text).to_pylist(), offset, spans)], pa.string())
    return made


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    n: int = 13,
    text: str = "text",
    keep: list[str] | None = None,
    cut: bool = False,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """``documents`` with n_words, n_hit, items, contaminated and hit_mask.

    A word is hit when any occurrence of an item window covers it; ``hit_mask``
    has a bit for each word.  ``items`` lists the ids of items with an
    occurring window, as strings in string order.  ``contaminated`` means that
    at least one word in twenty is hit.  With ``cut`` the hit passages are
    taken out of the text.

    Null and empty texts have no words and are clean; items without words or
    without an id match nothing.  ``benchmark`` has item_id and text.  ``keep``
    names the input columns to return, all by default; input columns with the
    names of new ones are replaced.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item_id"), "text")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    keep = documents.columns if keep is None else keep
    added = "n_words long, n_hit long, items array<string>, hit_mask binary"
    out = documents
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        sets = documents.sparkSession.sparkContext.broadcast(
            [vars(x) for x in window_sets([(r.item_id, r.text) for r in rows], n)])
        last = block == blocks - 1
        out = append_columns(
            out,
            lambda part, sets=sets, earlier=block > 0, last=last: _scan(
                part, text, [WindowSet(**x) for x in sets.value], earlier, cut and last),
            added, text, keep if last else [*keep, text], ["hit_mask", "items"] if block else ())
    return out.withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))
