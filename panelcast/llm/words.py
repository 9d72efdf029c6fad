"""Vectorised word splitting and hashing over the text column of an Arrow batch.

Texts are handled as one UTF-8 byte buffer with document offsets, so a batch
of many short texts costs as much as one long text.  A word is a maximal run
of word bytes inside one document; which bytes count is a 256-entry table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_MULTIPLIER = 0x9E3779B97F4A7C15


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask that is False for the separator ranges given (both ends included)."""
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low:high + 1] = False
    return table


def spaced_words() -> np.ndarray:
    """Words end at ASCII white space only."""
    return byte_table((0x20, 0x20), (0x09, 0x0D))


def letter_digit_words() -> np.ndarray:
    """Words are runs of ASCII letters, digits and any non-ASCII characters."""
    return byte_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z; every other byte stays."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its document offsets; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``size`` bytes of text, one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """Words of a batch: byte spans, a hash each, and where each document's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # document i owns words bounds[i]:bounds[i + 1]

    @property
    def documents(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 18) -> np.ndarray:
    """A 64-bit hash of each span, from prefix sums of weighted bytes, a block of bytes at a time."""
    keys = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    longest = int((ends - starts).max(initial=0))
    up = powers(_MULTIPLIER, block + longest)
    down = powers(pow(_MULTIPLIER, -1, 1 << 64), block + longest)
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + block, "right")))
        low, high = starts[i], ends[j - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(keys[data[low:high]] * up[:high - low], out=sums[1:])
        first = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[first]) * down[first]
        i = j
    return mix(out)


def split_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Split the documents of a buffer into hashed words."""
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    finishes[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(starts, ends, _hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def windows(words: Words, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` consecutive words inside one document, and the index of each window's first word.

    With ``short``, a document of fewer words, but not none, gives one window of all its words.
    """
    count = np.diff(words.bounds)
    size = len(words.hashes) - n + 1
    if size > 0:
        combined = np.zeros(size, np.uint64)
        for k in range(n):
            combined = combined * np.uint64(_MULTIPLIER) + words.hashes[k:k + size]
        whole = np.ones(size, bool)
        for end in words.bounds[1:-1][count[:-1] > 0] if n > 1 else ():
            whole[max(0, end - n + 1):end] = False
        first = np.flatnonzero(whole)
        hashes = mix(combined[first] + np.uint64(n))
    else:
        first, hashes = np.empty(0, np.int64), np.empty(0, np.uint64)
    if short and (few := np.flatnonzero((count > 0) & (count < n))).size:
        at = words.bounds[few]
        combined = np.zeros(len(few), np.uint64)
        for k in range(n - 1):
            more = count[few] > k
            combined[more] = combined[more] * np.uint64(_MULTIPLIER) + words.hashes[at[more] + k]
        hashes = np.concatenate([hashes, mix(combined + count[few].astype(np.uint64))])
        first = np.concatenate([first, at])
        order = np.argsort(first, kind="stable")
        first, hashes = first[order], hashes[order]
    return hashes, first
