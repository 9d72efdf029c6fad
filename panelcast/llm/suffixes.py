"""Suffix arrays by two-stage sorting."""

from __future__ import annotations

import numpy as np


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later; the last one never is."""
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    at = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(at[::-1])[::-1]] > 0


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``data`` in the order of their first ``depth`` bytes.

    Only suffixes smaller than their successor are sorted by comparison.  Every
    other one follows its successor's place: buckets of equal first bytes are
    scanned in order, and each suffix met there puts its predecessor at the
    next free place of that one's bucket.
    """
    text = np.frombuffer(data, np.uint8)
    small = smaller_than_next(text)
    direct = np.flatnonzero(small)
    direct = direct[np.argsort(text[direct], kind="stable")]
    edges = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def scan(found: np.ndarray, byte: int) -> np.ndarray:
        """Place ``found``, hand their larger predecessors to later buckets and return those of this bucket."""
        order.append(found)
        before = found[found > 0] - 1
        before = before[~small[before]]
        first = text[before]
        for later in np.unique(first[first > byte]):
            waiting[later].append(before[first == later])
        return before[first == byte]

    if len(text):
        waiting[text[-1]].append(np.array([len(text) - 1]))
    for byte in range(256):
        found = np.concatenate([np.empty(0, np.int64), *waiting[byte]])
        while found.size:
            found = scan(found, byte)
        if edges[byte + 1] > edges[byte]:
            bucket = direct[edges[byte]:edges[byte + 1]].tolist()
            scan(np.array(sorted(bucket, key=lambda i: data[i:i + depth])), byte)
    return np.concatenate([np.empty(0, np.int64), *order])
