"""Text quality scores from a factorisation machine.

Features are hashed words plus binned figures on a text's structure and size.
Every feature has a weight and a short vector; the products of these vectors
weigh all pairs of features.  The sum over pairs equals half the difference
between the square of the summed vectors and the sum of their squares, so a
text is scored in time linear in its words.

The model is fitted on a bounded sample of labelled rows; scoring reads every
row where it lies and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import append_columns
from panelcast.llm.words import letter_digit_words, lower_ascii, split_words, text_buffer

BINS = 12
FIGURES = ("capitals", "digits", "symbols", "breaks", "distinct words", "repeats", "word length", "size")


@dataclass
class FactorisationMachine:
    """Bias, weights and vectors; the first ``buckets`` features are hashed words."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    buckets: int


def features(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts in a row, and where each text's features begin."""
    raw, offsets = text_buffer(column)
    data = lower_ascii(raw)
    words = split_words(data, offsets, letter_digit_words())
    rows, owner = len(column), words.documents
    n_bytes, n_words = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(words.bounds), 1)

    keys, times = np.unique(owner * buckets + (words.hashes % np.uint64(buckets)).astype(np.int64), return_counts=True)
    of, value = keys // buckets, np.sqrt(times)
    value /= np.sqrt(np.bincount(of, value ** 2, rows))[of]

    def share(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return (total[offsets[1:]] - total[offsets[:-1]]) / n_bytes

    again = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    kind = np.zeros(256, np.uint8)  # 1 digit, 2 symbol, 3 line break
    kind[33:127] = 2
    kind[48:58], kind[65:91], kind[97:123], kind[10] = 1, 0, 0, 3
    kinds = kind[raw]
    figures = np.stack([
        share(raw != data), share(kinds == 1), share(kinds == 2), share(kinds == 3),
        np.bincount(of, minlength=rows) / n_words, np.bincount(owner[1:][again], minlength=rows) / n_words,
        np.minimum(np.bincount(owner, words.ends - words.starts, rows) / n_words / 30, 1), np.log2(n_bytes) / 32], 1)
    binned = np.minimum((np.sqrt(np.clip(figures, 0, 1)) * BINS).astype(np.int64), BINS - 1)
    number = buckets + np.arange(len(FIGURES)) * BINS + binned

    index = np.concatenate([keys % buckets, number.ravel()])
    value = np.concatenate([value, np.full(number.size, 0.5)])
    row = np.concatenate([of, np.repeat(np.arange(rows), len(FIGURES))])
    order = np.argsort(row, kind="stable")
    return index[order], value[order], np.searchsorted(row[order], np.arange(rows + 1))


def _raw_scores(model: FactorisationMachine, index: np.ndarray, value: np.ndarray, bounds: np.ndarray):
    """Log-odds by the sum-of-squares identity, and the summed vectors; every text has features."""
    part = model.vectors[index] * value[:, None]
    summed = np.add.reduceat(part, bounds[:-1])
    squares = np.add.reduceat((part * part).sum(1), bounds[:-1])
    linear = np.add.reduceat(model.weights[index] * value, bounds[:-1])
    return model.bias + linear + 0.5 * ((summed * summed).sum(1) - squares), summed, part


def _train(texts: pa.Array, labels: np.ndarray, buckets: int, rank: int, epochs: int, seed: int) -> FactorisationMachine:
    """Logistic loss, Adam steps on small batches."""
    index, value, bounds = features(texts, buckets)
    size, random = buckets + len(FIGURES) * BINS, np.random.default_rng(seed)
    prior = np.clip(labels.mean(), 0.01, 0.99)
    table = np.zeros((size, rank + 1))
    table[:, 1:] = random.normal(0, 0.05, (size, rank))
    bias, mean, spread, step = float(np.log(prior / (1 - prior))), np.zeros_like(table), np.zeros_like(table), 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for rows in np.array_split(order, max(1, len(order) // 128)):
            step += 1
            lengths = bounds[rows + 1] - bounds[rows]
            ends = np.cumsum(lengths)
            at = np.repeat(bounds[rows] - ends + lengths, lengths) + np.arange(ends[-1])
            i, x = index[at], value[at]
            model = FactorisationMachine(bias, table[:, 0], table[:, 1:], buckets)
            raw, summed, part = _raw_scores(model, i, x, np.concatenate([[0], ends]))
            error = (1 / (1 + np.exp(-raw)) - labels[rows]) / len(rows)
            slope = np.repeat(error, lengths) * x
            pull = np.concatenate([slope[:, None], slope[:, None] * (np.repeat(summed, lengths, 0) - part)], 1)
            gradient = np.stack([np.bincount(i, p, size) for p in pull.T], 1) + 1e-5 * table
            mean += 0.1 * (gradient - mean)
            spread += 0.001 * (gradient ** 2 - spread)
            table -= 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
            bias -= 0.5 * float(error.sum())
    return FactorisationMachine(bias, table[:, 0].astype(np.float32), table[:, 1:].astype(np.float32), buckets)


def fit_quality(
    documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "quality",
    max_rows: int = 6_000, buckets: int = 1 << 14, rank: int = 6, epochs: int = 6, seed: int = 7,
) -> FactorisationMachine:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has the id and a label of 0 or 1; rows with another label are
    ignored, as are documents without a label.  Without any labelled row every
    text scores one half.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_id"), F.col(label).alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows))
    rows = documents.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sample = rows.join(F.broadcast(chosen), "_id").select("_id", "_label", "text").toArrow()
    if not sample.num_rows:
        size = buckets + len(FIGURES) * BINS
        return FactorisationMachine(0.0, np.zeros(size, np.float32), np.zeros((size, rank), np.float32), buckets)
    sample = sample.sort_by([("_id", "ascending"), ("_label", "ascending"), ("text", "ascending")])
    return _train(sample.column("text").combine_chunks(), sample.column("_label").to_numpy().astype(float),
                  buckets, rank, epochs, seed)


def score_quality(
    documents: DataFrame, model: FactorisationMachine, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``documents`` with score, the chance that the label is 1.

    Null texts count as empty, which have a score too.  ``keep`` names the
    input columns to return; one called score is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        machine = FactorisationMachine(**shared.value)
        raw, _, _ = _raw_scores(machine, *features(part.column(text), machine.buckets))
        return {"score": pa.array(1 / (1 + np.exp(-np.clip(raw.astype(float), -50, 50))))}

    return append_columns(documents, compute, "score double", text, keep)
