"""Language identification with bit-sliced Bloom filters over character n-grams.

Every language has a Bloom filter of its typical n-grams.  The filters are
stored across, not one after the other: a table row holds one bit for each
language, so the AND of an n-gram's rows names all languages that contain it
at once.  The bits are counted per language over the whole text, hits expected
from false positives are taken off, and the language with most hits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.columns import append_columns
from panelcast.llm.words import byte_table, mix, slices, text_buffer

UNKNOWN = "und"


@dataclass
class LanguageFilter:
    """``table[row, word]`` has the bits of 64 languages; ``usual`` is the most frequent language."""

    languages: list[str]
    usual: int
    table: np.ndarray
    false_positive: np.ndarray
    n: int


def _grams(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the n-byte windows inside words, with a blank on either side, and where each text's windows begin."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(column, "")), " ", "")
    data, offsets = text_buffer(padded)
    blank = ~byte_table((0x00, 0x60), (0x7B, 0x7F))[data]
    data = np.where(blank, np.uint8(32), data)
    size = max(0, len(data) - n + 1)
    codes = np.zeros(size, np.uint64)
    for k in range(n):
        codes = (codes << np.uint64(8)) | data[k:k + size]
    inside = np.ones(size, bool)
    for k in range(1, n - 1):
        inside &= ~blank[k:k + size]
    first = np.flatnonzero(inside)
    return codes[first], np.searchsorted(first, offsets)


def _rows(codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two table rows of each n-gram."""
    spread = mix(codes + np.uint64(1))
    return (spread >> np.uint64(64 - bits)).astype(np.int64), (spread & np.uint64((1 << bits) - 1)).astype(np.int64)


def fit_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", n: int = 4, per_language: int = 2_000,
    grams_per_language: int = 20_000, typical: float = 0.3, bits: int = 18,
) -> LanguageFilter:
    """Learn the typical n-grams of each language from rows with a text and a language.

    About ``per_language`` texts of each language are read, chosen by a hash of
    the text; all of them where there are fewer.  An n-gram is typical of a
    language if it is at least ``typical`` times as frequent there as in the
    language that uses it most, which keeps out quotes from other languages.
    The ``grams_per_language`` most frequent of these enter the filter, so the
    model has the same bounded size for any corpus.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageFilter([], 0, np.zeros((1 << bits, 1), np.uint64), np.zeros(0), n)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, per_language / totals[k])])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = rows.where(place < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            codes, bounds = _grams(part.column("text"), n)
            names, of = np.unique(part.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            owner = np.repeat(of, np.diff(bounds))
            for k, name in enumerate(names):
                grams, times = np.unique(codes[owner == k], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(times.astype(np.int64))],
                    ["lang", "gram", "times"])

    counts = sample.mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(
        F.sum("times").alias("times"))
    share = F.col("times") / F.sum("times").over(Window.partitionBy("lang"))
    most = F.max("share").over(Window.partitionBy("gram"))
    order = Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    top = counts.withColumn("share", share).withColumn("most", most).where(F.col("share") >= typical * F.col("most"))
    top = top.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= grams_per_language)
    table = np.zeros((1 << bits, (len(languages) + 63) // 64), np.uint64)
    learnt = top.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    for row in learnt:
        k = languages.index(row["lang"])
        for at in _rows(np.array(row["grams"], np.int64).astype(np.uint64), bits):
            np.bitwise_or.at(table[:, k // 64], at, np.uint64(1 << k % 64))
    filled = np.array([np.mean(table[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(languages))])
    usual = max(range(len(languages)), key=lambda k: (totals[languages[k]], -k))
    return LanguageFilter(languages, usual, table, filled ** 2, n)


def _predict(column: pa.Array, model: LanguageFilter) -> dict[str, pa.Array]:
    codes, bounds = _grams(column, model.n)
    bits = int(len(model.table)).bit_length() - 1
    one, two = _rows(codes, bits)
    hits = np.zeros((len(column), len(model.languages)))
    for word in range(model.table.shape[1]):
        masks = model.table[one, word] & model.table[two, word]
        for k in range(word * 64, min(len(model.languages), word * 64 + 64)):
            found = np.concatenate([[0], np.cumsum((masks >> np.uint64(k % 64)) & np.uint64(1), dtype=np.int64)])
            hits[:, k] = found[bounds[1:]] - found[bounds[:-1]]
    grams = np.diff(bounds)[:, None]
    real = np.clip((hits - grams * model.false_positive) / np.maximum(1 - model.false_positive, 1e-9), 0, None)
    total = real.sum(axis=1)
    best = np.where(total > 0, real.argmax(axis=1), model.usual)
    score = np.where(total > 0, real.max(axis=1) / np.maximum(grams[:, 0], 1), 0.0)
    return {"lang_pred": pa.array([model.languages[k] for k in best], pa.string()),
            "score": pa.array(np.clip(score, 0, 1)), "n_grams": pa.array(grams[:, 0], pa.int64())}


def identify_language(
    documents: DataFrame, model: LanguageFilter, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``documents`` with lang_pred, n_grams and score, the share of the text's n-grams that its language has.

    A null text or one without any letter is ``und`` with score 0, and so is
    every text if the model knows no language.  A text with letters but no
    known n-gram gets the most frequent language with score 0.  ``keep`` names
    the input columns to return; those named like new ones are replaced.
    """
    keep = [c for c in (documents.columns if keep is None else keep) if c.lower() not in ("lang_pred", "score", "n_grams")]
    if not model.languages:
        return documents.select(*[f"`{c}`" for c in keep], F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                                F.lit(0).cast("long").alias("n_grams"))
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    out = append_columns(documents.withColumn("_letters", letters),
                         lambda part: _predict(part.column(text), LanguageFilter(**shared.value)),
                         "lang_pred string, score double, n_grams long", text, [*keep, "_letters"])
    return out.withColumns({
        "lang_pred": F.when(F.col("_letters"), F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(F.col("_letters"), F.col("score")).otherwise(0.0)}).drop("_letters")
