"""Find license notices inside documents.

Texts are compared by runs of three words.  Every run of a document is looked
up among those of all notices, so no notice can be missed.  A short notice must
stand there word for word: one word more or less makes another license of it.
A long text may differ in places, such as the name of the copyright holder; it
counts by the share of its runs that lie in one window of the document.

License texts quote and contain each other.  Where two matches rest on the same
words, the one that explains more of them stays.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXTS = Path(__file__).with_name("licenses")  # whole texts, named by license

# What short notices call a license.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0", "Creative Commons Zero v1.0"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License v. 1.0", "Eclipse Public License 1.0", "Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License 2.0", "Eclipse Public License, Version 2.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License, v. 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0"],
    "Unlicense": ["The Unlicense"],
}
GNU = {
    "AGPL": ("GNU Affero General Public License", ["3"]),
    "GPL": ("GNU General Public License", ["1", "2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Notices in a wording of their own.  The first sentence of the BSD licenses does not tell which of them it is.
SENTENCES = [
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("LGPL-2.0", "GNU Library General Public License as published by the Free Software Foundation, either version 2 of the License"),
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]

# The GNU Affero license is the GNU General Public License with another section 13.
REMOTE_USE = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently
offer all users interacting with it remotely through a computer network (if your version supports such interaction) an
opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a
network server at no charge, through some standard or customary means of facilitating copying of software.
"""

RUN = 3  # words in a run
LONG = 60  # a notice of so many words may differ in places


def _known() -> list[tuple[str, str]]:
    """License identifiers and the texts and sentences that grant them."""
    known = [(path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    before, after = dict(known)["GPL-3.0"].split("  13. Use with the GNU Affero General Public License.")
    known.append(("AGPL-3.0", before + REMOTE_USE + after[after.index("  14. Revised Versions"):]))
    known += SENTENCES
    under = ["under the", "under the terms of the", "subject to the terms of the", "under"]
    known += [(key, f"{lead} {name}") for key, names in NAMES.items() for name in names for lead in under]
    for key, (name, versions) in GNU.items():
        for v in versions:
            license_id = f"{key}-{v if '.' in v else v + '.0'}"
            known += [(license_id, text) for text in (
                f"under the {name} version {v}", f"under the {name} v{v}", f"under the terms of the {name} version {v}",
                f"under the terms of the {name} v{v}", f"under the terms of version {v} of the {name}",
                f"{name} as published by the Free Software Foundation, either version {v} of the License",
                f"{name} as published by the Free Software Foundation, version {v}")]
    for key, name in CREATIVE_COMMONS.items():
        for v in ("2.0", "2.5", "3.0", "4.0"):
            known += [(f"CC-{key}-{v}", text) for text in (
                f"under CC {key} {v}", f"under a CC {key} {v}", f"under the CC {key} {v}", f"under a Creative Commons {name} {v}",
                f"under the Creative Commons {name} {v}", f"Creative Commons {name} {v} International Public License",
                f"creativecommons.org/licenses/{key}/{v}")]
    return known + [(key, f"SPDX-License-Identifier: {key}") for key in sorted({key for key, _ in known}) if "Ref" not in key]


def notices(spark: SparkSession) -> DataFrame:
    """The known notices as a table of license_id and text."""
    return spark.createDataFrame(_known(), "license_id string, text string")


def _words(text: Column) -> Column:
    """Words are ASCII letters and digits, lower-cased."""
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def _runs(table: DataFrame, text: str, run: int, *keep: Column) -> DataFrame:
    """``keep`` with place and a hash of every run of ``run`` words in ``text``."""
    words = _words(F.col(text))
    shifted = F.arrays_zip(*[F.slice(words, k + 1, F.size(words)).alias(f"w{k}") for k in range(run)])
    return (
        table.where(F.col(text).isNotNull()).select(*keep, F.posexplode(shifted).alias("place", "_run"))
        .where(F.col(f"_run.w{run - 1}").isNotNull())
        .withColumn("run", F.xxhash64(*[F.col(f"_run.w{k}") for k in range(run)])).drop("_run"))


def _best(matches: Column) -> Column:
    """Of matches in falling order those that do not rest on words of a better one for another license."""
    def taken(best: Column, match: Column) -> Column:
        return F.exists(best, lambda b: (b["license_id"] != match["license_id"]) & (
            2 * F.size(F.array_intersect(b["places"], match["places"])) > F.size(match["places"])))

    return F.aggregate(matches, F.slice(matches, 1, 0), lambda best, m: F.when(taken(best, m), best).otherwise(F.concat(best, F.array(m))))


def find_licenses(
    documents: DataFrame, templates: DataFrame, text: str = "text", doc_id: str = "doc_id", least: float = 0.8,
    most_runs: int = 200_000,
) -> DataFrame:
    """One row per document and license found: doc_id, license_id, containment and place.

    ``templates`` has license_id and text.  ``containment`` is the largest share
    of a notice's runs found in one place: 1 for notices of fewer than ``LONG``
    words, ``least`` or more for longer ones.  ``place`` is the number of the
    first word of the first match.  Null texts, templates without words and
    documents without a match give no row.  Rows that repeat an id count as one
    document.
    """
    known = templates.select("license_id", "text", F.size(_words(F.col("text"))).alias("length")).where("length > 0").distinct()
    run = min(RUN, known.agg(F.min("length")).first()[0] or RUN)
    key = F.xxhash64("license_id", "text").alias("template")
    parts = _runs(known, "text", run, F.col("license_id"), key, F.col("length"))
    # A run that a long text repeats counts once.
    long = F.col("length") >= LONG
    parts = parts.groupBy("license_id", "template", "length", "run", F.when(~long, F.col("place")).alias("_at")).agg(
        F.min("place").alias("at")).drop("_at")
    totals = parts.groupBy("template").agg(F.count("*").alias("total"))
    parts = parts.join(totals, "template")
    # Only a small table is sent to all tasks.
    parts = F.broadcast(parts) if parts.count() <= most_runs else parts

    # A short notice has one start; a long text lies whole in one of two windows, with room for a quarter more words.
    window = F.floor(F.col("place") / F.ceil(F.col("length") * 1.25))
    start = F.when(long, F.array(window - 1, window)).otherwise(F.array((F.col("place") - F.col("at")).cast("long")))
    found = _runs(documents, text, run, F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("copy")).join(parts, "run")
    matches = (
        found.select("doc_id", "copy", "license_id", "template", "total", "length", "place", "at", F.explode(start).alias("start"))
        .groupBy("doc_id", "copy", "license_id", "template", "total", "length", "start")
        .agg(F.collect_set("at").alias("held"), F.collect_set("place").alias("places"))
        .withColumn("containment", F.size("held") / F.col("total"))
        .where(F.col("containment") >= F.when(long, least).otherwise(1.0)))
    match = F.struct(F.size("held").alias("n"), "containment", "license_id", "places")
    return (
        matches.groupBy("doc_id", "copy").agg(F.sort_array(F.collect_list(match), asc=False).alias("matches"))
        .select("doc_id", F.explode(_best(F.col("matches"))).alias("m"))
        .groupBy("doc_id", F.col("m.license_id").alias("license_id"))
        .agg(F.max("m.containment").alias("containment"), F.min(F.array_min("m.places")).alias("place")))
