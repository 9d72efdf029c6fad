"""Document operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelcast.llm import decontaminate, exact_dedup, language_id, license_scan, mixing, near_dedup, quality, repeats
from panelcast.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, kept string, score string"


def made_up_texts() -> list[str | None]:
    """Random words, near and exact copies, and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    texts: list[str | None] = [" ".join(word() for _ in range(rng.randint(1, 200))) for _ in range(60)]
    for _ in range(60):
        words = (texts[rng.randrange(60)] or "").split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    return [*texts, None, "", " \t\n", "x", "x", "X", "one two", "12 34 !?", "ab " * 30_000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i % 7 == 0 else f"s{i % 3}", "clash", None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text: str | None, n: int) -> set:
    words = re.findall("[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("crowd", [64, 2])
def test_near_duplicates_equal_all_pairs(documents, empty, crowd, monkeypatch):
    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    sets = {i: shingles(t, 3) for i, t in enumerate(made_up_texts())}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    rows = near_dedup.near_duplicates(documents, words=3, similarity=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert near_dedup.near_duplicates(empty).collect() == []


@pytest.mark.parametrize("content_hash", [F.md5, lambda c: F.substring(F.md5(c), 1, 1)])
def test_exact_copies_even_when_hashes_collide(documents, empty, content_hash):
    groups = defaultdict(list)
    for i, t in enumerate(made_up_texts()):
        groups[t or ""].append(i)
    rows = exact_dedup.group_copies(documents, largest=True, content_hash=content_hash).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == {i: (max(g), len(g)) for g in groups.values() for i in g}
    assert exact_dedup.drop_copies(documents).count() == len(groups)
    assert exact_dedup.group_copies(empty).collect() == []


def test_one_row_stays_for_each_text_when_ids_repeat(spark):
    # Made-up rows: one loaded twice, an id with two texts, null ids.
    a, b, c = ("alpha beta gamma delta " * 3, "one two three four five six", "red green blue black white")
    rows = [(1, a), (1, a), (2, a), (2, b), (3, b), (None, c), (None, c), (None, a), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = exact_dedup.drop_copies(docs).collect()
    assert sorted((r.text or "", r.doc_id) for r in kept) == [("", 4), (a, 1), (b, 2), (c, None)]
    kept = near_dedup.drop_near_duplicates(docs.where("text <> ''"), words=3).collect()
    assert sorted(r.text for r in kept) == sorted([a, b, c])


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(1)
    for _ in range(200):
        data = bytes(rng.choice(b"ab\x00\xff") for _ in range(rng.randint(0, 40)))
        assert suffix_array(data, 50).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


@pytest.mark.parametrize("crowd", [4096, 1])
def test_repeated_passages_equal_brute_force(documents, empty, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    n, texts = 60, {i: (t or "").encode() for i, t in enumerate(made_up_texts())}
    seen = Counter(t[k:k + n] for t in texts.values() for k in range(len(t) - n + 1))
    for row in repeats.remove_repeats(documents, n).collect():
        text = texts[row.doc_id]
        gone = [False] * len(text)
        for k in range(len(text) - n + 1):
            if seen[text[k:k + n]] > 1:
                gone[k:k + n] = [True] * n
        left = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert (row.n_removed, row.n_spans, bytes(row.kept_bytes)) == (sum(gone), spans, left)
        assert row.kept_sha256 == hashlib.sha256(left).hexdigest()
    assert repeats.remove_repeats(empty).collect() == []


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_benchmark_hits_equal_brute_force(spark, documents, empty, block_bytes):
    texts = made_up_texts()
    items = {"7": " ".join(texts[0].split()[:20]), "10": "X", "9": texts[3], "8": "", "11": None}
    benchmark = spark.createDataFrame([*items.items(), (None, "one two")], "item_id string, text string")
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items.items():
        words = word.findall(lower(text))
        size = min(5, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[k:k + size])].add(item)
    rows = decontaminate.benchmark_hits(documents, benchmark, 5, block_bytes=block_bytes).collect()
    for row in rows:
        words, hit, found = word.findall(lower(texts[row.doc_id])), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= owners
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))
    assert len(rows) == len(texts) and any(r.n_hit for r in rows)
    cut = {r.doc_id: r.text for r in decontaminate.benchmark_hits(documents, benchmark, 5, cut=True).collect()}
    assert cut[3] == "" and cut[6] == texts[6]
    assert decontaminate.benchmark_hits(empty, benchmark).collect() == []


def test_languages_and_quality_on_held_out_texts(spark, documents, empty):
    rng = random.Random(2)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))
    rows = [(i, make(["the", "ing", "ou"]) if i % 2 else make(["sch", "ung", "ei"]), "en" if i % 2 else "de", i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    train, test = table.where("doc_id < 300"), table.where("doc_id >= 300")
    model = language_id.fit_languages(train)
    assert all(r.lang_pred == r.lang for r in language_id.identify_language(test, model).collect())
    odd = {r.doc_id: r for r in language_id.identify_language(documents, model).collect()}
    assert [odd[i].lang_pred for i in (120, 121, 127)] == ["und"] * 3 and odd[123].lang_pred in ("de", "en")
    assert language_id.identify_language(empty, language_id.fit_languages(empty)).collect() == []

    machine = quality.fit_quality(train.select("doc_id", "text"), train.select("doc_id", "quality"))
    assert all((r.score > 0.5) == (r.quality == 1) for r in quality.score_quality(test, machine).collect())
    assert all(0 <= r.score <= 1 for r in quality.score_quality(documents, machine).collect())
    blank = quality.fit_quality(empty.select("doc_id", "text"), train.select("doc_id", "quality"))
    assert quality.score_quality(empty, blank).collect() == []


def test_mix_meets_targets(spark, empty):
    rows = [(i, "w " * (i % 50), None if i % 5 == 0 else "big" if i % 5 < 4 else "small") for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in mixed:
        assert r.size == r.doc_id % 50 and r.taken <= 3 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 50 for s in size)
    assert target["small"] == pytest.approx(min(3 * size["small"], 2 * target["big"]))
    assert mixing.mix_sources(empty).collect() == []


def test_license_notices(spark, empty):
    known = license_scan.notices(spark)
    # Made-up texts around notices.
    texts = {
        "foo " * 500 + "released under the MIT License. bar": {"MIT"},
        "Licensed under CC BY-NC 4.0.": {"CC-BY-NC-4.0"},
        "Licensed under CC BY-SA 4.0. Text: licensed under CC BY 4.0.": {"CC-BY-SA-4.0", "CC-BY-4.0"},
        "This work is licensed under the GNU Lesser General Public License, version 3.": {"LGPL-3.0"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "the license of the work": set(), None: set(), "": set(),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.find_licenses(docs, known).collect()
    listed = {r["license_id"] for r in known.collect()}
    assert sorted((r.doc_id, r.license_id) for r in found) == sorted((i, x) for i, ids in enumerate(texts.values()) for x in ids & listed)
    assert all(r.containment == 1.0 for r in found)
    assert license_scan.find_licenses(empty, known).collect() == []


def test_license_texts_and_usual_headers(spark):
    texts = {path.stem: path.read_text("utf-8") for path in license_scan.TEXTS.glob("*.txt")}
    agpl = next(t for k, t in license_scan._known() if k == "AGPL-3.0")
    cases = [*texts.items(), ("AGPL-3.0", agpl)]
    gnu = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or"
    cases += [
        ("GPL-2.0", gnu.format("", 2)), ("GPL-3.0", gnu.format("", 3)), ("LGPL-2.1", gnu.format("Lesser ", 2.1)), ("AGPL-3.0", gnu.format("Affero ", 3)),
        ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
        ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0 which is available at"),
        ("BSD-2-Clause", texts["BSD-2-Clause"].replace("COPYRIGHT HOLDERS", "FOO PROJECT")),
    ]
    docs = spark.createDataFrame([(i, f"some words {text} more words") for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = license_scan.find_licenses(docs, license_scan.notices(spark)).collect()
    assert sorted((r.doc_id, r.license_id) for r in found) == [(i, key) for i, (key, _) in enumerate(cases)]


def test_common_short_items_are_found_in_bulk(spark):
    # Made-up texts: a hundred items of one very common word.
    text, items = "the cat and the dog " * 20_000, [(i, "the") for i in range(100)] + [(100, "the dog")]
    rows = spark.createDataFrame([(1, text), (2, "nothing here")], "doc_id long, text string")
    found = {r.doc_id: r for r in decontaminate.benchmark_hits(rows, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert (found[1].n_words, found[1].n_hit, len(found[1]["items"])) == (100_000, 60_000, 101)
    assert found[2].n_hit == 0


def test_every_text_of_a_repeated_or_missing_id_is_compared(spark):
    # Made-up near copies: the second text of id 1 and one without an id.
    a, b = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    docs = spark.createDataFrame([(1, a), (1, b), (2, b + " more"), (None, a + " more"), (None, "something else")], "doc_id long, text string")
    found = near_dedup.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in found) == [
        ("1", "1", True), ("1", "1", True), ("2", "1", False), ("None", "1", False), ("None", "None", True)]
