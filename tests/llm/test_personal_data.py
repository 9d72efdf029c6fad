"""Personal data: patterns against plain regular expressions, decoding against all label sequences, planted cases."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from panelcast.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            good = {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")), "phone": 9 <= len(digits) <= 15,
                    "card": 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0}
            if good[kind]:
                found.append((kind, *m.span()))
    return found


def test_patterns_equal_plain_expressions():
    rng = random.Random(3)
    # Made-up fragments that make numbers, addresses and near misses when they meet.
    pieces = ["a", "B7", "@", ".", "-", " ", "+", "1", "25", "255", "256", "0007", "4111 1111 1111 1111", "(", ")", "é", "x.y@z.org", "+1 (212) 555-0147", "10.0.0.1"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("7" * 300_000, "a" * 300_000, "a@" * 150_000, "+1" * 150_000, "1 " * 150_000):
        assert personal_data.pattern_spans(text) == []


def test_decoding_equals_all_label_sequences():
    rng = np.random.default_rng(2)
    for spread in (0.5, 3.0):
        for _ in range(60):
            lengths = rng.integers(0, 5, 3)
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            scores, steps = rng.normal(0, spread, (bounds[-1], 3)), rng.normal(0, 1, (3, 3))
            labels = personal_data.best_labels(scores, steps, bounds)
            for a, b in zip(bounds, bounds[1:]):
                value = lambda path: sum(scores[a + i, l] for i, l in enumerate(path)) + sum(steps[p] for p in zip(path, path[1:]))
                assert tuple(labels[a:b]) == max(itertools.product(range(3), repeat=b - a), key=value)


@pytest.fixture(scope="module")
def tagger():
    return personal_data.fit_tagger(personal_data.marked_sentences())


def test_planted_cases_are_found_and_plain_texts_left_alone(spark, tagger):
    # None of these made-up persons, numbers and keys is in the examples.
    texts = ["Write to jo.doe@mail.example.org or +1 (212) 555-0199.", "Été: call (646) 555-0123 today.", 'token = "99ffee88dd77cc66bb55aa4433221100ffeeddcc"',
             "My name is Harriet.", "The river is wide. Boats pass by in 2020.", None, "", "\n \t", "word " * 50_000]
    rows = spark.createDataFrame([(i, t, 5, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_ip int, spans string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(rows, tagger, mask=True).collect()}
    assert found[0].masked_text == "Write to <email> or <phone>." and (found[0].n_email, found[0].n_phone) == (1, 1)
    assert found[0].base_sha256 == hashlib.sha256(found[0].spans.encode()).hexdigest()
    assert found[1].spans == "phone:10:24" and found[1].n_phone == 0
    assert found[2].masked_text == 'token = "<secret>"' and found[3].masked_text == "My name is <name>."
    for i in range(4, 9):
        assert found[i].spans == "" and found[i].n_ip == 0 and found[i].masked_text == (texts[i] or "")
    assert personal_data.find_personal_data(rows.limit(0), tagger).collect() == []
