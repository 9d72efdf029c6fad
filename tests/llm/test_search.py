"""Ranked search against scoring every document, on small made-up texts with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from panelcast.llm import search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranks(documents, queries, top):
    own = {i: Counter(terms(t)) for i, t in documents}
    n, total = sum(bool(c) for c in own.values()), sum(sum(c.values()) for c in own.values())
    df = Counter(t for c in own.values() for t in c)
    found = []
    for q, text in queries:
        scores = []
        for i, c in own.items():
            m = 10 + (90 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10 ** 9 * c[t]) // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("block, group_bytes, parts", [(8 << 20, 8 << 20, 1), (300, 200, 3)])
def test_ranks_equal_scoring_everything(spark, monkeypatch, block, group_bytes, parts):
    monkeypatch.setattr(search, "BLOCK_BYTES", block)
    rng = random.Random(7)
    # Made-up words, some in nearly every text, so that common and rare terms meet.
    words = [f"w{i}" for i in range(60)] + ["Été", "x1"]
    pick = lambda k: " ".join(words[min(int(rng.expovariate(0.1)), 61)] for _ in range(k))
    documents = [(i, pick(rng.randint(1, 40))) for i in range(300)]
    documents += [(300 + i, documents[i][1]) for i in range(30)] + [(400, None), (401, ""), (402, "?! .."), (403, "W1 w1-W1_w2")]
    queries = [(i, pick(rng.randint(1, 12))) for i in range(25)] + [(50, None), (51, "unknownword"), (52, "w0"), (53, "w0 w0 W0")]
    table = spark.createDataFrame([(i, t, 1, "clash") for i, t in documents], "doc_id long, text string, score int, item_id string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = search.rank_documents(table.repartition(parts), asked, top=10, group_bytes=group_bytes)
    assert sorted(map(tuple, found.collect())) == plain_ranks(documents, queries, 10)
    assert search.rank_documents(table.limit(0), asked).collect() == []
    assert search.rank_documents(table, asked.limit(0)).collect() == []
