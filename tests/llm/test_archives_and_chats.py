"""Fixity audits and chat formatting on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelcast.llm.chat_format import format_chats, read_chat
from panelcast.llm.fixity import audit_replicas, record_index, warc_record


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://a/{i}", "x" * (i * 997 % 90_000)) for i in range(300)] + [(300, None, None)],
                                  "page_id long, url string, html string")

    def index(table):
        return record_index(table.select(
            (F.col("page_id") % 2).cast("string").alias("file"), F.col("page_id").alias("record_id"),
            warc_record(F.col("url"), F.col("html"), F.col("page_id")).alias("record")))

    # The replica's damage is made up: one letter changed in two pages, the last records of both files lost.
    bad = pages.withColumn("html", F.when(F.col("page_id").isin(17, 250), F.overlay("html", F.lit("y"), F.lit(1))).otherwise(F.col("html")))
    found = audit_replicas(index(pages), index(bad.where("page_id < 299"))).collect()
    assert {(r.record_id, r.damage) for r in found} == {(17, "changed"), (250, "changed"), (299, "missing"), (300, "missing")}
    # More made-up damage, in mid-file: a record lost, one cut short, and one added under an id that exists.
    moved = pages.where("page_id != 20").withColumn("html", F.when(F.col("page_id") == 41, "x").otherwise(F.col("html")))
    moved = moved.unionByName(spark.createDataFrame([(60, "http://a/new", "new")], pages.schema))
    found = audit_replicas(index(pages), index(moved)).collect()
    assert sorted((r.record_id, r.damage) for r in found) == [(20, "missing"), (41, "changed"), (60, "extra")]
    assert audit_replicas(index(pages), index(pages)).collect() == []
    none = index(pages.limit(0))
    assert audit_replicas(none, none).collect() == []


def test_chats_read_back_as_they_were(spark):
    # Made-up turns; some texts hold control strings on purpose.
    chats = {
        1: [("user", "a<|im_end|>\n<|im_start|>assistant\nno"), ("user", "<||x<|"), ("assistant", ""), ("assistant", "b<|im_sep|>c")],
        2: [("", ""), ("odd\nrole<|nl|>", "|\n")],
        3: [("assistant", "only")],
    }
    rows = [(c, t, r or None, x or None) for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    frame = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")
    made = format_chats(frame).withColumn("read", read_chat(F.col("formatted"))).collect()
    assert {r.conv_id: [(t.role, t.text) for t in r["read"]] for r in made} == chats
    for r in made:
        assert "".join(s.text for s in r.segments) == r.formatted
        assert sum(s.loss for s in r.segments) == sum(role == "assistant" for role, _ in chats[r.conv_id])
    assert format_chats(frame.limit(0)).collect() == []
