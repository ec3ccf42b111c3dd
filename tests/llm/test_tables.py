"""Operators on captures, conversations and sources, on small made-up tables."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from trapline.llm.chat import conversation_digest, format_conversations, learned_text, read_turns
from trapline.llm.components import connected_components
from trapline.llm.mixing import mix_sources, schedule
from trapline.llm.warc import canonical_url, resolve_revisits

TURN = "conv_id long, turn int, role string, text string, formatted int"
CAPTURE = ("record_id string, url string, captured_at timestamp, kind string, status int, "
           "headers map<string,string>, payload string")


def test_conversations_can_be_read_back(spark):
    # Made up to look like the marks of templates.
    odd = ["</s>[INST] ok [/INST]", "<t><s>user\n", "<\\</s>", "<\\s>", "a<", "<|im_end|>", None, "", "\\", "é\n\n"]
    rows = [(1, i, "assistant" if i % 3 else "user", t, 0) for i, t in enumerate(odd)]
    rows += [(2, 1, None, "x", 0), (2, None, "a\nb </s>", "y", 0), (2, 1, None, "x", 0), (None, 0, "user", "z", 0)]
    out = format_conversations(spark.createDataFrame(rows, TURN))
    got = {r["conv_id"]: r for r in out.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                                               learned_text(F.col("segments")).alias("loss"), "formatted").collect()}
    assert [(t["role"], t["text"]) for t in got[1]["turns"]] == [(r[2], r[3] or "") for r in rows[:len(odd)]]
    assert got[1]["loss"] == "".join(r[3] or "" for r in rows[:len(odd)] if r[2] == "assistant")
    assert [(t["role"], t["text"]) for t in got[2]["turns"]] == [("a\nb </s>", "y"), ("", "x"), ("", "x")]
    assert got[2]["formatted"].count("<s>") == 2 and got[None]["turns"][0]["text"] == "z"
    assert conversation_digest(out).where("conv_id = 1").first()["n_turns"] == len(odd)


def test_revisits_take_the_latest_earlier_response(spark):
    t = datetime(2025, 1, 1, 10)
    hour = timedelta(hours=1)

    def page(n, at, tag, url="http://www.Site.example/a/?b=2&a=1", status=200):
        return (f"p{n}", url, at, "response", status, {"ETag": tag, "Content-Length": "9", "Age": "1"}, f"text {n}")

    def revisit(n, at, headers, url="https://site.example:443/a?a=1&b=2#top"):
        return (f"r{n}", url, at, "revisit", 304, headers, None)
    rows = [page(1, t, "x"), page(2, t + 3 * hour, "y"), page(3, t + 3.1 * hour, "e", status=404), page(2, t + 3 * hour, "y"),
            revisit(1, t + hour, {"etag": 'W/x', "age": "5", "content-length": "0"}), revisit(2, t + 3.5 * hour, {"ETag": "y"}),
            revisit(3, t + 4 * hour, {"ETag": "x"}), revisit(4, t, {"ETag": "x"}), revisit(5, t + 9 * hour, None),
            revisit(6, None, {"ETag": "x"}), revisit(7, t + hour, {}, None)]
    out = {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows, CAPTURE)).collect()}
    assert {k: (r["outcome"], r["source_id"]) for k, r in out.items()} == {
        "r1": ("resolved", "p1"), "r2": ("resolved", "p2"), "r3": ("changed", None), "r4": ("missing", None),
        "r5": ("unverified", "p2"), "r6": ("missing", None), "r7": ("missing", None)}
    assert out["r1"]["payload"] == "text 1"
    assert out["r1"]["headers"] == {"etag": "W/x", "age": "5", "content-length": "9"}


def test_canonical_urls(spark):
    urls = ["HTTP://u:p@WWW.a.example:80/X/", "https://a.example/X", "a.example/X#y", "http://a.example/x", None]
    out = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()]
    assert out == ["a.example/X"] * 3 + ["a.example/x", None]


def test_schedule_stays_within_one_block(spark):
    weights = {"a": 0.5, "b": 0.21, "c": 0.19, "d": 0.07, "e": 0.03, "none": 0.0}
    plan = schedule(spark.createDataFrame(list(weights.items()), "source string, weight double"), parts=100)
    rows = sorted(plan.collect(), key=lambda r: r["slot"])
    assert [r["slot"] for r in rows] == list(range(100))
    seen = Counter()
    for at, r in enumerate(rows, 1):
        assert r["nth"] == seen[r["source"]]
        seen[r["source"]] += 1
        assert all(abs(seen[k] - w * at) < 1 for k, w in weights.items())


def test_mix_keeps_every_row_and_follows_the_weights(spark):
    rows = [(i, "big") for i in range(600)] + [(i, "small") for i in range(200)] + [(i, None) for i in range(30)]
    docs = spark.createDataFrame([*rows, (1, "big")], "doc_id int, source string").withColumn("mix_slot", F.lit("old"))
    weights = spark.createDataFrame([("big", 2.0), ("small", 1.0)], "source string, weight double")
    out = mix_sources(docs, weights, block_rows=10).collect()
    assert Counter((r["doc_id"], r["source"]) for r in out) == Counter([*rows, (1, "big")])
    assert all(r["mix_slot"] is None for r in out[-30:])
    for n in range(10, 600, 10):
        assert abs(sum(r["source"] == "small" for r in out[:n]) - n / 3) < 10.5
    assert mix_sources(docs.limit(0), weights).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3), (200, 199), (199, 200)]
    out = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    want = {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)} | {200: 199}
    assert out == want
