"""Operators on texts against brute-force versions and exact round trips.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import in_known_language
from trapline.llm.decontamination import PassageIndex, benchmark_overlaps
from trapline.llm.fingerprints import alike, combined, text_sum
from trapline.llm.language import fit_language_model, with_language
from trapline.llm.lines import dedup_lines, fine_parity, line_keys, possibly_near, word_codes
from trapline.llm.mixing import mix_sources
from trapline.llm.quality import AdditiveModel, fit_quality_model, with_quality
from trapline.llm.simhash import BKTree, near_duplicates, text_fingerprint
from trapline.llm.suffixes import sorted_suffixes, without_repeated_passages

DOC = "doc_id long, text string, lang string, source string"


def words(rng: random.Random, n: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{rng.randrange(4000)}" for _ in range(n))


def groups(ids: list, linked) -> dict:
    """The smallest id reachable from each id, by comparing all pairs."""
    low = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if low[a] > low[b] and linked(a, b):
                    low[a], changed = low[b], True
    return low


def test_simhash_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    base = words(rng, 300)
    texts = [base.replace(base.split()[i], "x", 1) for i in range(0, 40, 2)] + [base, base, "", None, "One two", "a"]
    texts += [words(rng, 50) for _ in range(20)]
    out = near_duplicates(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOC)).collect()
    prints = {i: text_fingerprint(t) for i, t in enumerate(texts)}
    want = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r["doc_id"]: r["component_id"] for r in out} == want
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in out} == prints
    assert len(set(want.values())) < len(texts) - 10


def test_simhash_of_empty_table_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], DOC)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b c d", None, None), (7, "a b c d", None, None),
                                                  (None, "other words here", None, None)], DOC)).collect()
    assert sorted(str(r["component_id"]) for r in rows) == ["7", "7", "None"]


def test_tree_finds_all_within_radius():
    rng = random.Random(2)
    values = [rng.getrandbits(12) for _ in range(400)]
    tree = BKTree(2)
    for i, v in enumerate(values):
        assert sorted(tree.add(v)) == [j for j in range(i) if (values[j] ^ v).bit_count() <= 2]


def test_suffixes_are_sorted_with_common_prefixes():
    rng = np.random.default_rng(3)
    for _ in range(30):
        texts = [bytes(rng.integers(1, 4, rng.integers(1, 12)).astype(np.uint8)) for _ in range(rng.integers(1, 10))]
        who, size, common = sorted_suffixes(np.frombuffer(b"".join(texts), np.uint8), np.array([*map(len, texts)]))
        found = [texts[w][len(texts[w]) - s:] for w, s in zip(who, size)]
        assert found == sorted(t[i:] for t in texts for i in range(len(t) + 1))
        for a, b, n in zip(found, found[1:], common[1:]):
            assert a[:n] == b[:n] and (len(a) == n or a[n:n + 1] != b[n:n + 1])


@pytest.mark.parametrize("group_bytes", [700, 1 << 20])
def test_repeated_passages_equal_byte_by_byte_search(spark, group_bytes):
    rng = random.Random(4)
    shared = [words(rng, 30, p) for p in "abc"]
    texts = ["", None, "é" * 200, "é" * 120, "x" * 49, shared[0], shared[0], "ab" * 400]
    texts += [words(rng, 8) + rng.choice(shared)[rng.randrange(60):] + words(rng, 8) + rng.choice(shared)
              for _ in range(30)]
    rows = [(i, t, None, None) for i, t in enumerate(texts)] + [(None, shared[1], None, None)]
    out = without_repeated_passages(spark.createDataFrame(rows, DOC), group_bytes=group_bytes).collect()
    first, want = {}, {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = set()
        for s in range(len(data) - 49):
            if first.setdefault(data[s:s + 50], i) != i:
                gone.update(range(s, s + 50))
        want[i] = bytes(c for n, c in enumerate(data) if n not in gone)
    assert {r["doc_id"]: bytes(r["kept"]) for r in out} == want


def test_lines_keep_the_first_of_each_near_group(spark):
    rng = random.Random(5)
    long = words(rng, 60, "longword")
    near = long.replace(long.split()[9], "changed", 1)
    rows = [(3, f"{near}\n\nonly here {words(rng, 9)}", "en", "a"), (1, f"{long}\nYes, indeed!", "en", "a"),
            (2, f"yes indeed\n{long.upper()}", None, None), (4, None, None, None), (5, "--\n--", None, None)]
    docs = spark.createDataFrame(rows, DOC).withColumn("lines_removed", F.lit("old"))
    out = {r["doc_id"]: r for r in dedup_lines(docs).collect()}
    assert out[1]["text"] == rows[1][1] and out[1]["lines_removed"] == 0
    assert out[2]["text"] == "" and out[2]["lines_removed"] == 2
    assert out[3]["text"] == "\n" + rows[0][1].split("\n")[2]
    assert out[4]["text"] is None and out[5]["text"] == "--\n--"


def test_line_groups_follow_chains_of_small_changes(spark):
    rng = random.Random(6)
    line = [f"longword{rng.randrange(9999)}" for _ in range(200)]
    rows = []
    for i in range(30):
        line = [*line[:i * 6], f"other{i}word", *line[i * 6 + 1:]]
        rows.append((i, " ".join(line), None, None))
    out = dedup_lines(spark.createDataFrame(rows, DOC)).where("text != ''").count()
    assert out == 1
    assert dedup_lines(spark.createDataFrame([], DOC)).count() == 0


def edits(a: list, b: list) -> int:
    """The edit distance of two lists, by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_long_lines_that_share_a_passage_are_told_apart_by_parity(spark):
    """Else each two of them would be compared word by word."""
    rng = random.Random(8)
    lines = [words(rng, 40) + " a passage that all have " + words(rng, 55) for _ in range(40)]
    near = lines[0].split()
    near[10:30] = words(rng, 20).split()
    rows = spark.createDataFrame([(line,) for line in [" ".join(near), *lines]], "line string") \
        .select(fine_parity(word_codes(F.split("line", " "))).alias("p")).collect()
    differ = [[sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a.p, b.p)) for b in rows] for a in rows]
    assert differ[0][1] <= 40
    assert all(differ[i][j] > 40 for i in range(1, 41) for j in range(1, i))


def test_words_that_a_line_has_more_are_edits_that_change_one_parity_bit(spark):
    """Else lines that share a long passage would be compared word by word."""
    rows = spark.createDataFrame([(80, 80, 32), (80, 80, 33), (80, 70, 22), (80, 70, 23), (80, 63, 0)], "size int, other int, bits int")
    assert [r[0] for r in rows.select(possibly_near(0.8, "other", F.col("bits"))).collect()] == [True, False, True, False, False]


def test_near_lines_equal_all_pairs(spark):
    rng = random.Random(12)
    lines = []
    for n in [*range(1, 31), 40, 60, 90] * 2:
        line = [f"{rng.choice('abcd')}{rng.randrange(60)}" for _ in range(n)]  # short words, many of them shared
        lines.append(line)
        for share in (0.05, 0.1, 0.2, 0.25):
            other = list(line)
            for at in sorted(rng.sample(range(n), int(n * share)), reverse=True):
                other[at:at + 1] = rng.choice([["new"], ["new"], [], [other[at], "new"]])
            lines.append(other or ["none"])
    near = {(a, b) for a, x in enumerate(lines) for b, y in enumerate(lines[:a])
            if 5 * abs(len(x) - len(y)) <= max(len(x), len(y)) and 5 * edits(x, y) <= max(len(x), len(y))}
    low = groups(list(range(len(lines))), lambda a, b: (max(a, b), min(a, b)) in near)
    docs = spark.createDataFrame([(i, " ".join(line), None, None) for i, line in enumerate(lines)], DOC)
    kept = {r["doc_id"] for r in dedup_lines(docs).where("lines_removed = 0").collect()}
    assert kept == set(low.values())


@pytest.mark.parametrize("share", [0.05, 0.1, 0.15, 0.2])
def test_long_near_lines_share_a_key(spark, share):
    rng = random.Random(16)
    rows = []
    for i in range(400):
        n = rng.randrange(20, 200)
        line = [rng.choice("abcdefgh") * rng.randrange(1, 9) + str(rng.randrange(40)) for _ in range(n)]
        other = list(line)
        for at in sorted(rng.sample(range(n), int(n * share)), reverse=True):
            other[at:at + 1] = rng.choice([["new"], [f"replaced{at}"], [], [other[at], "new"]])
        rows += [(i, 2 * i, " ".join(line)), (i, 2 * i + 1, " ".join(other))]
    found = line_keys(spark.createDataFrame(rows, "order long, row long, text string"), 0.8, 8)
    met = found.groupBy("order").agg(F.array_agg("pairs").alias("p")).where("arrays_overlap(p[0], p[1])").count()
    assert met >= 0.95 * 400


def test_lines_with_one_common_word_pair_do_not_meet(spark):
    """Else the candidates would grow with the square of the lines that hold it."""
    rng = random.Random(17)
    rows = [(i, i, f"{words(rng, 15, f'n{i}w')} internationally synchronised {words(rng, 15, f'n{i}w')}") for i in range(100)]
    found = line_keys(spark.createDataFrame(rows, "order long, row long, text string"), 0.8, 8)
    assert found.select(F.explode("pairs").alias("key")).groupBy("key").count().where("count > 1").count() == 0


def test_a_word_put_into_a_short_line_is_one_edit(spark):
    rows = [(1, "an extraordinarily comprehensive list", None, None),
            (2, "an extraordinarily new comprehensive list", None, None)]
    assert {r["doc_id"]: r["text"] for r in dedup_lines(spark.createDataFrame(rows, DOC)).collect()} == {1: rows[0][1], 2: ""}


def test_columns_with_any_name_stay_as_they_are(spark):
    names = ["row", "gone", "lines", "doc", "_row", "_lines", "_gone", "_source", "_key", "_slice", "_n", "_block", "_nth",
             "_start", "_slot", "_share", "_period", "a.b"]
    docs = spark.createDataFrame([(1, "one line here", None, "a"), (2, "one line here", None, "b")], DOC) \
        .select("*", *[F.lit(n).alias(n) for n in names])
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "source string, weight double")
    for out in (dedup_lines(docs), mix_sources(docs, weights)):
        assert out.count() == 2 and all(r[n] == n for r in out.collect() for n in names)


def test_passages_are_found_with_replaced_words(spark):
    rng = random.Random(7)
    items = [(i, words(rng, 20 + i)) for i in range(6)] + [(9, None), (10, "")]
    changed = items[2][1].split()
    changed[8] = changed[13] = "replaced"
    rows = [(1, words(rng, 90) + " " + items[1][1].upper() + ", " + words(rng, 5), None, None),
            (2, " ".join(changed), None, None), (3, words(rng, 300), None, None), (4, None, None, None), (5, "", None, None)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (1, 10_000):
        found = spark.createDataFrame(rows, DOC).select("doc_id", F.explode(benchmark_overlaps(
            bench, F.col("text"), block_words=block)).alias("o")).select("doc_id", "o.*").collect()
        assert {(r["doc_id"], r["item_id"], r["n_words"], r["n_equal"]) for r in found} == {(1, 1, 21, 21), (2, 2, 22, 20)}
    assert next(r for r in found if r["doc_id"] == 1)["start_word"] == 90


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(8)
    parts = {"en": "the and th ing wh ed", "de": "der und sch ung ei en", "fr": "le eau oux que ent de", "es": "el ción os qu ado de"}

    def text(lang: str, n: int) -> str:
        own = parts[lang].split()
        return " ".join("".join(rng.choice(own) for _ in range(rng.randint(1, 3))) for _ in range(n))
    train = [(i, text(k, 40), k, None) for i in range(40) for k in parts] + [(99, None, "en", None), (98, "12 !", "de", None)]
    model = fit_language_model(spark.createDataFrame(train, DOC))
    tests = [(i, text(k, 25), k, None) for i in range(25) for k in parts]
    tests += [(90, None, "und", None), (91, "12, 7!", "und", None), (92, "", "und", None)]
    out = with_language(spark.createDataFrame(tests, DOC).withColumn("score", F.lit("old")), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in out) >= 0.97 * len(out)
    assert all(0 <= r["score"] <= 1 and (r["lang_pred"] != "und" or r["score"] == 0) for r in out)
    unlabelled = fit_language_model(spark.createDataFrame([(1, "text", None, None)], DOC))
    assert unlabelled.predict("text") == ("und", 0.0)


def test_quality_tables_learn_an_interaction():
    rng = np.random.default_rng(9)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # neither feature tells anything alone
    model = AdditiveModel.fit(x[:3000], y[:3000], pairs=2)
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert (0, 1) in model.pairs


def test_quality_scores_on_held_out_texts(spark):
    rng = random.Random(10)
    rows = [(i, words(rng, 60) + "." if i % 2 else "BUY!! " * rng.randint(3, 40), None, None) for i in range(400)]
    docs = spark.createDataFrame([*rows, (500, None, None, None), (501, "", None, None)], DOC)
    docs = docs.withColumns({"_id": F.lit("own"), "_y": F.lit("own")})
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(7, None), (900, 1)], "doc_id long, quality int")
    out = with_quality(docs, fit_quality_model(docs, labels)).collect()
    held = [r for r in out if 200 <= r["doc_id"] < 400]
    assert np.mean([(r["score"] > 0.5) == bool(r["doc_id"] % 2) for r in held]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in out) and len(out) == 402


def test_fingerprints_add_up_and_compare():
    rng = random.Random(11)
    a, b, c = (words(rng, 80) for _ in range(3))
    whole = text_sum(f"{a}\n{b}\n{c}")
    assert whole == text_sum(f"{c}\n{a}\n{b}") != text_sum(f"{a}\n{b}")
    assert combined(text_sum(f"{a}\n{b}"), text_sum(c)) == whole
    assert combined(whole, text_sum(b), -1) == text_sum(f"{a}\n{c}")
    assert text_sum(None) == text_sum("") != text_sum("\n")
    assert alike(whole, whole) == 1 and alike(text_sum(a), text_sum(b)) < 0.35
    assert 0.5 < alike(whole, text_sum(f"{a}\n{b}")) < 1


def test_copied_items_are_found_wherever_words_are_replaced():
    rng = random.Random(14)
    for n in (10, 12, 15, 16, 20):
        item = words(rng, n).split()
        index = PassageIndex([(1, item)], 12, 0.8)
        for gone in combinations(range(n), n // 5):
            copy = ["new" if i in gone else w for i, w in enumerate(item)]
            found = index.overlaps(" ".join(["before", *copy, "after"]))
            assert [(o["start_word"], o["n_words"], o["n_equal"]) for o in found] == [(1, n, n - n // 5)]
    item = words(rng, 40).split()
    index = PassageIndex([(1, item)], 12, 0.8)
    assert index.overlaps(" ".join([*item[:5], "new", *item[6:14], "other"]))[0]["n_words"] == 14
    assert not index.overlaps(" ".join(["other", *item[:11], "other"]))


def test_fingerprints_of_shifted_paragraphs_stay_alike():
    text = words(random.Random(13), 300)
    front, _, rest = text.partition(" ")
    for edited in (f"new {text}", rest, f"{front} new {rest}"):
        assert alike(text_sum(text), text_sum(edited)) > 0.9


def test_texts_without_any_labels_stay_in_the_pipeline(spark):
    docs = spark.createDataFrame([(1, "some text", None, None), (2, None, None, None), (3, "12, 7!", None, None),
                                  (4, "été", None, None)], DOC)
    assert {r["doc_id"] for r in in_known_language(spark, docs, "").collect()} == {1, 4}


def test_short_items_are_found_whole():
    rng = random.Random(15)
    for n in range(1, 10):
        item = [f"word{i}" for i in range(n)]
        index = PassageIndex([(1, item), (2, words(rng, 30).split())], 12, 0.8)
        for at in range(n):
            copy = ["before", *item[:at], "new", *item[at + 1:], "after"]
            assert len(index.overlaps(" ".join(copy))) == (n >= 5)
        assert index.overlaps(" ".join(["before", *item, "after"]))[0]["n_equal"] == n


def test_likeness_of_very_long_repetitive_texts():
    whole, half = text_sum("word " * 60_000), text_sum("word " * 30_000)
    assert abs(alike(whole, half) - 0.8) < 0.01  # 2ab / (a^2 + b^2) for b = a / 2
    assert combined(combined(whole, half), half, -1) == whole
