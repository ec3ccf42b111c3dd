"""Properties checked against brute-force versions on generated inputs."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trapline.functions import parsing
from trapline.sources.sinks import first_write_wins

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

TOKENS = ["A6", "a11", "Gr4/5", "Gr 5", "Grade 3", "Grade4/5", "Heat", "HT", "Nov", "Novice",
          "Mdn", "Juv", "D3", "C1", "G5", "M2", "P4", "OR", "or3", "HC", "Rest", "RST", "S2",
          "480m", "400M", "x12m", "Sponsor", "Ltd", "Óg", "18th", "Dec", "(A7)", "7m2m", ""]


def _py_grade(name, event):
    for text in (name, event):
        if text is None:
            continue
        for pattern, label in parsing.GRADE_PATTERNS:
            m = re.search(pattern, text, re.IGNORECASE | re.ASCII)
            if m:
                return label.replace("{1}", m.group(1)) if "{1}" in label else label
    return "Unknown"


def _py_distance(name):
    m = re.search(r"(\d+)m", name or "")
    return int(m.group(1)) if m else 450


texts = st.lists(st.sampled_from(TOKENS), min_size=0, max_size=4).map(" ".join)


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), texts), st.one_of(st.none(), texts)),
                     min_size=1, max_size=30))
def test_grade_and_distance_match_python_regex(spark, rows):
    df = spark.createDataFrame(rows, "name string, event string")
    out = df.select("name", "event",
                    parsing.classify_grade(F.col("name"), F.col("event")).alias("g"),
                    parsing.extract_distance(F.col("name")).alias("d")).collect()
    for r in out:
        assert r["g"] == _py_grade(r["name"], r["event"])
        assert r["d"] == _py_distance(r["name"])


@SETTINGS
@given(names=st.lists(st.tuples(
    st.sampled_from(["3. Fast Dog", "12.Dog", "Dog", "0. Zero", "4.  Spaced ", "R. Dog"]),
    st.sampled_from([None, "", "5", "R", "0", " 7 "]),
    st.sampled_from([None, "", "2", "x"])), min_size=1, max_size=20))
def test_trap_rule(spark, names):
    rows = [(n, {k: v for k, v in (("CLOTH_NUMBER", c), ("STALL_DRAW", s)) if v is not None}
             or None) for n, c, s in names]
    df = spark.createDataFrame(rows, "name string, md map<string,string>")
    trap, name = parsing.resolve_trap(F.col("md"), F.col("name"))
    for r, (n, c, s) in zip(df.select(trap.alias("t"), name.alias("n")).collect(), names):
        t = c if c not in (None, "") else s
        if t is not None:
            exp_t = int(t) if t.strip().isdigit() and int(t) != 0 else None
            exp_n = n
        else:
            m = re.match(r"^(\d+)\.\s*(.+)$", n)
            exp_t = (int(m.group(1)) or None) if m else None
            exp_n = m.group(2) if m else n
        assert (r["t"], r["n"]) == (exp_t, exp_n)


@SETTINGS
@given(old=st.lists(st.tuples(st.integers(0, 10), st.integers(0, 3)), max_size=10,
                    unique_by=lambda x: x[0]),
       new=st.lists(st.tuples(st.integers(0, 10), st.integers(0, 3)), max_size=10))
def test_first_write_wins_is_idempotent(spark, old, new):
    o = spark.createDataFrame(old, "k int, v int")
    n = spark.createDataFrame(new, "k int, v int")
    once = first_write_wins(n, o, ["k"])
    twice = first_write_wins(n, once, ["k"])
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    assert len({k for k, _ in a}) == len(a)
    assert set(old) <= set(a)


def test_strategy_grid_totals_match_brute_force(spark):
    """The all-dimensions-rolled-up cell at each cut-off equals a direct
    count over the population, for every population."""
    from conftest import data_dir
    from trapline.plans import jobs
    from trapline.plans.landed import landed
    folder = data_dir("odd")
    for population in ("top_picks", "bets", "runners"):
        grid = jobs.strategy_grid(spark, folder, population=population)
        top = {r["threshold"]: (r["bets"], r["wins"])
               for r in grid.filter(F.col("grouping_id") == 15).collect()}
        rows = landed(spark, folder).grid_rows(population).collect()
        for t, (n, w) in top.items():
            sel = [r for r in rows if r["prob"] is not None and r["prob"] >= t - 1e-12]
            assert n == len(sel) and w == sum(bool(r["won"]) for r in sel)
