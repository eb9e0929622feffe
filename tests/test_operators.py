"""Time-line scans, exact medians and PageRank against brute force on small
made-up rows with ties, bucket edges and one hot key."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

import pytest

from faretap.operators.dedup import compact_id
from faretap.operators.pagerank import pagerank
from faretap.operators.quantiles import exact_median
from faretap.operators.timeline import first_candidate_after, next_within, sessions

H = 100


def _timeline_rows(seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 else f"k{rnd.randint(0, 9)}"
        t = rnd.choice([0, 99, 100, 101, 199, 200, 250, 300]) + rnd.randint(0, 3) * 100 + rnd.randint(0, 40)
        rows.append((key, t, f"u{i:04d}", rnd.random() < 0.5))
    rows += [("tie", 500, "a", True), ("tie", 500, "b", False), ("tie", 600, "c", True)]
    return rows


def test_next_within_matches_brute_force(spark):
    rows = _timeline_rows()
    df = spark.createDataFrame(rows, "k string, t bigint, u string, flag boolean")
    got = {r.u: (r.next.u if r.next else None) for r in next_within(df, ["k"], "t", ["u"], ["flag"], H).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "u", "flag"]).sort_values(["k", "t", "u"])
    for _, g in pdf.groupby("k"):
        recs = list(g.itertuples(index=False))
        for a, b in zip(recs, recs[1:] + [None]):
            want = b.u if b is not None and b.t - a.t <= H else None
            assert got[a.u] == want


def test_first_candidate_after_matches_brute_force(spark):
    rows = _timeline_rows(seed=5)
    q = spark.createDataFrame([(k, t, u) for k, t, u, f in rows if f], "k string, t bigint, qid string")
    c = spark.createDataFrame([(k, t, u) for k, t, u, f in rows if not f], "k string, t bigint, u string")
    got = {r.qid: (r.match.u if r.match else None) for r in first_candidate_after(q, c, ["k"], "t", ["u"], H).collect()}
    for k, t, u, f in rows:
        if not f:
            continue
        cands = sorted((ct, cu) for ck, ct, cu, cf in rows if not cf and ck == k and t < ct <= t + H)
        assert got[u] == (cands[0][1] if cands else None)


def test_sessions_match_brute_force(spark):
    rows = _timeline_rows(seed=7)
    df = spark.createDataFrame([(k, t) for k, t, _, _ in rows], "k string, t bigint")
    got = sorted((r.k, r.t, r.s) for r in sessions(df, ["k"], "t", 30, name="s").collect())
    want = []
    for k in sorted({r[0] for r in rows}):
        ts = sorted(t for kk, t, _, _ in rows if kk == k)
        start, prev = None, None
        for t in ts:
            if prev is None or t - prev > 30:
                start = t
            want.append((k, t, start))
            prev = t
    assert got == sorted(want)


def test_exact_median(spark):
    rnd = random.Random(11)
    rows = [("hot" if i % 2 else f"g{i % 7}", float(rnd.randint(0, 50)) + rnd.random()) for i in range(1001)]
    rows += [("even", 1.0), ("even", 4.0), ("single", 2.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "v", F.floor("v").cast("bigint")).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, s in pdf.groupby("g")["v"]:
        assert got[g][0] == len(s) and abs(got[g][1] - s.median()) < 1e-9


def test_pagerank_with_dangling_node_and_self_loop(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "a", 1), ("c", "d", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight bigint")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    nodes = ["a", "b", "c", "d"]
    w = np.zeros((4, 4))
    for s, d, x in edges:
        w[nodes.index(s), nodes.index(d)] += x
    out = w.sum(1)
    r = np.full(4, 0.25)
    for _ in range(500):
        c = np.zeros(4)
        for i in range(4):
            c += r[i] * (w[i] / out[i] if out[i] else np.full(4, 0.25))
        r = 0.15 / 4 + 0.85 * c
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[n] - r[i]) < 1e-9 for i, n in enumerate(nodes))


def test_pagerank_refuses_ranks_that_still_change(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError, match="still change"):
        pagerank(edges, max_iter=2)


def test_short_ids_are_equal_exactly_where_ids_are(spark):
    usual = "00000000-0000-0000-0000-000000000041"
    # The odd ids are made up to resemble the bytes of the usual one.
    ids = [usual, usual, usual[:-1] + "2", usual.upper(), "0" * 15 + "A", "\0" * 15 + "A", "A", "", " " + usual, usual + "\n", "AB-" * 12, None, None]
    rows = spark.createDataFrame([(i,) for i in ids], "uuid string").select("uuid", compact_id().alias("short")).collect()
    for a in rows:
        assert (a.short is None) == (a.uuid is None)
        for b in rows:
            assert (a.short == b.short) == (a.uuid == b.uuid)
    assert len(rows[0].short) == 16
