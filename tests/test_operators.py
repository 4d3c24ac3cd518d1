"""Operators checked against brute-force Python on random rows with a hot key."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from keyline.operators.changelog import apply_changes, snapshot_changes
from keyline.operators import components
from keyline.operators.components import connected_components
from keyline.operators.joins import asof_lookup
from keyline.operators.ranking import running_count, running_max_before, top_k
from keyline.operators.sketches import frequent_items

BASE = dt.datetime(2026, 3, 2)


def ts(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def test_asof_lookup_matches_brute_force(spark):
    rng = random.Random(7)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    versions = [(rng.choice(keys[:-1]), ts(rng.randrange(0, 20000)), off, rng.random() < 0.2)
                for off in range(300)]
    # Events on bucket edges and on version times as well as random times.
    times = [rng.randrange(0, 20000) for _ in range(400)] + [3600, 7200, 7199] + \
        [int((v[1] - BASE).total_seconds()) for v in versions[:20]]
    events = [(i, rng.choice(keys), ts(t)) for i, t in enumerate(times)]
    ev = spark.createDataFrame(events, "id int, user string, ts timestamp")
    ver = spark.createDataFrame(versions, "key string, vts timestamp, off int, deleted boolean")
    out = asof_lookup(ev, ver, "user", "ts", "key", "vts", F.col("off"),
                      F.struct("off", "deleted"), bucket_seconds=3600)
    got = {r.id: (r.current.off if r.current else None) for r in out.collect()}
    expected = {}
    for i, user, t in events:
        if user is None:
            continue
        cands = [v for v in versions if v[0] == user and v[1] <= t]
        expected[i] = max(v[2] for v in cands) if cands else None
    assert got == expected


def test_running_count_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["hot"] * 8 + ["x", "y"]), ts(rng.randrange(0, 30000)), rng.randrange(3))
            for i in range(500)]
    df = spark.createDataFrame(rows, "id int, k string, t timestamp, sub int")
    out = running_count(df, ["k"], [F.col("t"), F.col("sub"), F.col("id")],
                        F.date_trunc("hour", F.col("t")))
    got = {r.id: r.running for r in out.collect()}
    expected = {}
    for k in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == k), key=lambda r: (r[2], r[3], r[0]))
        expected.update({r[0]: n for n, r in enumerate(ordered, 1)})
    assert got == expected


def test_running_max_before_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(p, off, ts(rng.randrange(0, 5000))) for p in range(3) for off in rng.sample(range(1000), 150)]
    df = spark.createDataFrame(rows, "p int, off long, t timestamp")
    out = running_max_before(df, ["p"], "off", "t", F.floor(F.col("off") / 100), "prev_max")
    got = {(r.p, r.off): r.prev_max for r in out.collect()}
    expected = {}
    for p, off, _ in rows:
        earlier = [r[2] for r in rows if r[0] == p and r[1] < off]
        expected[(p, off)] = max(earlier) if earlier else None
    assert got == expected


def test_frequent_items_error_bound(spark):
    rng = random.Random(11)
    items = ["hot"] * 3000 + [f"w{rng.randrange(400)}" for _ in range(6000)] + \
        [f"rare{i}" for i in range(3000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "w string").repartition(6)
    k = 50
    est = {r.item: r.estimate for r in frequent_items(df, "w", k).collect()}
    n = len(items)
    exact = {}
    for x in items:
        exact[x] = exact.get(x, 0) + 1
    assert len(est) <= k
    for item, value in est.items():
        assert exact[item] - n / (k + 1) <= value <= exact[item]
    for item, count in exact.items():
        if count > n / (k + 1):
            assert item in est


def test_components_match_union_find(spark):
    rng = random.Random(2)
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(0, 60)]  # one long chain
    edges += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(60)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    out = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.component for r in out.collect()} == expected


@pytest.mark.parametrize("descending", [True, False])
def test_components_of_a_long_chain_take_few_passes(spark, monkeypatch, descending):
    passes = []
    count = components._fingerprint
    monkeypatch.setattr(components, "_fingerprint", lambda edges: passes.append(1) or count(edges))
    ids = sorted(range(1000), reverse=descending)
    nodes = spark.createDataFrame([(i,) for i in ids] + [(5000,)], "node int")
    out = connected_components(nodes, spark.createDataFrame(list(zip(ids, ids[1:])), "src int, dst int"))
    assert {(r.component, r["count"]) for r in out.groupBy("component").count().collect()} == {(0, 1000), (5000, 1)}
    assert len(passes) < 20


def test_snapshot_changes_turn_old_into_new(spark):
    old = spark.createDataFrame([("a", "1", None), ("b", "2", "x"), ("c", "3", "y")],
                                "k string, v string, w string")
    new = spark.createDataFrame([("a", "1", None), ("b", "2", "z"), ("d", "4", None)],
                                "k string, v string, w string")
    changes = snapshot_changes(old, new, "k", ["v", "w"])
    assert {(r.k, r.change_type) for r in changes.collect()} == {
        ("b", "update"), ("c", "delete"), ("d", "insert")}
    merged = apply_changes(old, changes, "k", ["v", "w"])
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, new.collect()), key=str)


def test_top_k_ranks_without_gaps(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "w string, n long")
    got = [(r.rank_no, r.w) for r in top_k(df, [F.col("n").desc(), F.col("w")], 3).collect()]
    assert sorted(got) == [(1, "c"), (2, "a"), (3, "b")]


def test_deadline_stamp(spark):
    from keyline.operators.schedule import with_deadline
    df = spark.createDataFrame([(ts(0),)], "t timestamp")
    assert with_deadline(df, F.col("t"), 50).collect()[0].scheduledAt == ts(50)
