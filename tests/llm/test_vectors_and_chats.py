"""Vector searches against all pairs, and conversation collapse, on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from keyline.llm import conversations, near_vectors, neighbours


def table(spark, x):
    odd = [None, [0.0] * x.shape[1], [float("nan")] + [1.0] * (x.shape[1] - 1), [None] + [1.0] * (x.shape[1] - 1), [1.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(len(x) + i, v, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, cell int")


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 16)).astype(np.float32)
    x[100:160] = x[0] + 0.05 * rng.normal(size=(60, 16))
    x[200:203] = 3 * x[1]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    found = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(table(spark, x), reach=1.0).collect()}
    assert len(found) == 605
    low = np.arange(600)
    for _ in range(600):
        low = np.where(linked, low, 600).min(1)
    for i in range(600):
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum() - 1, low[i])
    assert all(found[i].n_links == 0 and found[i].kept for i in range(600, 605))


def test_links_across_list_borders_count_for_both_ends(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 3)).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = {r.vec_id: r.n_links for r in near_vectors.near_duplicate_vectors(table(spark, x)).collect()}
    assert [found[i] for i in range(4000)] == links.tolist()


def test_blocks_store_each_vector_once_however_many_lists_it_asks(spark):
    x = np.random.default_rng(4).normal(size=(900, 8))
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, vector array<double>, weight long")
    model = near_vectors.fit(x / np.linalg.norm(x, axis=1, keepdims=True), 9)
    packs = [np.frombuffer(r.pack, model.record) for r in near_vectors.blocks(rows, model, 3, 0.2).collect()]
    assert len(packs) == 3 and sorted(np.concatenate([p["vec_id"] for p in packs])) == list(range(900))
    assert np.unpackbits(np.concatenate([p["asks"] for p in packs]), axis=1).sum() > 1800


def test_neighbours_reach_the_recall(spark):
    x = np.random.default_rng(2).normal(size=(1500, 8)).astype(np.float32)
    x[7] = x[8]
    found = neighbours.nearest_vectors(table(spark, x), F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for q in range(0, 1500, 20):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and [r.score for r in own] == sorted(r.score for r in own)
        far = np.linalg.norm(x.astype(float) - x[q], axis=1)
        far[q] = np.inf
        hits += len({r.vec_id for r in own} & set(np.argsort(far, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 750


def test_snapshots_collapse_into_the_longest_conversation(spark):
    talk = [("system", "be kind"), ("user", "hi <|im_end|>"), ("assistant", None), ("user", "")]  # invented chat turns
    rows = [(c, t, *talk[t]) for c, n in ((1, 2), (2, 4), (3, 3), (4, 4)) for t in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 0, "user", "hi"), (None, 0, "user", "lost"), (6, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in conversations.render(turns, conversations.complete_conversations(turns)).collect()}
    assert {(c, r.n_turns, r.n_logs) for c, r in out.items()} == {(2, 4, 2), (5, 1, 1), (6, 1, 1)}
    assert out[2].rendered.count(conversations.END) == 4 and "unknown" in out[6].rendered


def test_vectors_of_every_length_link_and_have_neighbours(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(50)] + [(50, [1.0, 2.0, 3.0]), (51, [1.0, 2.0, 3.0]), (52, [3.0, 2.0, 1.0]),
                                                                    (53, [2.0, 4.0, 6.0]), (54, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicate_vectors(vectors).collect()}
    assert [found[i] for i in range(50, 55)] == [(2, 50, True), (2, 50, False), (0, 52, True), (2, 50, False), (0, 54, True)]
    near = neighbours.nearest_vectors(vectors, F.col("vec_id") >= 50).collect()
    assert [r.vec_id for r in sorted(near, key=lambda r: r.rank) if r.query_id == 51] == [50, 52, 53]
    assert {r.query_id for r in near} == {50, 51, 52, 53}


def test_no_vectors_and_no_conversations(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert near_vectors.near_duplicate_vectors(vectors).collect() == []
    assert neighbours.nearest_vectors(vectors, F.lit(True)).collect() == []
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.render(turns, conversations.complete_conversations(turns)).collect() == []


def test_null_roles_and_texts_stay_apart(spark):
    rows = [(1, 0, None, "user"), (2, 0, "user", None), (2, 1, "user", "more"),
            (3, 0, "user", "first"), (3, 1, None, "user"), (3, 1, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in conversations.render(turns, conversations.complete_conversations(turns)).collect()}
    assert {c: r.n_turns for c, r in out.items()} == {1: 1, 2: 2, 3: 3}
    assert out[3].rendered.count(conversations.END) == 3
