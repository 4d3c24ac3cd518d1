"""Line deduplication, dataset manifest and conversation trie against brute force, on small made-up rows."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyline.llm import merkle, prefix_trie, repeated_lines

SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture()
def many_ranges(spark):
    """Many small partitions, so that a common line or turn fills several of them."""
    settings = {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def line_key(line):
    return line.strip(SPACES).translate(LOWER)


def documents():
    """Invented texts: a license line in most documents, lines in some, odd rows, and two rows with one id."""
    rng = random.Random(3)
    shared = [f"Line number {k} of a text" for k in range(60)] + ["short line"]
    kinds = [lambda: "A License Line of Many Documents", lambda: rng.choice(shared), lambda: f"\t{rng.choice(shared).upper()} \r",
             lambda: f"a line of its own {rng.random()}", lambda: "É" * 20, lambda: "é" * 20]
    texts = ["\n".join(rng.choice(kinds)() for _ in range(rng.randint(1, 30))) for _ in range(400)]
    rows = [(i, t) for i, t in enumerate(texts)]
    return rows + [(400, ""), (401, None), (402, "\n\n"), (7, texts[9]), rows[3], (None, texts[3]), (-5, texts[4]),
                   (500, "\n".join([texts[0]] * 200))]


def test_common_lines_stay_in_the_last_document_only(spark, many_ranges):
    rows = documents()
    docs = spark.createDataFrame([(*r, "k", "c") for r in rows], "doc_id long, text string, keep string, copy string")
    has = defaultdict(set)
    number = lambda i: -2**63 if i is None else i
    for i, text in rows:
        for line in (text or "").split("\n"):
            has[line_key(line)].add(number(i))
    want = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(line_key(x)) < 20 or len(has[line_key(x)]) < 3 or number(i) == max(has[line_key(x)])]
        want.append((number(i), len(lines) - len(kept), text if text is None else "\n".join(kept), "k", "c"))
    cut = repeated_lines.drop_lines(docs, repeated_lines.keep_maps(docs))
    assert cut.columns == [*docs.columns, "n_dropped"]
    assert sorted(map(str, want)) == sorted(str((number(r.doc_id), r.n_dropped, r.text, r.keep, r.copy)) for r in cut.collect())


def test_no_documents_lose_no_lines(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_lines.drop_lines(docs, repeated_lines.keep_maps(docs)).collect() == []


def hash_up(nodes):
    """Top digest of a list of digests, and the digests beside the path of each."""
    beside, at, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(level) > 1:
        for i, path in enumerate(beside):
            run = at[i] // 8 * 8
            path += level[run:at[i]] + level[at[i] + 1:run + 8]
            at[i] //= 8
        level = [sha("".join(level[k:k + 8])) for k in range(0, len(level), 8)]
    return level[0], beside


def test_manifest_equals_hashing_every_level(spark, many_ranges):
    rng = random.Random(5)
    # 4,000 rows of one language need a second kept level, one row none at all.
    langs = ["en"] * 4000 + ["é"] * 9 + [None] * 65 + ["", "zz"]
    rows = [(i, rng.choice(["a", None]), lang, rng.randint(0, 9), rng.choice(["", None, "Text é", "other"]), "x")
            for i, lang in enumerate(langs)]
    rows += [rows[5], (None, None, "en", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, tree string")
    proved = merkle.proofs(docs, keep=("lang", "tree")).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof")))
    groups = defaultdict(list)
    for row in rows:
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))
        groups[row[2]].append((-1 if row[0] is None else row[0], leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: hash_up([leaf for _, leaf in sorted(groups[g])]) for g in names}
    root, above = hash_up([tops[g][0] for g in names])
    want = [str((i, leaf, tops[g][0], sha("".join(path + above[names.index(g)]))))
            for g in names for (i, leaf), path in zip(sorted(groups[g]), tops[g][1])]
    got = proved.withColumn("all", merkle.proof_digest(F.col("proof"))).collect()
    assert sorted(str((-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.all)) for r in got) == sorted(want)
    assert {r.root for r in got} == {r.folded for r in got} == {root}


def test_empty_dataset_has_no_root(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert merkle.proofs(docs).collect() == []


def trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[k] for k in children[node])
    for node, found in members.items():
        ends = [str(c) for c in sorted(found) if len(conversations[c]) == len(node)]
        yield (min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children[node]),
               leaves[node], saved[node], sha(",".join(ends)))


@pytest.mark.parametrize("shard", [1 << 18, 60])
def test_trie_matches_every_prefix(spark, many_ranges, shard):
    rng = random.Random(8)
    conversations = {}
    for c in range(600):
        kind = rng.random()
        if kind < 0.3:  # many equal conversations
            turns = (("user", "hello"), ("assistant", "é"))
        elif kind < 0.4:
            turns = ()
        elif kind < 0.6 and c:
            turns = conversations[rng.randrange(c)] + (("user", str(rng.randint(0, 4))),)
        else:
            turns = tuple((rng.choice(["user", ""]), rng.choice(["", "a", "éa"])) for _ in range(rng.randint(0, 40)))
        conversations[c] = turns
    rows = [(c, turn if turn else None, role or None, text or None, 1) for c, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", 1)],
                                  "conv_id long, turn long, role string, text string, depth int")
    found = prefix_trie.prefix_trie(turns, spark.range(600).toDF("conv_id"), shard)
    assert sorted(map(str, trie(conversations))) == sorted(str(tuple(r)) for r in found.collect())


def test_trie_of_nothing_and_of_empty_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns).collect() == []
    found = prefix_trie.prefix_trie(turns, spark.range(3).toDF("conv_id")).collect()
    assert [tuple(r) for r in found] == [(0, 0, None, 3, 0, 1, 0, sha("0,1,2"))]
