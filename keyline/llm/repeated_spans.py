"""Remove long word sequences that occur more than once in a collection.

The texts form a De Bruijn graph whose edges are runs of ``window`` words; an
edge that occurs twice marks text to remove. The graph is kept sparse: of all
node-length runs inside an edge only the one with the smallest hash is stored,
about a tenth of all positions, and equal edges always store the same node.

1. Nodes that occur once cannot lie on a repeated edge and are dropped.
2. A repeated node whose neighbourhood, every edge through it, is the same at all
   its occurrences is nonbranching. All edges through it are repeated, so the
   whole path around it is settled by one row.
3. Edges through the remaining, branching nodes are counted one by one.
4. The positions of repeated nodes and edges are joined back to their texts,
   where they merge into spans that are cut out.

Counts are combined before each shuffle, so a passage that a third of all
documents share costs one row per task. Text is shuffled by document only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.words import BASES, Words, mix, runs, slices, span_hashes
from keyline.session import checkpoint_dir

#: Words in a repeated window, and in a graph node.
WINDOW = 35
NODE = 16


def cut_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW, node: int = NODE) -> DataFrame:
    """Cut every word that lies in a run of ``window`` words which also starts elsewhere.

    Returns all rows and columns of ``docs`` with ``text`` cut and the columns
    ``n_words`` (before) and ``n_removed`` added; columns of these names are
    replaced. White space between kept words stays as it was. All occurrences
    go, within one text as well as between texts; repeated rows are occurrences
    of each other. Windows are judged on the input. A null text stays null with
    0 words; texts shorter than a window stay whole.
    """
    if not 0 < node <= window:
        raise ValueError("node must have between 1 and window words")
    checkpoint_dir(docs.sparkSession)
    keyed = docs.select(F.xxhash64(text).alias("_key"), F.length(text).alias("_size"), F.col(text).alias("_text"))
    found = keyed.mapInArrow(partial(_nodes, window=window, node=node),
                             "node long, around long, _key long, _size int, at int")
    # Rows with equal texts are told apart by their number only: all have the same nodes.
    repeated = (found.groupBy("node").agg(F.count("*").alias("n"), F.min("around").alias("low"),
                                          F.max("around").alias("high"))
                .where("n > 1").select("node", (F.col("low") != F.col("high")).alias("branching")))
    marks = (found.select("node", "_key", "_size", "at").join(repeated, "node")
             .groupBy("_key", "_size")
             .agg(F.collect_set(F.when(~F.col("branching"), F.col("at"))).alias("_paths"),
                  F.collect_set(F.when(F.col("branching"), F.col("at"))).alias("_branches"))
             .checkpoint())
    open_marks = marks.where(F.size("_branches") > 0)
    edges = (keyed.join(open_marks, ["_key", "_size"])
             .mapInArrow(partial(_edges, window=window, node=node),
                         "edge long, check long, _key long, _size int, at int"))
    twice = edges.groupBy("edge", "check").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    more = (edges.join(twice, ["edge", "check"]).groupBy("_key", "_size")
            .agg(F.collect_set("at").alias("_edges")))
    spans = marks.select("_key", "_size", "_paths").join(more, ["_key", "_size"], "left")
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    rows = docs.select(F.xxhash64(text).alias("_key"), F.length(text).alias("_size"),
                       F.col(text).alias("_text"), F.struct(*[F.col(c) for c in kept if c != text]).alias("_row")
                       if len(kept) > 1 else F.lit(None).cast("string").alias("_row"))
    cut = (rows.join(spans, ["_key", "_size"], "left")
           .select("_row", "_text", "_paths", "_edges"))
    row_type = cut.schema["_row"].dataType.simpleString()
    done = cut.mapInArrow(partial(_cut, window=window, node=node),
                          f"_row {row_type}, _text string, n_words long, n_removed long")
    return done.select(*[F.col("_text").alias(c) if c == text else F.col("_row")[c].alias(c) for c in kept],
                       "n_words", "n_removed")


def _sparse_nodes(words: Words, hashes: np.ndarray, window: int, node: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all nodes; each whole window's first word and the node that stands for it."""
    nodes = runs(hashes, node)
    n = len(hashes) - window + 1
    if n <= 0:
        return nodes, np.zeros(0, np.int64), np.zeros(0, np.int64)
    width = window - node + 1
    low, at, reach = nodes, np.arange(len(nodes)), 1
    while reach < width:  # smallest hash of 2, 4, 8 ... nodes, leftmost of equal ones
        step = min(reach, width - reach)
        left = low[:-step] <= low[step:]
        low, at = np.where(left, low[:-step], low[step:]), np.where(left, at[:-step], at[step:])
        reach += step
    starts = np.arange(n)
    whole = words.doc[starts] == words.doc[starts + window - 1]
    return nodes, starts[whole], at[:n][whole]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _nodes(batches: Iterator[pa.RecordBatch], window: int, node: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text"):
        words = Words(batch["_text"])
        hashes = words.hashes()
        nodes, _, at = _sparse_nodes(words, hashes, window, node)
        at = np.unique(at)
        doc = words.doc[at]
        low = np.maximum(words.first[doc], at - (window - node))
        high = np.minimum(words.first[doc + 1], at + window)
        around = mix(span_hashes(hashes, low, high, BASES[1]) + (at - low).astype(np.uint64))
        yield pa.record_batch({
            "node": _signed(nodes[at]), "around": _signed(around), "_key": batch["_key"].take(pa.array(doc)),
            "_size": batch["_size"].take(pa.array(doc)), "at": pa.array((at - words.first[doc]).astype(np.int32))})


def _edges(batches: Iterator[pa.RecordBatch], window: int, node: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text"):
        words = Words(batch["_text"])
        hashes = words.hashes()
        _, starts, at = _sparse_nodes(words, hashes, window, node)
        branching = np.zeros(len(hashes) + 1, bool)
        branching[_positions(batch["_branches"], words)] = True
        starts = starts[branching[at]]
        doc = words.doc[starts]
        yield pa.record_batch({
            "edge": _signed(span_hashes(hashes, starts, starts + window, BASES[0])),
            "check": _signed(span_hashes(hashes, starts, starts + window, BASES[1])),
            "_key": batch["_key"].take(pa.array(doc)), "_size": batch["_size"].take(pa.array(doc)),
            "at": pa.array((starts - words.first[doc]).astype(np.int32))})


def _positions(lists: pa.Array, words: Words) -> np.ndarray:
    """Word positions within documents, one list for each, as positions in the batch."""
    return np.asarray(lists.flatten()).astype(np.int64) + words.first[np.asarray(pa.compute.list_parent_indices(lists))]


def _cut(batches: Iterator[pa.RecordBatch], window: int, node: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text"):
        words = Words(batch["_text"])
        change = np.zeros(len(words.starts) + 1, np.int64)
        for name, left, right in (("_paths", window - node, window), ("_edges", 0, window)):
            at = _positions(batch[name], words)
            if len(at):
                doc = words.doc[at]
                np.add.at(change, np.maximum(words.first[doc], at - left), 1)
                np.add.at(change, np.minimum(words.first[doc + 1], at + right), -1)
        gone = np.cumsum(change)[:-1] > 0
        removed = np.bincount(words.doc[gone], minlength=len(batch))
        texts = batch["_text"]
        if removed.any():
            texts = texts.to_pylist()
            for d in np.flatnonzero(removed):
                texts[d] = _without(words, d, gone)
            texts = pa.array(texts, pa.string())
        yield pa.record_batch({"_row": batch["_row"], "_text": texts.cast(pa.string()),
                               "n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(removed)})


def _without(words: Words, doc: int, gone: np.ndarray) -> str:
    """A text without the words that are gone and the white space after each of them."""
    a, b = words.first[doc], words.first[doc + 1]
    edges = np.flatnonzero(np.diff(np.r_[False, gone[a:b], False]))
    parts, at = [], words.bounds[doc]
    for low, high in zip(edges[::2], edges[1::2]):
        parts.append(words.text[at:words.starts[a + low]].tobytes())
        at = words.starts[a + high] if a + high < b else words.bounds[doc + 1]
    parts.append(words.text[at:words.bounds[doc + 1]].tobytes())
    return b"".join(parts).decode("utf-8")
