"""Lines that many documents share, dropped from all but the last document that has them.

Only hashes of lines are shuffled, not text. They are dealt to tasks by ranges of (hash,
document), sorted with the last document first. A task reads its range once: the first
document of a line keeps it, the others lose it. A line so common that its documents fill
several ranges is settled by adding up one row for each end of a range. What comes out is
a compressed bitmap of the lines to keep for each document that loses any.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.ranges import sorted_ranges
from keyline.llm.words import SPACES, slices

#: Fewest characters of a line that can be dropped, and fewest documents that share it.
LENGTH, DOCUMENTS = 20, 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_DROPPED, _OPEN, _END = 0, 1, 2


def _document() -> Column:
    """Documents as numbers that sort the last one first; a null id comes before all others."""
    return F.coalesce(F.bitwise_not("doc_id"), F.lit(2**63 - 1))


def keep_maps(docs: DataFrame, length: int = LENGTH, documents: int = DOCUMENTS) -> DataFrame:
    """``doc_id, copy, n_dropped, keep``: the lines that stay in each document that loses some.

    Lines are compared without white space at their ends and with A-Z as a-z. Those of
    ``length`` characters and more that ``documents`` documents have stay only in the one with
    the largest ``doc_id``, there as often as they occur. ``keep`` is a bitmap packed by zlib,
    first line first; lines after its end stay. Rows with the same ``doc_id`` count as one
    document and are told apart by ``copy``, a hash of their text.
    """
    lines = docs.select("doc_id", F.hash("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("line", "value"))
    line = F.btrim("value", F.lit(SPACES))
    known = F.translate(line, _UPPER, _LOWER)
    hashed = lines.where(F.length(line) >= length).select(
        F.xxhash64(known).alias("a"), F.xxhash64(F.lit(documents), known).alias("b"), _document().alias("doc"), "copy", "line")
    found = (sorted_ranges(hashed, "a", "b", "doc").drop("part")
             .mapInArrow(partial(_first_stays, documents=documents), "a long, b long, doc long, copy int, line int, state int")
             .checkpoint())
    # At most two rows for each range.
    ends = (found.where(F.col("state") == _END).groupBy("a", "b").agg(F.sum("line").alias("n"), F.min("doc").alias("first"))
            .where(F.col("n") >= documents).select("a", "b", "first"))
    late = found.where(F.col("state") == _OPEN).join(F.broadcast(ends), ["a", "b"]).where("doc != first").drop("first")
    gone = found.where(F.col("state") == _DROPPED).unionByName(late).groupBy("doc", "copy").agg(F.collect_set("line").alias("lines"))
    doc_id = F.when(F.col("doc") != 2**63 - 1, F.bitwise_not("doc"))
    return gone.select(doc_id.alias("doc_id"), "copy", F.size("lines").cast("long").alias("n_dropped"), "lines").mapInArrow(
        _packed, "doc_id long, copy int, n_dropped long, keep binary")


def drop_lines(docs: DataFrame, maps: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with ``text`` cut to the lines that stay, and ``n_dropped`` added."""
    columns = [c for c in docs.columns if c != "n_dropped"]
    row = docs.select(F.struct(*[c for c in columns if c != "text"]).alias("row"), F.col("text").alias("kept"))
    joined = row.join(maps, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.hash("kept") == F.col("copy")), "left")
    kind = row.schema["row"].dataType.simpleString()
    cut = joined.select("row", "kept", F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), "keep").mapInArrow(
        _cut, f"row {kind}, kept string, n_dropped long")
    return cut.select(*[(F.col("kept") if c == "text" else F.col("row")[c]).alias(c) for c in columns], "n_dropped")


def _first_stays(batches: Iterator[pa.RecordBatch], documents: int) -> Iterator[pa.RecordBatch]:
    """Which lines of a sorted range are dropped, and which depend on the ranges beside it.

    Between batches only the undecided rows of the last line are held, and one row for
    each of its first documents. The line at the start of the range may have begun in an
    earlier one, and the line at its end may go on: their undecided rows are put out as
    open, together with an end row that has their first document and number of documents.
    """
    names = ("a", "b", "doc", "copy", "line")

    def put(rows: np.ndarray, state: int) -> pa.RecordBatch:
        return pa.record_batch([*(pa.array(rows[:, k], t) for k, t in enumerate([pa.int64()] * 3 + [pa.int32()] * 2)),
                                pa.array(np.full(len(rows), state, np.int32))], [*names, "state"])

    def end(rows: np.ndarray, count: int) -> pa.RecordBatch:
        return put(np.c_[rows[:1, :3], [[0, count]]], _END)

    held, settled, begins = np.zeros((0, 5), np.int64), np.zeros(0, bool), True
    for batch in batches:
        if not len(batch):
            continue
        rows = np.r_[held, np.stack([np.asarray(batch[name], np.int64) for name in names], 1)]
        settled = np.r_[settled, np.zeros(len(batch), bool)]
        new_line = np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(1)]
        new_doc = new_line | np.r_[True, rows[1:, 2] != rows[:-1, 2]]
        line, nth = np.cumsum(new_line) - 1, np.cumsum(new_doc)
        nth = nth - nth[new_line][line]
        count = np.bincount(line, new_doc).astype(int)
        common = count[line] >= documents
        dropped = common & (nth > 0) & ~settled
        yield put(rows[dropped], _DROPPED)
        settled |= dropped
        last = line == line[-1]
        if begins:
            first = line == 0
            waits = first & ~settled & (common | ~last)
            yield put(rows[waits], _OPEN)
            settled |= waits
            if not last[0]:
                yield end(rows[first], count[0])
                begins = False
        elif common[-1]:
            settled |= last
        # Rows that are settled are held only as far as they tell the number of documents.
        keep = last & (~settled | (new_doc & (nth < documents)))
        keep[-1] = True
        held, settled = rows[keep], settled[keep]
    if len(held):
        yield put(held[~settled], _OPEN)
        yield end(held, len(np.unique(held[:, 2])))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for lines in batch["lines"]:
            gone = lines.values.to_numpy()
            keep = np.ones(gone.max() // 8 * 8 + 8, bool)
            keep[gone] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.record_batch([batch["doc_id"], batch["copy"], batch["n_dropped"], pa.array(maps, pa.binary())],
                              ["doc_id", "copy", "n_dropped", "keep"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "kept"):
        texts = batch["kept"]
        changed = np.flatnonzero(np.asarray(batch["n_dropped"]))
        if len(changed):
            texts = texts.to_pylist()
            for i in changed:
                lines = texts[i].split("\n")
                keep = np.unpackbits(np.frombuffer(zlib.decompress(batch["keep"][i].as_py()), np.uint8)).tolist()
                texts[i] = "\n".join(chain(compress(lines, keep), lines[len(keep):]))
            texts = pa.array(texts, pa.string())
        yield pa.record_batch([batch["row"], texts, batch["n_dropped"]], ["row", "kept", "n_dropped"])
