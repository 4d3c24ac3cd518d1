"""Near-duplicate vectors by product quantisation.

Vectors lie in inverted lists around coarse centres. What remains after taking the
centre off is cut into subspaces and coded by the nearest codeword of each. A vector
asks its own list and every other list whose border is near enough to have a
neighbour behind it. Of two linked vectors in different lists, at least one lies within
half their distance of the border and asks; if the other does not, the link counts for
both. Distances to the coded vectors come from lookup tables; the known
error of each code is allowed for, so coding loses no link. What passes is compared by
exact cosine. Equal vectors are compared as one that counts as many.

Neighbouring lists are packed into blocks, and blocks meet in pairs. So a vector is
stored once, however many lists it asks. A pair of blocks puts out the number of links
of each vector and a spanning forest of the links, not the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.vectors import by_length, k_means, matrix, sample, squares, unit, usable
from keyline.operators.components import component_parents
from keyline.session import checkpoint_dir

COSINE = 0.95
#: Vectors that the centres and codewords are fitted on, vectors per list, most lists, subspaces, codewords of each.
FITTED, PER_LIST, LISTS, SUBSPACES, CODEWORDS = 10_000, 1000, 1024, 8, 256
#: How near to a list's border a vector asks behind it, as a share of the largest distance of linked vectors.
#: From 0.5 on every link is found.
REACH = 0.5
#: Largest size of a block in bytes, blocks of a smaller table if it fills so many lists, and how many questions and
#: vectors are compared at once.
BLOCK_BYTES, BLOCKS, CHUNK = 12_000_000, 16, 2000


def near_duplicate_vectors(table: DataFrame, cosine: float = COSINE, reach: float = REACH) -> DataFrame:
    """``vec_id, n_links, component_id, kept``, one row per ``vec_id`` of ``table``.

    ``n_links`` counts the other vectors with at least this cosine, ``component_id`` is
    the smallest id that links lead to and ``kept`` tells whether it is the vector's own.
    Vectors that are null, zero or hold null or non-finite components link with nothing.
    Of rows with the same id one takes part. Vectors of different lengths do not link.
    """
    checkpoint_dir(table.sparkSession)
    ids = table.select("vec_id").distinct()
    rows = (usable(table).dropDuplicates(["vec_id"])
            .select("vec_id", "vector", F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")).checkpoint())
    unlike = rows.groupBy("a", "b").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"),
                                        F.first("vector").alias("vector")).checkpoint()
    found = [_compare(part, cosine, reach) for part in by_length(unlike)]
    if not found:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    links = reduce(DataFrame.unionByName, found).checkpoint()
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n"))
    parents = component_parents(links.where("other is not null").select(F.col("vec_id").alias("src"), F.col("other").alias("dst")))
    groups = (unlike.select("a", "b", "vec_id", "weight").join(counts, "vec_id", "left")
              .join(parents.withColumnRenamed("src", "vec_id"), "vec_id", "left")
              .select("a", "b", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n"), F.coalesce("dst", "vec_id").alias("low")))
    linked = rows.select("vec_id", "a", "b").join(groups, ["a", "b"]).drop("a", "b")
    return (ids.join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("low", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _compare(rows: DataFrame, cosine: float, reach: float) -> DataFrame:
    """``vec_id, n, other``: links counted, and links that connect all linked vectors, of vectors of one length."""
    fitted, n = sample(rows, FITTED)
    model = fit(unit(fitted), int(np.clip(n // PER_LIST, 1, LISTS)))
    radius = float(np.sqrt(2 - 2 * cosine))
    count = max(-(-n * model.record.itemsize // BLOCK_BYTES), min(BLOCKS, len(model.centers)))
    packs = blocks(rows, model, count, radius * reach).repartition(count).checkpoint()
    return packs.withColumnRenamed("pack", "asks").crossJoin(packs.withColumnRenamed("pack", "homes")).mapInArrow(
        partial(_links, model=model, cosine=cosine, radius=radius), "vec_id long, n long, other long")


def blocks(rows: DataFrame, model: Model, count: int, margin: float) -> DataFrame:
    """``pack``: the vectors of ``rows``, each once, as records of ``model``, neighbouring lists together in ``count`` blocks."""
    placed = rows.select("vec_id", "vector", "weight", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)).alias("at")).mapInArrow(
        partial(_place, model=model, count=count, margin=margin), "block int, record binary")
    return placed.groupBy("block").applyInArrow(
        lambda table: pa.table({"pack": pa.array([b"".join(table["record"].to_pylist())], pa.binary())}), "pack binary")


class Model:
    """Coarse centres, the share of vectors nearest to each, and the codewords of each subspace of the residuals."""

    def __init__(self, centers: np.ndarray, shares: np.ndarray, parts: list[slice], words: list[np.ndarray]):
        self.centers, self.shares, self.parts, self.words = centers, shares, parts, words
        #: A vector with its list, its code, the distance that the code is off, and a bit for each list that it asks.
        self.record = np.dtype([("vec_id", "i8"), ("weight", "i8"), ("cell", "i4"), ("error", "f8"), ("unit", "f8", centers.shape[1:]),
                                ("codes", "u1", (len(parts),)), ("asks", "u1", (-(-len(centers) // 8),))])


def fit(x: np.ndarray, lists: int) -> Model:
    centers = k_means(x, lists)
    home = squares(x, centers).argmin(1)
    rest = x - centers[home]
    edges = np.linspace(0, x.shape[1], min(SUBSPACES, x.shape[1]) + 1).astype(int)
    parts = [slice(a, b) for a, b in zip(edges, edges[1:])]
    return Model(centers, np.bincount(home, minlength=len(centers)) / len(x), parts, [k_means(rest[:, part], CODEWORDS) for part in parts])


def _place(batches: Iterator[pa.RecordBatch], model: Model, count: int, margin: float) -> Iterator[pa.RecordBatch]:
    """The record of each vector and its block, one of ``count``."""
    apart = np.sqrt(squares(model.centers, model.centers))
    before = np.cumsum(model.shares) - model.shares
    for batch in batches:
        if not len(batch):
            continue
        x = unit(matrix(batch["vector"]))
        far = squares(x, model.centers)
        home = far.argmin(1)
        # Distance to the border between the own list and each other one.
        border = (far - far[np.arange(len(x)), home][:, None]) / np.maximum(2 * apart[home], 1e-12)
        rest = x - model.centers[home]
        codes = np.stack([squares(rest[:, part], words).argmin(1) for part, words in zip(model.parts, model.words)], 1)
        coded = np.concatenate([words[codes[:, k]] for k, words in enumerate(model.words)], 1)
        records = np.zeros(len(x), model.record)
        records["vec_id"], records["weight"], records["cell"], records["unit"], records["codes"] = (
            batch["vec_id"], batch["weight"], home, x, codes)
        records["error"] = np.linalg.norm(rest - coded, axis=1)
        records["asks"] = np.packbits(border <= margin * (1 + 1e-5) + 1e-5, axis=1)
        # A large list is dealt over several blocks.
        block = (before[home] + model.shares[home] * np.asarray(batch["at"]) / (1 << 20)) * count
        yield pa.record_batch({"block": np.minimum(block.astype(np.int32), count - 1),
                               "record": pa.array([r.tobytes() for r in records], pa.binary())})


def _links(batches: Iterator[pa.RecordBatch], model: Model, cosine: float, radius: float) -> Iterator[pa.RecordBatch]:
    """Links between the vectors that ask and those of the lists asked, for each pair of blocks."""
    for batch in batches:
        for asks, homes in zip(batch["asks"], batch["homes"]):
            q, h = (np.frombuffer(side.as_buffer(), model.record) for side in (asks, homes))
            asked = np.unpackbits(q["asks"], axis=1, count=len(model.centers)).astype(bool)
            for cell in np.unique(h["cell"]):
                asking, stored = q[asked[:, cell]], h[h["cell"] == cell]
                for i in range(0, len(asking), CHUNK):
                    for j in range(0, len(stored), CHUNK):
                        yield from _compare_chunk(asking[i:i + CHUNK], stored[j:j + CHUNK], model.centers[cell], model, cosine, radius)


def _compare_chunk(q: np.ndarray, h: np.ndarray, center: np.ndarray, model: Model, cosine: float, radius: float) -> Iterator[pa.RecordBatch]:
    rest = q["unit"] - center
    far = np.zeros((len(h), len(q)), np.float32)
    for k, (part, words) in enumerate(zip(model.parts, model.words)):
        far += squares(words, rest[:, part]).astype(np.float32)[h["codes"][:, k]]
    limit = ((radius + h["error"]) * (1 + 1e-5) + 1e-5) ** 2
    b, a = np.nonzero(far <= limit.astype(np.float32)[:, None])
    near = [np.einsum("ij,ij->i", q["unit"][a[k:k + 100_000]], h["unit"][b[k:k + 100_000]]) for k in range(0, len(a), 100_000)]
    linked = (np.concatenate(near or [np.zeros(0)]) >= cosine) & (q["vec_id"][a] != h["vec_id"][b])
    a, b = a[linked], b[linked]
    if not len(a):
        return
    # Spread the smallest row of each group of linked vectors until nothing changes.
    low_q, low_h = np.full(len(q), len(h)), np.arange(len(h))
    while True:
        before = low_h.copy()
        np.minimum.at(low_q, a, low_h[b])
        np.minimum.at(low_h, b, low_q[a])
        if (before == low_h).all():
            break
    # A vector that does not ask the other one's list cannot count the link itself.
    home = q["cell"][a]
    silent = (h["asks"][b, home // 8] >> (7 - home % 8) & 1) == 0
    asked, had = np.unique(a), np.unique(b)
    counted = np.bincount(a, h["weight"][b])[asked], np.bincount(b[silent], q["weight"][a[silent]], len(h))[had]
    yield pa.record_batch({"vec_id": np.r_[q["vec_id"][asked], h["vec_id"][had]], "n": np.concatenate(counted).astype(np.int64),
                           "other": np.r_[h["vec_id"][low_q[asked]], h["vec_id"][low_h[had]]]})
