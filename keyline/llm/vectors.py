"""Shared steps of the vector searches: usable vectors, k-means, and blocks of queries and rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of the vectors that can be compared.

    Left out are null ids and vectors that are null or zero, or hold null or non-finite
    components.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
            .select("vec_id", F.col(vector).cast("array<double>").alias("vector")))


def by_length(rows: DataFrame) -> list[DataFrame]:
    """``rows`` split by the length of their vectors, since only vectors of one length can be compared."""
    lengths = rows.select(F.size("vector").alias("n")).distinct().orderBy("n").collect()
    return [rows.where(F.size("vector") == r.n) for r in lengths]


def sample(rows: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """About ``size`` vectors, chosen by a hash of their id, and the number of all rows."""
    n = rows.count()
    share = F.xxhash64("vec_id", F.lit("sample")) / F.lit(2.0**64) + 0.5
    found = rows.where(share * n < size).orderBy("vec_id").limit(2 * size).select("vector").toArrow()
    return matrix(found["vector"].combine_chunks()), n


def matrix(column: pa.Array) -> np.ndarray:
    flat = np.asarray(column.flatten(), np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def unit(x: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; very large or small ones are scaled in two steps to avoid overflow."""
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def squares(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances between rows of ``x`` and of ``centers``."""
    return np.maximum((x**2).sum(1)[:, None] + (centers**2).sum(1) - 2 * x @ centers.T, 0)


def k_means(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    centers = x[np.random.default_rng(5).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        home = squares(x, centers).argmin(1)
        n = np.bincount(home, minlength=len(centers))
        sums = np.stack([np.bincount(home, column, len(centers)) for column in x.T], 1)
        centers[n > 0] = sums[n > 0] / n[n > 0, None]
    return centers


def search_blocks(queries: DataFrame, rows: DataFrame, size: int,
                  search: Callable[[int, pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Compare the queries of each cell with the rows of the same cell, block by block.

    Both have ``cell, vec_id`` and the same other columns. A cell with more than ``size``
    queries or rows is split into all pairs of parts, so a cell of any size is spread over
    tasks of bounded memory. ``search`` gets the cell, its queries and its rows.
    """
    counts = (queries.groupBy("cell").agg(F.count("*").alias("asks"), F.lit(0).cast("long").alias("has"))
              .unionByName(rows.groupBy("cell").agg(F.lit(0).cast("long").alias("asks"), F.count("*").alias("has")))
              .groupBy("cell").agg(F.ceil(F.sum("asks") / size).alias("i_parts"), F.ceil(F.sum("has") / size).alias("j_parts"))
              .where("i_parts > 0 and j_parts > 0"))

    def dealt(side: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        return (side.join(counts, "cell").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_parts")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)))
                .drop("i_parts", "j_parts").withColumn("query", F.lit(query)))

    both = dealt(queries, "i", "j", True).unionByName(dealt(rows, "j", "i", False))

    def block(table: pa.Table) -> pa.Table:
        query = table["query"]
        return search(table["cell"][0].as_py(), table.filter(query), table.filter(pa.compute.invert(query)))

    return both.groupBy("cell", "i", "j").applyInArrow(lambda table: block(table), schema)
