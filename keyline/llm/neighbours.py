"""Approximate nearest neighbours with learned partitions.

The neighbour graph of a sample is cut into parts of equal size that separate few
neighbours. A small neural network learns in which parts the neighbours of a vector
lie. Every row is stored in its most probable part, and a query asks as many of its
most probable parts as it took on the sample to reach the wanted recall. What is found
there is ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.vectors import by_length, matrix, sample, search_blocks, squares, usable
from keyline.session import checkpoint_dir

NEAREST = 10
#: Vectors that the partition is learned from, number of parts (a power of 2), hidden units, wanted recall.
FITTED, PARTS, HIDDEN, RECALL = 6000, 16, 128, 0.98
BLOCK = 5000


def nearest_vectors(table: DataFrame, queries: Column, nearest: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest other rows of each row that meets ``queries``.

    ``score`` is the Euclidean distance; ties go to the smaller id. Vectors that are null,
    zero or hold null or non-finite components are neither queries nor found. Of rows with
    the same id one takes part. Vectors are searched among those of their own length.
    """
    checkpoint_dir(table.sparkSession)
    rows = usable(table).dropDuplicates(["vec_id"]).withColumn("asks", queries).checkpoint()
    found = [_search(part, nearest, recall) for part in by_length(rows)]
    if not found:
        return rows.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0D as score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= nearest)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def _search(rows: DataFrame, nearest: int, recall: float) -> DataFrame:
    """What the queries among vectors of one length find in the parts that they ask."""
    fitted, _ = sample(rows, FITTED)
    router = Router(fitted, nearest)
    asked = router.parts_for(recall)
    placed = rows.mapInArrow(
        partial(_route, router=router, asked=asked), "vec_id long, vector array<double>, cells array<int>, asks boolean")
    stored = placed.select(F.col("cells")[0].alias("cell"), "vec_id", "vector")
    asking = placed.where("asks").select(F.explode("cells").alias("cell"), "vec_id", "vector")
    return search_blocks(asking, stored, BLOCK, partial(_nearest, nearest=nearest), "query_id long, vec_id long, score double")


def halve(graph: np.ndarray, rows: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Split ``rows`` in two equal halves along the slowest-mixing direction of their neighbour graph."""
    place = np.full(len(graph), -1)
    place[rows] = np.arange(len(rows))
    near = place[graph[rows]]
    own, other = np.nonzero(near >= 0)[0], near[near >= 0]
    degree = np.bincount(own, minlength=len(rows)) + np.bincount(other, minlength=len(rows)) + 1.0
    x = np.random.default_rng(3).normal(size=len(rows))
    for _ in range(rounds):
        x = x - (x * degree).sum() / degree.sum()
        x = (x + np.bincount(own, x[other], len(rows)) + np.bincount(other, x[own], len(rows))) / degree
        x /= np.abs(x).max() or 1.0
    half = np.zeros(len(rows), bool)
    half[np.argsort(x, kind="stable")[len(rows) // 2:]] = True
    return half


class Router:
    """Probability that the neighbours of a vector lie in each part."""

    def __init__(self, x: np.ndarray, nearest: int):
        self.center, self.scale = x.mean(0), x.std() or 1.0
        self.x, far = x, squares(x, x).astype(np.float32)
        np.fill_diagonal(far, np.inf)
        k = min(nearest, len(x) - 1)
        self.graph = np.argpartition(far, k - 1, 1)[:, :k] if k > 0 else np.zeros((len(x), 0), int)
        part = np.zeros(len(x), np.int64)
        parts = PARTS if len(x) >= 20 * PARTS else 1
        count = 1
        while count < parts:
            for p in range(count):
                rows = np.flatnonzero(part == p)
                part[rows[halve(self.graph, rows)]] += count
            count *= 2
        near = part[np.c_[np.arange(len(x)), self.graph]]
        target = np.stack([(near == p).mean(1) for p in range(parts)], 1)
        self.learn(self.scaled(x), target)

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return (x - self.center) / self.scale

    def learn(self, x: np.ndarray, target: np.ndarray, rounds: int = 30, size: int = 256) -> None:
        rng = np.random.default_rng(11)
        self.layers = [rng.normal(size=(x.shape[1], HIDDEN)) / np.sqrt(x.shape[1]), np.zeros(HIDDEN),
                       rng.normal(size=(HIDDEN, target.shape[1])) / np.sqrt(HIDDEN), np.zeros(target.shape[1])]
        speed = [np.full_like(w, 1e-8) for w in self.layers]
        for _ in range(rounds):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // size)):
                hidden = np.maximum(x[rows] @ self.layers[0] + self.layers[1], 0)
                error = (self._shares(hidden) - target[rows]) / len(rows)
                back = (error @ self.layers[2].T) * (hidden > 0)
                slopes = [x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(0)]
                for w, v, slope in zip(self.layers, speed, slopes):
                    v *= 0.95
                    v += 0.05 * slope**2
                    w -= 0.003 * slope / np.sqrt(v + 1e-12)

    def _shares(self, hidden: np.ndarray) -> np.ndarray:
        out = hidden @ self.layers[2] + self.layers[3]
        out = np.exp(out - out.max(1, keepdims=True))
        return out / out.sum(1, keepdims=True)

    def order(self, x: np.ndarray) -> np.ndarray:
        """The parts of each vector, the most probable first."""
        shares = self._shares(np.maximum(self.scaled(x) @ self.layers[0] + self.layers[1], 0))
        return np.argsort(-shares, 1, kind="stable").astype(np.int32)

    def parts_for(self, recall: float) -> int:
        """How many parts a query has to ask to find this share of the sample's neighbours."""
        order = self.order(self.x)
        place = np.argsort(order, 1)
        if not self.graph.size:
            return order.shape[1]
        needed = np.take_along_axis(place, order[self.graph, 0], 1)
        found = np.cumsum(np.bincount(needed.ravel(), minlength=order.shape[1])) / needed.size
        return int(np.searchsorted(found, recall)) + 1

    def __getstate__(self) -> dict:
        """Tasks only need the network, not the sample."""
        return {k: v for k, v in self.__dict__.items() if k not in ("x", "graph")}


def _route(batches: Iterator[pa.RecordBatch], router: Router, asked: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            cells = router.order(matrix(batch["vector"]))[:, :asked]
            yield pa.record_batch({"vec_id": batch["vec_id"], "vector": batch["vector"],
                                   "cells": pa.array(list(cells), pa.list_(pa.int32())), "asks": batch["asks"]})


def _nearest(cell: int, asks: pa.Table, stored: pa.Table, nearest: int) -> pa.Table:
    out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
    ids = stored["vec_id"].to_numpy()
    if len(asks) and len(ids):
        x = matrix(stored["vector"].combine_chunks())
        for query, vector in zip(asks["vec_id"].to_numpy(), matrix(asks["vector"].combine_chunks())):
            far = np.sqrt(((x - vector) ** 2).sum(1))
            rows = np.flatnonzero(ids != query)
            if len(rows) > nearest:
                rows = rows[far[rows] <= np.partition(far[rows], nearest - 1)[nearest - 1]]
            rows = rows[np.lexsort((ids[rows], far[rows]))][:nearest]
            for column, values in zip(out, (np.full(len(rows), query), ids[rows], far[rows])):
                column.append(values)
    return pa.table({name: np.concatenate(column) for name, column in zip(("query_id", "vec_id", "score"), out)})
