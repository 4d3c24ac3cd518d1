"""Trie of the prefixes that conversations share, with what storing each prefix once would save.

Conversations are sorted by their turns and dealt to tasks by ranges. A task writes the
trie of its conversations as balanced parentheses, an opening one where a node begins and
a closing one where its subtree ends. The excess of opening over closing ones, with minima
over blocks, finds the end of every subtree; the numbers of leaves, conversations and
bytes below a node are then differences of running sums.

Neighbouring ranges share the path on which they meet. These nodes have a part of their
sums in each range, and the parts are added up at the end. A conversation's turns are
handled as one row of hashes, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.ranges import lookup, sorted_ranges
from keyline.llm.words import BASES, mix

#: Turns from which on a range is cut into several tries, and parentheses in a block.
SHARD, BLOCK = 1 << 18, 64


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``conv_id``: the smallest conversation that begins with it; ``depth``: its turns;
    ``parent_conv_id``: the same of the sequence without the last turn; ``n_convs``:
    conversations that begin with it; ``n_children``, ``n_leaves``: sequences that are one
    turn longer, and sequences from here on that none continues; ``saved_bytes``: bytes of
    text saved by storing each turn from here on once; ``ends_sha256``: digest of the ids,
    joined by commas, of the conversations that are exactly this sequence.

    ``turns`` has ``conv_id, turn, role, text``. Turns follow their number, a null one first
    and equal ones by hash. A null role or text is an empty one, rows without ``conv_id`` are
    left out and repeated rows are repeated turns. ``conversations`` lists further ``conv_id``
    that may have no turn. Without conversations there are no rows. A task builds the trie of
    about ``shard`` turns at a time.
    """
    text = F.coalesce("text", F.lit(""))
    step = F.struct("turn", F.xxhash64(F.coalesce("role", F.lit("")), text).alias("said"), F.octet_length(text).alias("bytes"))
    paths = (turns.where("conv_id is not null").select("conv_id", step.alias("step"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps")))
    if conversations is not None:
        paths = conversations.where("conv_id is not null").select("conv_id").distinct().join(paths, "conv_id", "full_outer")
    steps = F.coalesce("steps", F.array().cast(paths.schema["steps"].dataType))
    paths = sorted_ranges(paths.select("conv_id", steps["said"].alias("path"), steps["bytes"].alias("sizes")), "path", "conv_id")
    paths = paths.checkpoint()
    found = paths.mapInArrow(partial(_subtrees, borders=_borders(paths), shard=shard), _NODES).checkpoint()
    return _merged(found)


_SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_NODES = ("a long, b long, up_a long, up_b long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_bytes long, ends string, ends_from long, border boolean, border_above boolean")


def _borders(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """How many turns each range shares with the range before and after it; -1 if there is none. One row a range."""
    def shared(one: Column, other: Column) -> Column:
        differs = F.array_position(F.zip_with(one, other, lambda x, y: x.eqNullSafe(y)), False)
        return F.when(differs == 0, F.size(one)).otherwise(differs - 1)

    ends = paths.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    met = ends.select("part", shared("first", F.lag("last").over(Window.orderBy("part"))).alias("shared")).orderBy("part").collect()
    counts = [-1 if r.shared is None else r.shared for r in met] + [-1]
    return {r.part: (counts[k], counts[k + 1]) for k, r in enumerate(met)}


def _merged(found: DataFrame) -> DataFrame:
    """Add up the parts of nodes that several ranges share, and look up the parents among them."""
    spine = found.where("border")
    sums = spine.groupBy("a", "b").agg(F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b"), F.first("depth").alias("depth"),
                                       F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _SUMS]).checkpoint()
    # The ids that end at one node may fill many ranges: their pieces are hashed as they stream by.
    digests = (spine.where("ends is not null").select("a", "b", "ends_from", "ends").repartition("a", "b")
               .sortWithinPartitions("a", "b", "ends_from").mapInArrow(_digests, "a long, b long, ends_sha256 string"))
    nothing = F.sha2(F.lit(""), 256)
    shared = sums.join(digests, ["a", "b"], "left").withColumns({
        "ends_sha256": F.coalesce("ends_sha256", nothing), "border_above": F.lit(True), "parent_conv_id": F.lit(None).cast("long")})
    inner = found.where("not border").withColumn("ends_sha256", F.coalesce(F.sha2("ends", 256), nothing))
    columns = ["depth", "conv_id", "parent_conv_id", *_SUMS, "ends_sha256", "up_a", "up_b", "border_above"]
    nodes = inner.select(*columns).unionByName(shared.select(*columns))
    above = sums.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.lit(True).alias("border_above"),
                        F.col("conv_id").alias("above"))
    parent = F.when(F.col("depth") > 0, F.coalesce("above", "parent_conv_id"))
    return nodes.join(lookup(above), ["up_a", "up_b", "border_above"], "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), *_SUMS, "ends_sha256")


class Parentheses:
    """Balanced parentheses, given as steps of 1 and -1, with minima of their excess over blocks and pairs of blocks."""

    def __init__(self, steps: np.ndarray):
        self.excess = np.cumsum(steps)
        padded = np.r_[self.excess, np.full(-len(steps) % BLOCK, len(steps))]
        self.blocks = padded.reshape(-1, BLOCK)
        self.minima = [self.blocks.min(1)]
        while len(self.minima[-1]) > 1:
            low = self.minima[-1]
            self.minima.append(np.r_[low, np.full(len(low) % 2, len(steps))].reshape(-1, 2).min(1))

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one: the next place where the excess is lower."""
        return np.concatenate([self._find(part) for part in np.array_split(opens, len(opens) // 32_768 + 1)])

    def _find(self, opens: np.ndarray) -> np.ndarray:
        goal, block = self.excess[opens] - 1, opens // BLOCK
        after = (self.blocks[block] <= goal[:, None]) & (np.arange(BLOCK) > (opens % BLOCK)[:, None])
        level = np.where(after.any(1), 0, -1)
        far, node = level < 0, block.copy()
        for k, low in enumerate(self.minima):  # up, until the node to the right goes low enough
            right = np.minimum(node + 1, len(low) - 1)
            stop = (level < 0) & (node % 2 == 0) & (right > node) & (low[right] <= goal)
            node, level = np.where(stop, right, np.where(level < 0, node // 2, node)), np.where(stop, k, level)
        for k in range(len(self.minima) - 1, 0, -1):  # down again, to the first block that does
            down = far & (level == k)
            left = node[down] * 2
            node[down] = left + (self.minima[k - 1][left] > goal[down])
            level[down] = k - 1
        after[far] = self.blocks[node[far]] <= goal[far, None]
        return np.where(far, node, block) * BLOCK + after.argmax(1)


def _common(one: np.ndarray, other: np.ndarray) -> int:
    n = min(len(one), len(other))
    differs = np.flatnonzero(one[:n] != other[:n])
    return int(differs[0]) if len(differs) else n


def _shards(batches: Iterator[pa.RecordBatch], borders: dict[int, tuple[int, int]],
            shard: int) -> Iterator[tuple[pa.Table, int, int]]:
    """A sorted range in pieces, with the turns shared with the conversation before and after each."""
    held, size, part, before = [], 0, None, -1
    for batch in batches:
        if not len(batch):
            continue
        if part is None:
            part = batch["part"][0].as_py()
            before = borders[part][0]
        if size >= shard:
            after = _common(held[-1]["path"][-1].values.to_numpy(), batch["path"][0].values.to_numpy())
            yield pa.Table.from_batches(held), before, after
            held, size, before = [], 0, after
        held.append(batch)
        size += len(batch) + len(batch["path"].flatten())
    if held:
        yield pa.Table.from_batches(held), before, borders[part][1]


def _subtrees(batches: Iterator[pa.RecordBatch], borders: dict[int, tuple[int, int]], shard: int) -> Iterator[pa.RecordBatch]:
    for table, before, after in _shards(batches, borders, shard):
        yield from _nodes(table, before, after).to_batches(max_chunksize=20_000)


def _nodes(table: pa.Table, before: int, after: int) -> pa.Table:
    """The nodes of the trie of sorted conversations, in the order of their opening parentheses."""
    ids, path = table["conv_id"].to_numpy(), table["path"].combine_chunks()
    said, sizes = path.flatten().to_numpy().view(np.uint64), table["sizes"].combine_chunks().flatten().to_numpy()
    n, length = len(ids), path.value_lengths().to_numpy().astype(np.int64)
    start = np.cumsum(length) - length

    # Turns shared with the conversation before; -1 at both ends, where the root opens and closes.
    shared, same, depth = np.r_[-1, np.zeros(n - 1, np.int64), -1], np.arange(1, n), 0
    while len(same):
        same = same[np.minimum(length[same], length[same - 1]) > depth]
        same = same[said[start[same] + depth] == said[start[same - 1] + depth]]
        depth += 1
        shared[same] = depth
    opened, closed = length - shared[:-1], length - shared[1:]
    steps = np.repeat(np.tile([1, -1], n), np.stack([opened, closed], 1).ravel())
    tree = Parentheses(steps)
    opens = np.flatnonzero(steps > 0)
    closes = tree.find_close(opens)
    depth, first = tree.excess[opens] - 1, np.repeat(np.arange(n), opened)
    place = np.arange(len(opens))
    end = place + (closes - opens + 1) // 2

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(values)]
        return sums[end] - sums[place]

    last = np.cumsum(opened) - 1  # the node at which each conversation ends
    convs = below(np.bincount(last, minlength=len(opens)))
    leaf = steps[opens + 1] < 0
    leaf[-1] &= after < length[-1]  # else the next range goes on from there
    new = (first > 0) | (depth > before)  # nodes on the path before belong to an earlier range
    size = np.where(depth > 0, np.r_[sizes, 0][start[first] + np.maximum(depth, 1) - 1], 0).astype(np.int64)
    # A node's parent is the last one before it that is one level higher.
    order = np.lexsort((place, depth))
    ranks = (depth * len(place) + place)[order]
    parent = np.where(depth > 0, order[np.searchsorted(ranks, (depth - 1) * len(place) + place) - 1], 0)
    spans = np.stack([first, first + convs], 1).ravel()
    smallest = np.minimum.reduceat(np.r_[ids, np.iinfo(np.int64).max], spans)[::2]
    border = ((first == 0) & (depth <= before)) | ((first + convs == n) & (depth <= after))

    keys = []
    for base in BASES:
        powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(length.max(), base, np.uint64)])
        sums = np.r_[np.uint64(0), np.cumsum(said * powers[np.arange(len(said)) - np.repeat(start, length)], dtype=np.uint64)]
        keys.append(mix(sums[start[first] + depth] - sums[start[first]] + depth.astype(np.uint64) * np.uint64(base)).view(np.int64))
    ends, ends_from = np.full(len(place), None, object), np.zeros(len(place), np.int64)
    cuts = np.flatnonzero(np.r_[True, last[1:] != last[:-1]])
    for a, b in zip(cuts, np.r_[cuts[1:], n]):
        ends[last[a]], ends_from[last[a]] = ",".join(map(str, ids[a:b].tolist())), ids[a]
    return pa.table({
        "a": keys[0], "b": keys[1], "up_a": keys[0][parent], "up_b": keys[1][parent], "depth": depth, "conv_id": smallest,
        "parent_conv_id": smallest[parent], "n_convs": convs, "n_children": np.bincount(parent[new & (depth > 0)], minlength=len(place)),
        "n_leaves": below(leaf), "saved_bytes": below(convs * size) - below(np.where(new, size, 0)),
        "ends": pa.array(ends, pa.string()), "ends_from": ends_from, "border": border, "border_above": border[parent]})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with equal ``a`` and ``b``, over their pieces joined by commas."""
    key, running = None, None
    for batch in batches:
        done: list[tuple[int, int, str]] = []
        for a, b, piece in zip(*(batch[c].to_pylist() for c in ("a", "b", "ends"))):
            if key == (a, b):
                running.update(b"," + piece.encode())
                continue
            if key:
                done.append((*key, running.hexdigest()))
            key, running = (a, b), hashlib.sha256(piece.encode())
        yield _digest_rows(done)
    if key:
        yield _digest_rows([(*key, running.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), row)) for row in rows],
                                      pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))
