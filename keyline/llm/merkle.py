"""Merkle manifest of a dataset: one digest that vouches for every row, and short proofs for single rows.

Each row is a leaf. The leaves of a group (a language, say) are put in order, and every
eight neighbours are hashed into a node until one is left. The groups' top nodes are
hashed in the same way into the root of the dataset.

Only every third level is kept, that is one node for 512 of the level below. A proof
needs the nodes beside the path from a leaf to the root: the levels between are computed
again from the kept nodes below them, for one aligned block of 512 at a time, and dropped
with the block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.ranges import lookup, sorted_ranges

#: Nodes hashed into one, and levels from one kept level to the next.
FAN, STEP = 8, 3
BLOCK = FAN**STEP
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*values: Column) -> Column:
    """SHA-256 in hex of the values, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to, given the nodes beside its path."""
    return F.aggregate(proof, leaf, lambda own, beside: F.sha2(F.concat(beside.left, own, beside.right), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 in hex of all digests of a proof in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside.left, beside.right)), ""), 256)


def proofs(docs: DataFrame, fields: tuple[str, ...] = FIELDS, group: str = "lang", order: str = "doc_id",
           keep: tuple[str, ...] = ()) -> DataFrame:
    """``order``, the columns ``keep``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each row of ``docs``.

    ``proof`` lists, from the leaf up, the digests ``left`` and ``right`` of the node in its
    run of eight. Groups follow each other by their bytes, a null group first; within a group
    leaves follow ``order``, nulls first and ties by digest, so repeated rows are leaves of
    their own. An empty table has no rows and no root.
    """
    leaves = docs.select(_key(group).alias("tree"), F.col(order).alias("rank"), digest(*map(F.col, fields)).alias("node"),
                         F.struct(order, *keep).alias("row"))
    levels = _climb(_numbered(leaves))
    trees = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "node", F.struct("tree").alias("row"))
    forest = _climb(_numbered(trees))
    top = forest[-1].select("tree", "at", F.struct(F.col("node").alias("root")).alias("above"),
                            F.array().cast(_PROOF).alias("proof"))
    roots = _descend(forest, top)
    subroots = roots.select(F.col("row.tree").alias("tree"), F.lit(0).cast("long").alias("at"),
                            F.struct(F.col("node").alias("subroot"), "above.root").alias("above"), "proof")
    return _descend(levels, subroots).select("row.*", F.col("node").alias("leaf"), "above.subroot", "above.root", "proof")


_PROOF = "array<struct<left:string,right:string>>"


def _key(group: str) -> Column:
    """Group names as text that is never null and sorts by bytes, the null group first."""
    return F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))


def _numbered(nodes: DataFrame) -> DataFrame:
    """``tree, at, size, node, row``: each node's place in its tree, from 0, and the tree's number of nodes."""
    ranged = sorted_ranges(nodes, "tree", "rank", "node").withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    # A row's number starts anew in each partition; add the rows of the partitions before. One row a partition.
    before = ranged.groupBy("part").agg(F.count("*").alias("rows"))
    before = before.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    placed = (ranged.join(F.broadcast(before), "part")
              .withColumn("place", F.col("before") + F.col("_row").bitwiseAND((1 << 33) - 1)))
    trees = placed.groupBy("tree").agg(F.min("place").alias("start"), F.count("*").alias("size"))
    return (placed.join(lookup(trees), "tree")
            .select("tree", (F.col("place") - F.col("start")).alias("at"), "size", "node", "row"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of nodes with the levels up to the next kept one: ``tree, at, size, steps, members, l0 .. l3``."""
    def hashed(below: str) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FAN).cast("int"))
        return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(below, i * FAN + 1, F.lit(FAN)), ""), 256))

    blocks = (nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"), "size")
              .agg(F.sort_array(F.collect_list(F.struct("at", "node", "row"))).alias("members"))
              # Levels end where one node of the tree is left.
              .withColumn("steps", sum((F.col("size") > FAN**k).cast("int") for k in range(STEP)))
              .withColumn("l0", F.col("members.node")))
    for k in range(STEP):
        blocks = blocks.withColumn(f"l{k + 1}", hashed(f"l{k}"))
    return blocks.withColumnRenamed("block", "at")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The kept levels, from ``nodes`` to the one where each tree has one node."""
    levels = [nodes.checkpoint()]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    while largest > 1:
        top = F.element_at(F.array(*[F.col(f"l{k}")[0] for k in range(STEP + 1)]), F.col("steps") + 1)
        level = _blocks(levels[-1]).select("tree", "at", F.ceil(F.col("size") / BLOCK).alias("size"), top.alias("node"),
                                           F.lit(None).cast(levels[0].schema["row"].dataType).alias("row"))
        levels.append(level.checkpoint())
        largest = -(-largest // BLOCK)
    return levels


def _descend(levels: list[DataFrame], known: DataFrame) -> DataFrame:
    """``node, row, above, proof`` for the lowest level, from ``tree, at, above, proof`` of the highest."""
    for level in reversed(levels[:-1]):
        blocks = _blocks(level).join(known, ["tree", "at"])
        member = blocks.select("tree", F.posexplode("members").alias("i", "member"), "steps", "above", "proof",
                               *[f"l{k}" for k in range(STEP)])
        beside = []
        for k in range(STEP):
            at = F.floor(F.col("i") / FAN**k).cast("int")
            place = at % FAN
            beside.append(F.struct(F.array_join(F.slice(f"l{k}", at - place + 1, place), "").alias("left"),
                                   F.array_join(F.slice(f"l{k}", at + 2, FAN - 1 - place), "").alias("right")))
        path = F.concat(F.slice(F.array(*beside), F.lit(1), F.col("steps")), "proof")
        known = member.select("tree", "member.at", "member.node", "member.row", "above", path.alias("proof"))
    if len(levels) == 1:
        known = levels[0].join(known, ["tree", "at"])
    return known
