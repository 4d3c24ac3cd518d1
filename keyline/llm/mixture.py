"""Mix sources of documents to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end on a line of words, which
is cut into blocks of equal length. A training stream is a sequence of slots of
one block each. Slot k belongs to the source in whose share the k-th golden-ratio
point falls, so every stretch of the stream has close to the target proportions.
The r-th slot of a source takes block r of its line, starting over when the line
ends; the last slot takes the words that are still missing to the target.

Positions on the lines and ranks of slots are running sums. They are computed
within buckets of bounded size plus one offset per bucket, so that a source with
a third of all documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.words import WORD_PATTERN
from keyline.session import checkpoint_dir

#: Relative weights of sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A source gives at most this many times its own words.
REPEATS = 3
BLOCK_WORDS = 4096
#: Rows whose running sums are computed in one group.
BUCKET_ROWS = 50_000
GOLDEN = 0.6180339887498949


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """One row per source with the number of words that the mix takes from it.

    ``sized`` has ``source`` and ``size``. All sizes together are shared by weight.
    A share stops at ``repeats`` times the source's size and what is over goes to
    the others by weight, until no source is above: ``target`` is the smaller of
    that limit and the weight times a common level. Sources count in code-point
    order, a null source last.
    """
    found = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    numbered = found.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    limited = numbered.withColumn("weight", weight).withColumn("limit", F.col("source_size") * repeats)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The level if exactly the sources before this one stop at their limit.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (limited.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")))
            .select("source", "number", "source_size", "rows", "target"))


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the stream: ``position, number, rank, block`` and the words taken from the block.

    ``sources`` is the result of :func:`source_targets`. ``start`` is where the
    block begins on its source's line and ``stop`` where the slot stops taking.
    """
    take = F.round("target").cast("long")
    size, blocks = F.col("source_size"), F.col("blocks")
    planned = (sources.where("source_size > 0").withColumn("take", take).where("take > 0")
               .withColumn("blocks", F.ceil(size / block_words))
               # Whole lines, then blocks of the last pass up to the one in which the target is reached.
               .withColumn("slots", F.floor(F.col("take") / size) * blocks
                           + F.ceil((F.col("take") % size) * blocks / size))
               .withColumn("until", F.sum("slots").over(Window.orderBy("number")))
               .select("number", "source_size", "take", "blocks", "slots", "until").checkpoint())
    total = planned.agg(F.max("until")).first()[0] or 0
    spark = planned.sparkSession
    bins = max(1, planned.count() * 4)
    point = F.col("id") * F.lit(GOLDEN)
    points = (spark.range(total).withColumn("at", (point - F.floor(point)) * F.lit(total))
              .withColumn("bin", F.floor(F.col("at") * bins / F.lit(max(total, 1)))))
    shares = planned.withColumn("bin", F.explode(F.sequence(
        F.floor((F.col("until") - F.col("slots")) * bins / F.lit(max(total, 1))),
        F.floor(F.col("until") * bins / F.lit(max(total, 1))))))
    drawn = (points.join(shares, "bin").where("at >= until - slots and at < until")
             .select("id", "number", F.floor(F.col("id") / BUCKET_ROWS).alias("bucket")))
    offsets = _offsets(drawn.groupBy("number", "bucket").agg(F.count("*").alias("n")), "n")
    in_bucket = Window.partitionBy("number", "bucket").orderBy("id")
    ranked = (drawn.withColumn("rank", F.row_number().over(in_bucket) - 1)
              .join(offsets, ["number", "bucket"]).withColumn("rank", F.col("rank") + F.col("offset")))
    # The points miss a source's number of slots by a few: surplus slots fall away, missing ones follow at the end.
    drawn_slots = ranked.join(planned, "number").where("rank < slots").select(
        F.col("id").alias("position"), "number", "rank", "source_size", "take", "blocks")
    counts = offsets.groupBy("number").agg(F.max(F.col("offset") + F.col("n")).alias("drawn"))
    missing = (planned.join(counts, "number", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0)))
               .where("drawn < slots")
               .select((F.lit(total) + F.col("number")).alias("position"), "number",
                       F.explode(F.sequence("drawn", F.col("slots") - 1)).alias("rank"), "source_size", "take", "blocks"))
    block, size = F.col("rank") % F.col("blocks"), F.col("source_size")
    start, end = F.floor(block * size / F.col("blocks")), F.floor((block + 1) * size / F.col("blocks"))
    passed = F.floor(F.col("rank") / F.col("blocks")) * size
    return drawn_slots.unionByName(missing).select(
        "position", "number", "rank", block.alias("block"), start.alias("start"),
        F.least(end, F.col("take") - passed).alias("stop"))


def takes(docs: DataFrame, text: str = "text", weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS,
          block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` has ``doc_id``, ``source`` and the text column; any of them may be
    null. Returns a row per row of ``docs``: ``doc_id, key`` (hash of id and text),
    ``size`` in words, its source's ``source_size`` and ``target``, ``taken`` words
    with repeats counted, ``position``, the first slot of the stream that takes from
    it, and ``copies``, the first slot and the words of each time it is taken. No document gives more than ``repeats`` times its size, and a source's
    taken words add up to its rounded target. Reruns give the same mix.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", F.xxhash64("doc_id", text).alias("key"),
                        word_count(text).alias("size")).checkpoint()
    sources = source_targets(sized, weights, repeats).checkpoint()
    # The hash order is the shuffle; buckets are ranges of it.
    share = F.xxhash64("key", F.lit("mixture")) / F.lit(2.0**64) + 0.5
    rows = (sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("share", share)
            .withColumn("bucket", F.floor(F.col("share") * F.ceil(F.col("rows") / BUCKET_ROWS))))
    offsets = _offsets(rows.groupBy("number", "bucket").agg(F.sum("size").alias("n")), "n")
    running = Window.partitionBy("number", "bucket").orderBy("share", "key").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.withColumn("end", F.sum("size").over(running)).join(offsets, ["number", "bucket"])
              .withColumn("end", F.col("end") + F.col("offset")).withColumn("begin", F.col("end") - F.col("size"))
              .select("doc_id", "key", "number", "size", "source_size", "target", "begin", "end"))
    blocks = F.ceil(F.col("source_size") / block_words)
    # A block holds the words from floor(block * size / blocks) on: the first and last block of a document may be one off.
    low = F.greatest(F.floor(F.col("begin") * blocks / F.col("source_size")) - 1, F.lit(0))
    high = F.least(F.floor(F.col("end") * blocks / F.col("source_size")) + 1, blocks - 1)
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(low, high)))
    slots = schedule(sources, block_words).select("number", "block", "rank", "position", "start", "stop")
    overlap = F.least("end", "stop") - F.greatest("begin", "start")
    copies = (pieces.join(slots, ["number", "block"]).where(overlap > 0)
              .groupBy("number", "begin", F.floor(F.col("rank") / blocks).alias("pass"))
              .agg(F.sum(overlap).cast("long").alias("taken"), F.min("position").alias("position")))
    taken = copies.groupBy("number", "begin").agg(F.sum("taken").alias("taken"), F.min("position").alias("position"),
                                                  F.collect_list(F.struct("position", "taken")).alias("copies"))
    # Words of a source are numbered once, so a document with words is known by its first one.
    where = F.when(F.col("size") > 0, F.col("begin"))
    return (placed.withColumn("begin", where).join(taken, ["number", "begin"], "left")
            .select("doc_id", "key", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "position", "copies"))


def _offsets(sums: DataFrame, column: str) -> DataFrame:
    """Add ``offset``: the sum over the earlier buckets of the same source."""
    earlier = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sums.withColumn("offset", F.coalesce(F.sum(column).over(earlier), F.lit(0)))


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, in the order of the stream.

    Returns the columns of ``docs``. A copy stands where the first slot that takes it does. A document that is taken 2.4 times its size
    appears twice whole and once with the first 0.4 of its words, joined by single
    spaces; only the last document of each source is cut so. Documents without
    words are not taken.
    """
    found = (takes(docs, text, **options).select(F.col("key").alias("_key"), F.col("size").alias("_size"), F.inline("copies"))
             .withColumnsRenamed({"position": "_position", "taken": "_taken"}))
    first = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    row = F.struct(*docs.columns).alias("_row")
    rows = (docs.select(F.xxhash64("doc_id", text).alias("_key"), row).withColumn("_copy", first).where("_copy = 1")
            .join(found, "_key").orderBy("_position", "_key"))
    part = F.when(F.col("_taken") >= F.col("_size"), F.col("_row")[text]).otherwise(F.array_join(F.slice(
        F.regexp_extract_all(F.col("_row")[text], F.lit(WORD_PATTERN), F.lit(0)), 1, F.col("_taken").cast("int")), " "))
    return rows.select(*[part.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns])
