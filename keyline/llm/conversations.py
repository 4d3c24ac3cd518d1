"""Collapse logged snapshots of growing conversations and render the complete ones.

Chat systems often log a conversation anew after every turn. A rolling hash over the
turns gives every prefix of every conversation a fingerprint. A conversation whose
whole fingerprint is a proper prefix of another one is a snapshot and goes; of
equal conversations the one with the smallest id stays. Only built-in functions are
used, and fingerprints are combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
_LANES = ("h0", "h1", "h2", "h3")


def _said() -> tuple[Column, Column]:
    """Two hashes of a turn's role and text. Hashes skip nulls, so what is null is hashed too."""
    return (F.xxhash64(F.isnull("role"), "role", F.isnull("text"), "text").alias("said"),
            F.hash("text", F.isnull("text"), "role", F.isnull("role")).alias("also"))


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, length, h0 .. h3, whole`` for every prefix of every conversation.

    Each turn's hash covers its place, role and text; their running sums are the
    hash of the prefix. Two 64-bit hashes are summed in halves, so no sum overflows.
    """
    rows = turns.select("conv_id", "turn", *_said()).distinct()
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "said", "also")
    placed = rows.withColumn("length", F.row_number().over(order)).withColumn("whole", F.lead("said").over(order).isNull())
    one, two = F.xxhash64("length", "said", "also"), F.xxhash64("also", "said", "length")
    halves = [F.shiftrightunsigned(one, 32), one.bitwiseAND(0xFFFFFFFF),
              F.shiftrightunsigned(two, 32), two.bitwiseAND(0xFFFFFFFF)]
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    return placed.select("conv_id", "length", "whole", *[F.sum(h).over(running).alias(n) for h, n in zip(halves, _LANES)])


def complete_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_logs`` of the conversations that are not a prefix of another one.

    ``n_logs`` counts the equal conversations that the row stands for. A null role or text
    differs from an empty one. Repeated rows count once, different rows of one turn follow
    each other, and rows without ``conv_id`` are left out.
    """
    found = prefixes(turns.where("conv_id is not null"))
    longer = found.where(~F.col("whole")).select("length", *_LANES).distinct()
    ends = (found.where("whole").groupBy("length", *_LANES)
            .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logs")))
    return ends.join(longer, ["length", *_LANES], "left_anti").select("conv_id", F.col("length").alias("n_turns"), "n_logs")


def render(turns: DataFrame, complete: DataFrame) -> DataFrame:
    """Add ``rendered`` to ``complete``: all turns in order between turn markers.

    A null role is ``unknown`` and a null text empty. Markers that occur inside a text
    are broken up, so a text cannot pose as another turn.
    """
    def safe(column: str, default: str) -> Column:
        return F.replace(F.coalesce(column, F.lit(default)), F.lit("<|"), F.lit("< |"))

    said = F.concat(F.lit(BEGIN), safe("role", "unknown"), F.lit("\n"), safe("text", ""), F.lit(END + "\n"))
    order = F.struct("turn", *_said(), said.alias("line"))
    lines = (turns.join(complete.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id")
             .agg(F.array_sort(F.collect_set(order)).alias("lines")))
    return (complete.join(lines, "conv_id")
            .select(*complete.columns, F.array_join(F.col("lines.line"), "").alias("rendered")))
