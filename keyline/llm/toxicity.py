"""Toxicity of texts from class-conditional Kneser-Ney language models.

Two models give the probability of each byte of a word after the three before it, one
learned from toxic and one from ordinary texts. Each takes a discount off its counts and
gives what it saves to a shorter context, where the classes share their counts: how many
different bytes come before a sequence, not how often it occurs. So an expression that is
rare in one class is smoothed by both, and one that neither has seen says nothing. A
word's evidence is the difference of its log-likelihoods; the score of a text is the
decisive evidence per word, calibrated to a probability on labelled texts that were not
counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.words import Words, slices
from keyline.session import checkpoint_dir

ORDER = 4
#: What is taken off each count.
DISCOUNT = 0.75
#: Log-likelihood difference of a word from which on it counts.
DECISIVE = 3.0

#: Letters in lower case, white space as spaces.
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``, between 0 and 1.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, toxic`` (0, 1 or null).
    ``learn`` is a condition on ``doc_id``: only labels of such documents are used,
    three quarters for counts and one for calibration. A document with several labels is
    toxic if one says so. Null texts and texts of less than four bytes get the score of a
    text without evidence.
    """
    checkpoint_dir(docs.sparkSession)
    known = labels.where(learn & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.withColumn("calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    # A merge join at every size: labels grow with the documents, and its cost then grows evenly with both.
    counted = (docs.select("doc_id", "text").join(known.where(~F.col("calibrates")).hint("merge"), "doc_id")
               .select("text", "toxic"))
    known_grams, ratios = evidence(counted)
    raw = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _raw(batches, known_grams, ratios), "doc_id long, raw double").checkpoint()
    slope, shift = fit_line(raw.join(known.where("calibrates"), "doc_id").select(F.col("raw").alias("x"), F.col("toxic").alias("y")))
    return raw.select("doc_id", (1 / (1 + F.exp(-(F.col("raw") * slope + shift)))).alias("score"))


def evidence(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of four bytes in ascending order, and how much likelier toxic texts end them so, as logarithms.

    ``texts`` has ``text`` and ``toxic``. Both arrays grow with the number of different
    sequences in the texts, eight bytes for each.
    """
    grams = (texts.mapInArrow(_counts, "gram long, toxic long, ordinary long")
             .groupBy("gram").agg(F.sum("toxic").alias("t"), F.sum("ordinary").alias("o")).checkpoint())
    context, end = F.shiftright("gram", 8), F.col("gram").bitwiseAND(0xFFFFFF)
    # Of all sequences with the same two bytes in the middle, those that end with this byte too.
    shared = F.count("*").over(Window.partitionBy(end)) / F.count("*").over(Window.partitionBy(F.shiftright(end, 8)))

    def chance(count: str) -> Column:
        every = Window.partitionBy(context)
        total, saved = F.sum(count).over(every), F.sum(F.least(F.col(count), F.lit(DISCOUNT))).over(every)
        return F.when(total > 0, (F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) + saved * shared) / total).otherwise(shared)

    ratio = F.ln(chance("t") / chance("o")).cast("float")
    found = grams.select("gram", ratio.alias("ratio")).where("ratio != 0").orderBy("gram").toArrow()
    return found["gram"].to_numpy().astype(np.uint32), found["ratio"].to_numpy()


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each run of four bytes of all texts as a number, and whether it lies within one text.

    What stands before the space in front of a word counts as spaces, so a word begins alike everywhere.
    """
    text, n = _FOLD[words.text], max(0, len(words.text) - ORDER + 1)
    gram, begun = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in reversed(range(ORDER)):
        byte = text[k:n + k]
        gram |= np.where(begun, byte, np.uint64(32)) << np.uint64(8 * (ORDER - 1 - k))
        if k < ORDER - 1:
            begun &= byte != 32
    doc = _byte_docs(words)
    return gram, doc[:n] == doc[len(doc) - n:]


def _byte_docs(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))


def _ratios(gram: np.ndarray, known: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The ratio of each sequence; 0 for those that are not known."""
    if not len(known):
        return np.zeros(len(gram), np.float32)
    gram = gram.astype(np.uint32)
    at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
    return np.where(known[at] == gram, ratios[at], np.float32(0))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 8 << 20):
        words = Words(batch["text"])
        gram, whole = _grams(words)
        toxic = np.asarray(batch["toxic"])[_byte_docs(words)[:len(gram)][whole]] > 0
        gram = gram[whole]
        order = np.argsort(gram, kind="stable")
        gram, toxic = gram[order], toxic[order]
        first = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]]) if len(gram) else order
        n = np.diff(np.r_[first, len(gram)])
        t = np.add.reduceat(toxic.astype(np.int64), first) if len(first) else n
        yield pa.record_batch({"gram": gram[first].astype(np.int64), "toxic": t, "ordinary": n - t})


def _raw(batches: Iterator[pa.RecordBatch], known: np.ndarray, ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = Words(batch["text"])
        gram, whole = _grams(words)
        sums = np.r_[0, np.cumsum(np.where(whole, _ratios(gram, known, ratios), 0), dtype=np.float64)]
        # The sequences of a word end with its first byte to the space after it.
        low = np.clip(words.starts - ORDER + 1, 0, len(gram))
        high = np.clip(words.ends - ORDER + 2, low, len(gram))
        decisive = np.maximum(sums[high] - sums[low] - DECISIVE, 0)
        n = np.diff(words.first)
        yield pa.record_batch({"doc_id": batch["doc_id"],
                               "raw": np.sqrt(np.bincount(words.doc, decisive, len(batch)) / np.maximum(n, 1))})


def fit_line(points: DataFrame, ridge: float = 1e-5) -> tuple[float, float]:
    """Slope and shift of a logistic curve through all labelled values ``x, y``, by Newton's method."""
    points = points.checkpoint()
    n, mean, scale = points.agg(F.count("x"), F.avg("x"), F.stddev_pop("x")).first()
    if not n:
        return 1.0, 0.0
    scale = scale or 1.0
    x, w = (F.col("x") - mean) / scale, np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + F.exp(-F.greatest(F.least(x * float(w[0]) + float(w[1]), F.lit(30.0)), F.lit(-30.0))))
        bend, miss = p * (1 - p), F.col("y") - p
        xx, x1, one, gx, g1 = points.agg(*[F.avg(c) for c in (bend * x * x, bend * x, bend, miss * x, miss)]).first()
        step = np.linalg.solve(np.array([[xx, x1], [x1, one]]) + ridge * np.eye(2), np.array([gx, g1]) - ridge * w)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / scale), float(w[1] - w[0] * mean / scale)
