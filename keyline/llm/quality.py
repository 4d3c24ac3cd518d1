"""Text quality from weak labels.

Simple rules on the form of a text each vote good, bad or nothing. No rule is
trusted: expectation-maximisation estimates from their agreement how often each
one is right, and with that the probability that a text is good for each pattern
of votes. These probabilities train a linear scorer on hashed byte shapes, which
then judges every text, also those on which the rules are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.words import Words, mix, slices
from keyline.session import checkpoint_dir

#: Rules: measure, bad from this value on, good below that value. Texts in between get no vote.
RULES = (
    ("symbols", 0.03, 0.01),       # symbols that prose rarely has, of all characters
    ("capitals", 0.5, 0.2),        # upper-case letters of all ASCII letters
    ("repeats", 0.2, 0.05),        # words that equal the one before
    ("separators", 0.2, 0.02),     # words without a letter or digit
    ("sameness", 0.9, 0.7),        # 1 - distinct words / words, on texts of 50 words or more
    ("marks", 0.1, 0.07),          # exclamation marks and other marks, of all characters
)
#: Characters per word from which on white space does not part words, as in Chinese; rules on words are silent then.
UNPARTED = 20
BAD, SILENT, GOOD = 0, 1, 2
#: What is known of every rule beforehand: how often it votes bad on good texts at most, and on bad ones at least.
#: Without this, texts that only one rule objects to could pass for a second kind of good texts.
FALSE_ALARMS, HITS = 0.002, 0.2
FEATURES = 1 << 12
#: Texts on which the scorer is trained.
TRAINING_TEXTS = 4_000
KEEP = 0.5

#: Shapes of bytes: lower case, upper case, digit, white space, beyond ASCII; every other mark is its own.
_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[97:123], _SHAPE[65:91], _SHAPE[48:58], _SHAPE[128:] = 97, 65, 48, 200
_SHAPE[[9, 10, 11, 12, 13, 32]] = 32
_SYMBOL, _MARK, _SPACE_OR_REST = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
#: White space, and all bytes of a character but the first.
_SPACE_OR_REST[[9, 10, 11, 12, 13, 32, *range(128, 192)]] = True
_SYMBOL[list(b"#$%&*+<=>@\\^_`{|}~")] = True
_MARK[list(b"!?;:#$%&*+<=>@\\^_`{|}~/()[]")] = True


def quality_scores(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``quality_score`` (0 to 1) and ``quality_keep`` added.

    Columns of these names are replaced. Null texts and texts without words score 0
    and are not kept.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.xxhash64(text, F.lit("quality")).alias("key"), F.col(text).alias("text"))
    votes = texts.select("key", "text").mapInArrow(_votes, "key long, pattern int").checkpoint()
    patterns = votes.where("pattern >= 0").groupBy("pattern").count().toPandas()
    good = posteriors(patterns["pattern"].to_numpy(), patterns["count"].to_numpy())
    total = int(patterns["count"].sum())
    sampled = texts.where((F.col("key") / F.lit(2.0**64) + 0.5) * max(total, 1) < TRAINING_TEXTS)
    # A text that many documents share is one training text.
    rows = (sampled.dropDuplicates(["key"]).mapInArrow(_examples, "pattern int, slots array<int>, shapes array<float>")
            .where("pattern >= 0").limit(2 * TRAINING_TEXTS).toArrow())
    weights = train(_matrix(rows), np.array([good[p] for p in rows["pattern"].to_pylist()]))
    columns = [c for c in docs.columns if c not in ("quality_score", "quality_keep")]
    row = F.struct(*columns)
    packed = docs.select(row.alias("_row"), F.col(text).alias("text"))
    kind = packed.schema["_row"].dataType.simpleString()
    scored = packed.mapInArrow(lambda batches: _scores(batches, weights), f"_row {kind}, quality_score double")
    return scored.select(*[F.col("_row")[c].alias(c) for c in columns], "quality_score",
                         (F.col("quality_score") >= KEEP).alias("quality_keep"))


def measures(words: Words) -> np.ndarray:
    """The value of each rule's measure for each text, NaN where it says nothing."""
    n = np.diff(words.first)
    docs = len(n)
    byte_doc = np.repeat(np.arange(docs), np.diff(words.bounds))
    count = lambda mask: np.bincount(byte_doc[mask], minlength=docs)
    text, hashes = words.text, words.hashes()
    upper, lower = (text >= 65) & (text <= 90), (text >= 97) & (text <= 122)
    letters = count(upper | lower)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1]))
    characters = count(~_SPACE_OR_REST[text])
    speaks = np.r_[0, np.cumsum(upper | lower | (text >= 128) | ((text >= 48) & (text <= 57)))]
    mute = speaks[words.ends] == speaks[words.starts]
    order = np.lexsort((hashes, words.doc))
    new = order[np.r_[True, (np.diff(hashes[order]) != 0) | (np.diff(words.doc[order]) != 0)]] if len(order) else order
    with np.errstate(divide="ignore", invalid="ignore"):
        parted = np.where(characters < UNPARTED * n, n, np.nan)
        return np.stack([
            count(_SYMBOL[text]) / characters, np.where(letters >= 20, count(upper) / letters, np.nan),
            np.bincount(words.doc[again], minlength=docs) / parted, np.bincount(words.doc[mute], minlength=docs) / parted,
            np.where(n >= 50, 1 - np.bincount(words.doc[new], minlength=docs) / parted, np.nan), count(_MARK[text]) / characters], 1)


def _patterns(words: Words) -> np.ndarray:
    """The votes of all rules as one number; -1 for texts without words."""
    found = measures(words)
    out = np.zeros(len(found), np.int32)
    for k, (_, bad, good) in enumerate(RULES):
        out += 3**k * np.where(found[:, k] >= bad, BAD, np.where(found[:, k] < good, GOOD, SILENT)).astype(np.int32)
    return np.where(np.diff(words.first) > 0, out, -1).astype(np.int32)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        yield pa.record_batch({"key": batch["key"], "pattern": _patterns(Words(batch["text"]))})


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> dict[int, float]:
    """Probability that a text is good, by its pattern of votes.

    Starts from the share of good votes, with one bad vote outweighing the good ones, and
    alternates between estimating how each rule votes on good and on bad texts and
    judging the patterns by that.
    """
    votes = patterns[:, None] // 3 ** np.arange(len(RULES)) % 3
    good = np.where((votes == BAD).any(1), 0.1, 0.95)
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            weight = counts * share
            told = np.stack([(weight[:, None] * (votes == v)).sum(0) + 1.0 for v in range(3)])
            told = told / told.sum(0)
            told[BAD] = np.minimum(told[BAD], FALSE_ALARMS) if share is good else np.maximum(told[BAD], HITS)
            told = np.log(told)
            logs.append(np.log(weight.sum() + 1) + told[votes, np.arange(len(RULES))].sum(1))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
    return dict(zip(patterns.tolist(), good.tolist()))


def _shapes(words: Words) -> np.ndarray:
    """Root frequencies of hashed runs of three byte shapes, and of words that repeat the one before."""
    docs = len(words.first) - 1
    shape = _SHAPE[words.text]
    doc = np.repeat(np.arange(docs), np.diff(words.bounds))
    run = (shape[:-2] << np.uint64(16)) | (shape[1:-1] << np.uint64(8)) | shape[2:] if len(shape) > 2 else shape[:0]
    slot = (mix(run) % np.uint64(FEATURES - 1)).astype(np.int64) + 1
    out = np.bincount(doc[:len(run)] * FEATURES + slot, minlength=docs * FEATURES).reshape(docs, FEATURES)
    out = out / np.maximum(np.diff(words.bounds), 1)[:, None]
    hashes = words.hashes()
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1]))
    out[:, 0] = np.bincount(words.doc[again], minlength=docs) / np.maximum(np.diff(words.first), 1)
    return np.sqrt(out).astype(np.float32)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The votes and shapes of each text; of the shapes only those that it has, a small part of all."""
    for batch in slices(batches, "text"):
        words = Words(batch["text"])
        shapes = _shapes(words)
        doc, slot = np.nonzero(shapes)
        ends = np.searchsorted(doc, np.arange(len(shapes) + 1)).astype(np.int32)
        yield pa.record_batch({"pattern": _patterns(words),
                               "slots": pa.ListArray.from_arrays(ends, slot.astype(np.int32)),
                               "shapes": pa.ListArray.from_arrays(ends, shapes[doc, slot])})


def _matrix(rows: pa.Table) -> np.ndarray:
    """One row of shapes for each example, with a last column of ones for the shift."""
    data = np.zeros((len(rows), FEATURES + 1), np.float32)
    data[:, -1] = 1
    first = 0
    for batch in rows.to_batches():
        doc = np.repeat(np.arange(first, first + len(batch)), batch["slots"].value_lengths().to_numpy())
        data[doc, batch["slots"].flatten().to_numpy()] = batch["shapes"].flatten().to_numpy()
        first += len(batch)
    return data


def train(data: np.ndarray, target: np.ndarray, rounds: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer for soft labels; the last column of ``data`` is 1 and its weight is the shift."""
    weights, speed = np.zeros(data.shape[1], np.float32), np.full(data.shape[1], 1e-6, np.float32)
    for _ in range(rounds if len(data) else 0):
        error = 1 / (1 + np.exp(-np.clip(data @ weights, -30, 30))) - target
        slope = (data.T @ error.astype(np.float32)) / len(data) + decay * weights
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed)
    return weights


def _scores(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = Words(batch["text"])
        score = 1 / (1 + np.exp(-np.clip(_shapes(words) @ weights[:-1] + weights[-1], -30, 30).astype(np.float64)))
        yield pa.record_batch({"_row": batch["_row"], "quality_score": np.where(np.diff(words.first) > 0, score, 0.0)})
