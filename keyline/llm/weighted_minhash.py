"""Near-duplicate texts by weighted MinHash over multisets of word shingles.

A text is the multiset of its runs of five words. Every unit of a shingle's
count is a Poisson process that drops points on the components of a signature;
a component keeps its earliest point. Two texts then agree in a component with
exactly the probability of their weighted Jaccard similarity. Counts are split
into levels of doubling width that share one process each, so a shingle that
occurs a thousand times costs ten processes, and points later than any component
still needs are never made.

Signatures are cut into bands; texts that share a band are candidates. Within a
band every text is compared with one leader, the text that meets most others, which
links a large group of copies to its original in one row per text. Only bands in which this leaves texts outside their leader's
group are compared further, without putting out their pairs. Candidates are verified on their full texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.words import BASES, WORD_PATTERN, Words, mix, slices, span_hashes
from keyline.operators.components import component_parents
from keyline.session import checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.8
#: With 20 bands of 5 rows, a pair of similarity 0.8 shares a band with probability 0.9996.
BANDS, ROWS = 20, 5

#: Bands of up to FEW texts are compared by a join, larger ones in blocks of about BLOCK texts with long signatures.
FEW, BLOCK, LONG = 16, 1000, 512

_STEP = np.uint64(0x9E3779B97F4A7C15)


def near_duplicate_classes(docs: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs``; linked texts share a class.

    Two texts are linked if the weighted Jaccard similarity of their shingle
    multisets is at least ``similarity``; links are transitive. ``class_id`` is the
    smallest id of the class. Texts of fewer than five words are one shingle. Null
    texts and texts without words are copies of nothing and form their own classes
    by id.
    """
    rows = _groups(docs, text, similarity)
    smallest = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("class_id"))
    return rows.join(smallest, "group", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class the one with the smallest id stays.

    Of repeated rows one stays. Texts without words stay as they are.
    """
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    chosen = (_groups(docs, text, similarity).where("group is not null").groupBy("group").agg(smallest.alias("one"))
              .select(F.col("one.key").alias("_key")))
    one = Window.partitionBy("_key").orderBy(F.asc_nulls_last("_id"))
    packed = docs.select(F.xxhash64(text).alias("_key"), F.col("doc_id").alias("_id"), F.struct(*docs.columns).alias("_row"))
    with_words = packed.where(has_words(f"_row.{text}")).withColumn("_n", F.row_number().over(one)).where("_n = 1")
    kept = with_words.join(chosen, "_key", "left_semi").select("_row")
    return (kept.unionByName(packed.where(~has_words(f"_row.{text}")).select("_row"))
            .select(*[F.col("_row")[c].alias(c) for c in docs.columns]))


def has_words(text: str) -> F.Column:
    return F.coalesce(F.col(text).rlike(WORD_PATTERN), F.lit(False))


def _groups(docs: DataFrame, text: str, similarity: float) -> DataFrame:
    """``doc_id, key, group`` of every row: the hash of its text and the smallest hash of the linked texts."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    members = texts.mapInArrow(_bands, "band long, key long, weight int").distinct().checkpoint()
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    crowded = members.join(sizes, "band").checkpoint()
    # The original of many copies meets most of them in its bands, more than any copy does.
    central = crowded.groupBy("key").agg(F.sum("n").alias("met"))
    leaders = (crowded.join(central, "key").groupBy("band")
               .agg(F.max(F.struct("met", "key", "weight")).alias("lead")))
    shared = (crowded.join(leaders, "band")
              .select("band", "key", "weight", F.col("lead.key").alias("lead"), F.col("lead.weight").alias("lead_weight"))
              .checkpoint())
    involved = (texts.join(shared.select("key").distinct(), "key", "left_semi")
                .dropDuplicates(["key"]).checkpoint())

    def alike(a: str, b: str) -> F.Column:
        return F.least(a, b) >= similarity * F.greatest(a, b)

    first = shared.where((F.col("key") != F.col("lead")) & alike("weight", "lead_weight"))
    links = _verified(first.select(F.col("lead").alias("a"), F.col("key").alias("b")), involved, similarity)
    parents = component_parents(links)

    groups = parents.select(F.col("src").alias("key"), F.col("dst").alias("group"))
    lead_groups = groups.select(F.col("key").alias("lead"), F.col("group").alias("lead_group"))
    placed = (shared.join(groups, "key", "left").withColumn("group", F.coalesce("group", "key"))
              .join(lead_groups, "lead", "left")
              .withColumn("outside", F.col("group") != F.coalesce("lead_group", "lead"))
              .select("band", "key", "weight", "group", "outside"))
    unsettled = placed.groupBy("band").agg(F.count("*").alias("n"), F.count_if("outside").alias("n_outside")).where("n_outside > 0")
    rest = placed.join(unsettled, "band").checkpoint()
    few = rest.where(F.col("n") <= FEW)
    other = few.where("outside").select("band", F.col("key").alias("a"), F.col("weight").alias("a_weight"),
                                        F.col("group").alias("a_group"))
    pairs = (other.join(few, "band").where((F.col("a_group") != F.col("group")) & alike("weight", "a_weight"))
             .select(F.least("a", "key").alias("a"), F.greatest("a", "key").alias("b")))
    many = _likely_pairs(rest.where(F.col("n") > FEW), involved, similarity)
    more = _verified(pairs.unionByName(many), involved, similarity).checkpoint()
    if not more.isEmpty():
        parents = component_parents(parents.unionByName(more))

    rows = docs.select("doc_id", F.when(has_words(text), F.xxhash64(text)).alias("key"))
    return (rows.join(parents.withColumnRenamed("src", "key"), "key", "left")
            .select("doc_id", "key", F.coalesce("dst", "key").alias("group")))


def _likely_pairs(rows: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of texts of different groups in crowded bands that long signatures find similar.

    At least one text of such a pair is outside the group of the band's leader, so only these
    texts are compared with their band. That happens in blocks within tasks; only pairs that can
    reach the similarity, four standard errors allowed, leave a task.
    """
    wanted = texts.join(rows.select("key").distinct(), "key", "left_semi")
    signed = wanted.mapInArrow(_long_signatures, "key long, sign binary, bands binary")

    def own(size: str) -> F.Column:
        return F.pmod(F.xxhash64("key"), F.ceil(F.col(size) / BLOCK))

    def every(size: str) -> F.Column:
        return F.sequence(F.lit(0).cast("long"), F.ceil(F.col(size) / BLOCK) - 1)

    # A text stands once for each part of the outside texts, and an outside one asks each part of the band.
    stands = F.transform(every("n_outside"), lambda i: F.struct(i.alias("i"), own("n").alias("j"), F.lit(False).alias("asks")))
    asks = F.transform(every("n"), lambda j: F.struct(own("n_outside").alias("i"), j.alias("j"), F.lit(True).alias("asks")))
    blocks = (rows.withColumn("at", F.when(F.col("outside"), F.concat(stands, asks)).otherwise(stands)).join(signed, "key")
              .withColumn("at", F.explode("at")).select("band", "at.*", "key", "group", "outside", "sign", "bands"))
    return (blocks.groupBy("band", "i", "j")
            .applyInArrow(lambda block: _compare_block(block, similarity), "a long, b long"))


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Of the pairs ``a, b`` of text keys, those that are similar enough, as ``src, dst``."""
    left = texts.select(F.col("key").alias("a"), F.col("text").alias("a_text"))
    right = texts.select(F.col("key").alias("b"), F.col("text").alias("b_text"))
    both = pairs.distinct().join(right, "b").join(left, "a").select("a", "b", "a_text", "b_text")
    return both.mapInArrow(partial(_similar, similarity=similarity), "src long, dst long")


def shingle_counts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash and count of each distinct shingle, ordered by document and hash."""
    hashes = words.hashes()
    sizes = np.diff(words.first)
    starts = np.arange(len(hashes))
    left = words.first[words.doc + 1] - starts
    starts = starts[(left >= SHINGLE) | ((sizes[words.doc] < SHINGLE) & (left == sizes[words.doc]))]
    doc = words.doc[starts]
    found = span_hashes(hashes, starts, np.minimum(starts + SHINGLE, words.first[doc + 1]), BASES[0])
    order = np.lexsort((found, doc))
    doc, found = doc[order], found[order]
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])]) if len(doc) else starts
    return doc[new], found[new], np.diff(np.r_[new, len(doc)])


def signatures(doc: np.ndarray, item: np.ndarray, count: np.ndarray, n: int, size: int = BANDS * ROWS) -> np.ndarray:
    """Signatures of ``n`` documents given their distinct items and counts; empty ones stay 0."""
    out = np.zeros((n, size), np.uint64)
    weight = np.bincount(doc, count, n)
    horizon = np.divide(np.log(size) + 3, weight, out=np.zeros(n), where=weight > 0)
    # Levels: the first unit of a count, the second, then the next 2, 4, 8 ...
    low, width, level = [np.zeros(len(doc), np.int64)], [np.ones(len(doc), np.int64)], [np.arange(len(doc))]
    reach = 1
    while len(more := np.flatnonzero(count > reach)):
        level.append(more)
        low.append(np.full(len(more), reach))
        width.append(np.full(len(more), reach))
        reach *= 2
    level, low, width = map(np.concatenate, (level, low, width))
    seed = mix(item[level] + low.astype(np.uint64) * _STEP)
    top, owner = count[level], doc[level]
    while True:
        time, state, at = np.zeros(len(owner)), seed, np.arange(len(owner))
        slots, times, names = [], [], []
        while len(at):
            state = mix(state + _STEP)
            time = time - np.log1p((state >> np.uint64(11)) * -(2.0**-53)) / (size * width[at])
            early = time < horizon[owner[at]]
            time, state, at = time[early], state[early], at[early]
            name = mix(state ^ _STEP)
            unit = low[at] + ((name & np.uint64(0xFFFFFFFF)) * 2.0**-32 * width[at]).astype(np.int64)
            real = unit < top[at]
            slots.append((owner[at] * size + ((name >> np.uint64(32)) % np.uint64(size)).astype(np.int64))[real])
            times.append(time[real])
            names.append(name[real])
        slots, times, names = map(np.concatenate, (slots or [at], times or [at], names or [at]))
        first = np.full(n * size, np.inf)
        np.minimum.at(first, slots, times)
        won = times == first[slots]
        filled = np.isfinite(first).reshape(n, size).all(1)
        values = np.zeros(n * size, np.uint64)
        values[slots[won]] = names[won]
        out[filled] = values.reshape(n, size)[filled]
        short = ~filled[owner]
        if not short.any():
            return out
        # A few documents have components without a point so far: look further ahead for those.
        seed, top, owner, low, width = seed[short], top[short], owner[short], low[short], width[short]
        horizon = horizon * 2


def band_hashes(doc: np.ndarray, item: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """One hash for each document and band of its signature."""
    sign = signatures(doc, item, count, n).reshape(n, BANDS, ROWS)
    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS)).copy()
    for row in range(ROWS):
        bands = mix(bands * np.uint64(BASES[1]) + sign[:, :, row])
    return bands


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        doc, item, count = shingle_counts(Words(batch["text"]))
        some = np.unique(doc)
        bands = band_hashes(doc, item, count, len(batch))[some]
        weight = np.bincount(doc, count, len(batch))[some].astype(np.int32)
        yield pa.record_batch({"band": pa.array(bands.ravel().view(np.int64)),
                               "key": batch["key"].take(pa.array(np.repeat(some, BANDS))),
                               "weight": pa.array(np.repeat(weight, BANDS))})


def _long_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 1 << 19):
        counts = shingle_counts(Words(batch["text"]))
        sign = signatures(*counts, len(batch), LONG).astype(np.uint16)
        bands = band_hashes(*counts, len(batch))
        yield pa.record_batch({"key": batch["key"], "sign": pa.array([row.tobytes() for row in sign], pa.binary()),
                               "bands": pa.array([row.tobytes() for row in bands], pa.binary())})


def _compare_block(block: pa.Table, similarity: float) -> pa.Table:
    key, group, outside, asks = (block[c].to_numpy() for c in ("key", "group", "outside", "asks"))
    sign = np.frombuffer(b"".join(block["sign"].to_pylist()), np.uint16).reshape(len(key), LONG)
    bands = np.frombuffer(b"".join(block["bands"].to_pylist()), np.int64).reshape(len(key), BANDS)
    here = int(np.flatnonzero(bands[0] == block["band"][0].as_py())[0])
    least = (similarity - 4 * np.sqrt(similarity * (1 - similarity) / LONG)) * LONG
    found = [np.zeros((0, 2), np.int64)]
    for i in np.flatnonzero(asks):
        # Two outside texts ask for each other: the smaller key does it.
        others = np.flatnonzero(~asks & (group != group[i]) & (~outside | (key > key[i])))
        near = others[(sign[others] == sign[i]).sum(1) >= least]
        # A pair that shares several bands leaves the first of them only.
        near = near[(bands[near] == bands[i]).argmax(1) == here]
        found.append(np.c_[np.full(len(near), key[i]), key[near]])
    pairs = np.sort(np.concatenate(found), 1)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def similarities(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle multisets of each pair of texts."""
    sides = [shingle_counts(Words(x)) for x in (a, b)]
    doc, item, count = (np.concatenate(x) for x in zip(*sides))
    order = np.lexsort((item, doc))
    doc, item, count = doc[order], item[order], count[order]
    both = np.flatnonzero((doc[1:] == doc[:-1]) & (item[1:] == item[:-1]))
    common = np.bincount(doc[both], np.minimum(count[both], count[both + 1]), len(a))
    return common / np.maximum(np.bincount(doc, count, len(a)) - common, 1)


def _similar(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "a_text"):
        near = pa.array(similarities(batch["a_text"], batch["b_text"]) >= similarity)
        yield pa.record_batch({"src": batch["a"].filter(near), "dst": batch["b"].filter(near)})
