"""Word jobs over the text line topic: tokens, long words and their counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.functions.text import is_long_word, long_tokens, tokens
from keyline.operators.changelog import latest_per_key
from keyline.operators.decode import classify_word_counts
from keyline.operators.ranking import running_count, top_k
from keyline.operators.sketches import frequent_items
from keyline.plans.common import utc_date
from keyline.sources.topics import (
    TEXT_LINES, WORD_STORE_CHANGELOG, distinct_records, read_table, seq_col,
)

# Size of the heavy-hitter summary: estimates are at most N / (k + 1) low.
HEAVY_HITTER_COUNTERS = 2000
# Log2 of the HyperLogLog sketch size: relative standard error about 1.04 / 2**(16 / 2) = 0.4%.
HLL_LG_CONFIG_K = 16


def line_records(lines: DataFrame, with_text_only: bool = False) -> DataFrame:
    """Text line records, one row per (partition, offset), with their order column.

    Copies of a record are identical, so a row filter commutes with removing
    them; ``with_text_only`` drops null lines before the shuffle, where the
    Parquet scan can skip them.
    """
    if with_text_only:
        lines = lines.where(F.col("payload").isNotNull())
    return (distinct_records(lines.select("topic_partition", "topic_offset", "record_key",
                                          "payload", "ts"))
            .withColumn("seq", seq_col()))


def line_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text line topic with its envelope schema and the ``seq`` order column."""
    return line_records(read_table(spark, data_dir, TEXT_LINES))


def tokens_of(records: DataFrame) -> DataFrame:
    """One row per token: topic_partition, topic_offset, record_key, token_index, token."""
    return records.select(
        "topic_partition", "topic_offset", "record_key",
        F.posexplode(tokens(F.col("payload"))).alias("token_index", "token"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of every line with their position in the line."""
    return tokens_of(line_records(read_table(spark, data_dir, TEXT_LINES), with_text_only=True))


def long_words_of(records: DataFrame) -> DataFrame:
    """Words longer than five characters, under the line's key, with the line's time.

    Positions are attached and short tokens dropped inside the array, so only
    long words become rows.
    """
    indexed = F.transform(tokens(F.col("payload")),
                          lambda t, i: F.struct(i.alias("token_index"), t.alias("word")))
    long_only = F.filter(indexed, lambda s: is_long_word(s["word"]))
    return (records.select("topic_partition", "topic_offset", "record_key", "ts",
                           F.explode(long_only).alias("_w"))
            .select("topic_partition", "topic_offset", F.col("_w.token_index").alias("token_index"),
                    "record_key", F.col("_w.word").alias("word"), "ts"))


def long_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every long word of every line, in line order, repeated words included."""
    return long_words_of(line_records(read_table(spark, data_dir, TEXT_LINES), with_text_only=True))


def count_words(words: DataFrame) -> DataFrame:
    """Running count per word (the state of the word-count job)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def long_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each long word over all text lines."""
    return count_words(long_words(spark, data_dir))


def word_store_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_word_counts(distinct_records(read_table(spark, data_dir, WORD_STORE_CHANGELOG)))


def restore_word_store(classified: DataFrame) -> DataFrame:
    """Current counts of the long-word store: latest decodable record per word."""
    latest = latest_per_key(classified.where(F.col("reason").isNull()).drop("payload", "reason"))
    return latest.where(~F.col("deleted")).select(
        F.col("record_key").alias("word"), F.col("word_count").cast("bigint").alias("word_count"),
        "topic_offset")


def word_store_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-word count store rebuilt from its changelog."""
    return restore_word_store(word_store_records(spark, data_dir))


def word_store_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store records whose value cannot be decoded (not 4 bytes); set aside on restore."""
    return word_store_records(spark, data_dir).where(F.col("reason").isNotNull()).select(
        "topic_partition", "topic_offset", "ts", "record_key", "payload", "reason")


def resume_counts(restored: DataFrame, added: DataFrame) -> DataFrame:
    """Restored counts plus the counts of new text: restored, added, word_count."""
    r = restored.select("word", F.col("word_count").alias("restored"))
    a = added.select("word", F.col("word_count").alias("added"))
    joined = r.join(a, "word", "full_outer").fillna({"restored": 0, "added": 0})
    return joined.select("word", F.col("restored").cast("bigint").alias("restored"),
                         F.col("added").cast("bigint").alias("added"),
                         (F.col("restored") + F.col("added")).cast("bigint").alias("word_count"))


def long_word_counts_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counting restarted from the store changelog, then fed all text lines."""
    return resume_counts(word_store_restore(spark, data_dir), long_word_counts(spark, data_dir))


def count_changelog(counts: DataFrame, ts_col=None) -> DataFrame:
    """Changelog records for updated counts: key = word, value = 4-byte big-endian count."""
    value = F.unhex(F.lpad(F.hex(F.col("word_count").cast("int")), 8, "0"))
    cols = [F.col("word").alias("record_key"), value.alias("payload")]
    if ts_col is not None:
        cols.append(ts_col.alias("ts"))
    return counts.select(*cols)


def word_running_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each long word passed through with the count its word has reached at that point."""
    words = long_words(spark, data_dir)
    order = [F.col("ts"), F.col("topic_partition"), F.col("topic_offset"), F.col("token_index")]
    # A usual word has few enough rows in a minute for one task.
    tallied = running_count(words, ["word"], order, F.date_trunc("minute", "ts"), name="running")
    return tallied.select("topic_partition", "topic_offset", "token_index", "word", "running")


def long_word_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent long words; ties by word in code-point order."""
    counts = long_word_counts(spark, data_dir)
    top = top_k(counts, [F.col("word_count").desc(), F.col("word")], k)
    return top.select(F.col("rank_no").cast("int"), "word", "word_count")


def long_word_top_k_approx(spark: SparkSession, data_dir: str, k: int = 100,
                           counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """The k most frequent long words from a bounded-memory heavy-hitter summary."""
    summary = frequent_items(long_words(spark, data_dir), "word", counters)
    top = top_k(summary, [F.col("estimate").desc(), F.col("item")], k)
    return top.select(F.col("rank_no").cast("int"), F.col("item").alias("word"),
                      F.col("estimate").alias("count_estimate"))


def distinct_long_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct long words (mergeable HyperLogLog sketch)."""
    return long_words(spark, data_dir).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", HLL_LG_CONFIG_K)).cast("double")
        .alias("distinct_words"))


def word_counts_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-word counts per source feed (record key); a null key is its own feed."""
    return long_words(spark, data_dir).groupBy("record_key", "word").agg(
        F.count(F.lit(1)).alias("word_count"))


def new_long_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted long words unknown to the restored word store, with first appearance."""
    words = long_words(spark, data_dir).groupBy("word").agg(
        F.count(F.lit(1)).alias("word_count"), F.min("ts").alias("first_ts"))
    known = word_store_restore(spark, data_dir).select("word")
    return words.join(known, "word", "left_anti")


def feed_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source feed: lines, null and wordless lines, tokens, long words, longest line."""
    records = line_records(read_table(spark, data_dir, TEXT_LINES))
    toks = tokens(F.col("payload"))
    per_line = records.select(
        "record_key", F.col("payload").isNull().alias("_null"),
        F.coalesce(F.size(toks), F.lit(0)).alias("_tokens"),
        F.coalesce(F.size(long_tokens(toks)), F.lit(0)).alias("_long"))
    return per_line.groupBy("record_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_null")).alias("null_values"),
        F.count_if(~F.col("_null") & (F.col("_tokens") == 0)).alias("no_tokens"),
        F.sum("_tokens").cast("bigint").alias("tokens"),
        F.sum("_long").cast("bigint").alias("long_words"),
        F.max("_tokens").cast("bigint").alias("max_tokens"))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts (with at least one token) sent in two or more records."""
    records = line_records(read_table(spark, data_dir, TEXT_LINES), with_text_only=True)
    worded = records.where(F.size(tokens(F.col("payload"))) > 0)
    return (worded.groupBy("payload").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("record_key").alias("keys"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .where(F.col("records") >= 2))


def trending_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` long words of each day that rose most above their share of all days before.

    ``expected`` is how often a word would have come at its earlier share. The rise is compared
    as a whole number (both sides times all earlier rows), so rounding decides no rank. Later
    days never change the rows of a day.
    """
    daily = (long_words(spark, data_dir).groupBy(utc_date(F.col("ts")).alias("day"), "word")
             .agg(F.count("*").alias("word_count")))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (daily.groupBy("day").agg(F.sum("word_count").alias("_rows"))
            .withColumn("_rows_before", F.sum("_rows").over(earlier)))
    of_word = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    counted = (daily.withColumn("_before", F.coalesce(F.sum("word_count").over(of_word), F.lit(0)))
               .join(days.where("_rows_before > 0"), "day"))
    exact = {name: F.col(name).cast("decimal(18,0)") for name in ("word_count", "_before", "_rows", "_rows_before")}
    share = exact["_rows"] * exact["_before"]
    risen = counted.withColumns({
        "_rise": exact["word_count"] * exact["_rows_before"] - share,
        "expected": share.cast("double") / F.col("_rows_before").cast("double")}).where("_rise > 0")
    order = Window.partitionBy("day").orderBy(F.desc("_rise"), "word")
    return (risen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("day", "rank", "word", "word_count", "expected"))
