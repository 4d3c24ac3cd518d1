"""Quote jobs: decode the quote topic, quarantine bad records, profile the flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import json as J
from keyline.operators.decode import QUOTE_COLUMNS, accepted, classify_quotes, rejected
from keyline.operators.ranking import running_max_before
from keyline.plans.common import ensure_json_settings, millis_between, utc_date
from keyline.sources.topics import QUOTE_EVENTS, distinct_records, read_table

# Log2 of the HyperLogLog sketch size: relative standard error about 1.04 / 2**(16 / 2) = 0.4%.
HLL_LG_CONFIG_K = 16
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000
# Offsets per block of the per-partition lateness scan.
OFFSET_BLOCK = 1_000_000


def quote_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records of the quote topic."""
    return distinct_records(read_table(spark, data_dir, QUOTE_EVENTS))


def classified_quotes(spark: SparkSession, data_dir: str, fail: bool = False,
                      with_payload_only: bool = False) -> DataFrame:
    """Every distinct quote record, decoded or with its reject reason.

    ``with_payload_only`` leaves out records with a null payload before copies
    are removed, so the filter reaches the Parquet scan.
    """
    ensure_json_settings(spark)
    raw = read_table(spark, data_dir, QUOTE_EVENTS)
    if with_payload_only:
        raw = raw.where(F.col("payload").isNotNull())
    return classify_quotes(distinct_records(raw), fail=fail)


def drop_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote records without a null payload, untouched (malformed ones kept).

    The filter runs before copies are removed (copies are identical), so it
    reaches the Parquet scan.
    """
    raw = read_table(spark, data_dir, QUOTE_EVENTS).where(F.col("payload").isNotNull())
    return distinct_records(raw.select("topic_partition", "topic_offset", "ts", "record_key", "payload"))


def quote_decode(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Typed quote events; ``fail=True`` stops on the first undecodable record."""
    return accepted(classified_quotes(spark, data_dir, fail=fail, with_payload_only=True), QUOTE_COLUMNS)


def quote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote records whose payload cannot be decoded, with the reason."""
    return rejected(classified_quotes(spark, data_dir, with_payload_only=True))


def quote_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level members of quote payloads by name and JSON kind, with counts and time range."""
    ensure_json_settings(spark)
    records = distinct_records(read_table(spark, data_dir, QUOTE_EVENTS)
                               .where(F.col("payload").isNotNull())
                               .select("topic_partition", "topic_offset", "ts", "payload"))
    parsed = J.materialized(J.parse_members(records.select("ts", "payload"), "payload", {}))
    objects = parsed.where(F.col("_obj")).select("ts", "_v")
    members = objects.lateralJoin(spark.tvf.variant_explode(F.col("_v").outer()))
    return (members.select(F.col("key").alias("member_name"), J.kind(F.col("value")).alias("kind"), "ts")
            .groupBy("member_name", "kind").agg(
                F.count(F.lit(1)).alias("records"),
                F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def duplicate_quote_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered in two or more records (producer retries)."""
    quotes = quote_decode(spark, data_dir).where(F.col("eventId").isNotNull())
    return (quotes.groupBy("eventId").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("userId").alias("distinct_users"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .where(F.col("records") >= 2))


def late_quote_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose time lags behind an earlier offset of the same partition."""
    records = quote_records(spark, data_dir).select("topic_partition", "topic_offset", "ts")
    scanned = running_max_before(
        records, ["topic_partition"], "topic_offset", "ts",
        F.floor(F.col("topic_offset") / F.lit(OFFSET_BLOCK)), "max_earlier_ts")
    return (scanned.where(F.col("ts") < F.col("max_earlier_ts"))
            .select("topic_partition", "topic_offset", "ts", "max_earlier_ts",
                    millis_between(F.col("max_earlier_ts"), F.col("ts")).alias("lag_ms")))


def daily_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct quoting users per UTC day (mergeable HyperLogLog sketches).

    Per-day sketches can be kept and unioned (``hll_union_agg``) for weeks or
    months without rescanning quotes.
    """
    quotes = quote_decode(spark, data_dir).where(F.col("userId").isNotNull())
    return quotes.groupBy(utc_date(F.col("ts")).alias("quote_day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", HLL_LG_CONFIG_K)).cast("double")
        .alias("users"))


def quotes_number_quantiles_approx(spark: SparkSession, data_dir: str,
                                   qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate median, 90th and 99th percentile of quotesNumber."""
    quotes = quote_decode(spark, data_dir)
    values = quotes.agg(F.percentile_approx("quotesNumber", list(qs), QUANTILE_ACCURACY).alias("_v"))
    return values.select(F.posexplode("_v").alias("_i", "quantile_value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("quantile_value").cast("int"))
