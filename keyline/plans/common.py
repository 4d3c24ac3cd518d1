"""Shared helpers of the jobs: time buckets, fixed moments, session needs."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000

# The moment the keyed request store was restored (restart of the release job).
STORE_RESTART = "2026-03-02T00:00:00Z"
# The past moment used for audits of the contact table and of pending requests.
AUDIT_MOMENT = "2026-03-09T00:00:00Z"


def moment(value: str) -> Column:
    """A UTC timestamp literal, independent of the session time zone."""
    return F.lit(value).cast("timestamp")


def hour_start(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def millis_between(later: Column, earlier: Column) -> Column:
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000)).cast("bigint")


def ensure_json_settings(spark: SparkSession) -> None:
    """JSON decoding resolves a repeated member to its last value."""
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
