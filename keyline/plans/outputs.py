"""Writing job results as topic folders and tables.

Writers never overwrite or delete an existing target: each run writes a new
folder (``mode='errorifexists'``), so a failed run can be retried into a
fresh location and earlier outputs stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.changelog import apply_changes
from keyline.plans.contacts import (
    CONTACT_FIELDS, contact_changelog_compaction, contact_rejects, contact_snapshot_merge,
)
from keyline.plans.leads import (
    encode_requests, leads_scheduled, publish_released, release_due, restore_request_store,
)
from keyline.plans.leads import request_encode
from keyline.plans.quotes import quote_rejects
from keyline.plans.releases import request_store_changes
from keyline.sources.topics import as_changelog


def _write(df: DataFrame, path: str) -> int:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def write_quote_rejects(spark: SparkSession, data_dir: str, path: str) -> int:
    """Write rejected quote records to a quarantine folder; return how many were set aside."""
    return _write(quote_rejects(spark, data_dir), path)


def write_contact_rejects(spark: SparkSession, data_dir: str, path: str) -> int:
    """Write rejected contact records to a quarantine folder; return how many were set aside."""
    return _write(contact_rejects(spark, data_dir), path)


def write_compacted_contacts(spark: SparkSession, data_dir: str, path: str) -> int:
    """Write the compacted contact log (latest record per key) as a new topic folder."""
    return _write(contact_changelog_compaction(spark, data_dir), path)


def write_contact_requests(spark: SparkSession, data_dir: str, path: str) -> int:
    """Write enriched requests as JSON records to a contact_requests topic folder."""
    return _write(request_encode(spark, data_dir), path)


def write_released_requests(spark: SparkSession, data_dir: str, path: str) -> int:
    """Write released requests, one JSON record per user keyed by userId."""
    return _write(publish_released(leads_scheduled(spark, data_dir)), path)


def release_updates(spark: SparkSession, data_dir: str, now: str) -> DataFrame:
    """Store changelog records that upsert the requests due at ``now`` as sent."""
    due = release_due(spark, data_dir, now).where("due").select("record_key")
    store = restore_request_store(spark, data_dir).join(due, "record_key")
    members = [F.col("userId"), F.col("quotesNumber"), F.col("reference"), F.col("contactDetails"),
               F.col("deduplicatedNumber"), F.unix_millis("scheduledAt").alias("scheduledAt"),
               F.lit(True).alias("forwarded")]
    return encode_requests(store, members).select("record_key", "payload",
                                                  F.lit(now).cast("timestamp").alias("ts"))


def write_release_updates(spark: SparkSession, data_dir: str, now: str, path: str) -> int:
    """Write the requests due at ``now``, marked as sent, as a request store changelog."""
    return _write(as_changelog(release_updates(spark, data_dir, now)), path)


def write_request_store_changes(spark: SparkSession, data_dir: str, path: str) -> int:
    """Write every change of the delayed-release store as its changelog, from which a job can restart."""
    return _write(as_changelog(request_store_changes(spark, data_dir), "change_no"), path)


def merge_contact_snapshot(spark: SparkSession, data_dir: str, snapshot_path: str,
                           out_path: str) -> int:
    """Apply the contact changes since the snapshot's moment and write the new snapshot.

    ``snapshot_path`` holds the earlier table (record_key, id, name,
    telephoneNumber); the merged table is written to ``out_path``.
    """
    old = spark.read.parquet(snapshot_path).select("record_key", *CONTACT_FIELDS)
    changes = contact_snapshot_merge(spark, data_dir)
    return _write(apply_changes(old, changes, "record_key", CONTACT_FIELDS), out_path)
