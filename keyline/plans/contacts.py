"""Contact jobs: decode the contact changelog and read it as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.changelog import (
    as_of, changelog_table, latest_per_key, snapshot_changes,
)
from keyline.operators.components import connected_components
from keyline.operators.decode import classify_contacts, contact_rejects as rejects_of, contact_versions
from keyline.plans.common import AUDIT_MOMENT, ensure_json_settings
from keyline.session import checkpoint_dir
from keyline.sources.topics import CONTACT_CHANGELOG, distinct_records, read_table

CONTACT_FIELDS = ["id", "name", "telephoneNumber"]
# Fewest digits a telephone number needs to link contacts.
PHONE_MIN_DIGITS = 6


def classified_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_json_settings(spark)
    return classify_contacts(distinct_records(read_table(spark, data_dir, CONTACT_CHANGELOG)))


def contact_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed contact versions and delete markers of the contact changelog."""
    return contact_versions(classified_contacts(spark, data_dir))


def contact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact records that cannot be decoded; they never change the table."""
    return rejects_of(classified_contacts(spark, data_dir))


def table_of(versions: DataFrame) -> DataFrame:
    """The contact table of decoded versions: latest per key, deleted keys absent."""
    return changelog_table(versions).select("record_key", *CONTACT_FIELDS, "ts", "topic_offset")


def contact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current contact table."""
    return table_of(contact_decode(spark, data_dir))


def contact_as_of(spark: SparkSession, data_dir: str, moment: str = AUDIT_MOMENT) -> DataFrame:
    """The contact table as it stood at ``moment``."""
    return table_of(as_of(contact_decode(spark, data_dir), moment))


def contact_snapshot_merge(spark: SparkSession, data_dir: str, moment: str = AUDIT_MOMENT) -> DataFrame:
    """Inserts, updates and deletes that turn the table at ``moment`` into the current one."""
    versions = contact_decode(spark, data_dir)
    return snapshot_changes(table_of(as_of(versions, moment)), table_of(versions),
                            "record_key", CONTACT_FIELDS)


def contact_changelog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact topic compacted: the latest record per key, payload untouched."""
    records = distinct_records(read_table(spark, data_dir, CONTACT_CHANGELOG)).select(
        "topic_partition", "topic_offset", "ts", "record_key", "payload")
    return latest_per_key(records)


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contact key: versions, deletes, rejects, time span and whether it is live."""
    classified = classified_contacts(spark, data_dir)
    per_key = classified.groupBy("record_key").agg(
        F.count_if(F.col("reason").isNull() & ~F.col("deleted")).alias("versions"),
        F.count_if(F.col("reason").isNull() & F.col("deleted")).alias("deletes"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    live = table_of(contact_versions(classified)).select("record_key", F.lit(True).alias("live"))
    return per_key.join(live, "record_key", "left").fillna({"live": False})


def contact_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contacts whose id is null or differs from their record key."""
    table = contact_table(spark, data_dir)
    return table.where(~F.col("id").eqNullSafe(F.col("record_key"))).select("record_key", "id", "name")


def normalized_phone(number) -> F.Column:
    """Digits of a number, with a leading '+' kept; null below the digit minimum."""
    digits = F.regexp_replace(number, r"[^0-9]", "")
    plus = F.when(number.rlike(r"^\s*\+"), F.lit("+")).otherwise(F.lit(""))
    return F.when(number.isNotNull() & (F.length(digits) >= PHONE_MIN_DIGITS), F.concat(plus, digits))


def linked_groups(table: DataFrame) -> DataFrame:
    """Groups of contacts linked by a shared phone or an id naming another key.

    Returns record_key, phone, group_id, group_size for groups of two or more.
    Phone links are built as a star to the smallest key of each phone, never
    as all pairs, so a number shared by thousands of users stays linear.
    """
    checkpoint_dir(table.sparkSession)
    # The edges read the nodes four times; checkpoint them once instead of
    # decoding the changelog again for every use.
    nodes = table.select("record_key", "id",
                         normalized_phone(F.col("telephoneNumber")).alias("phone")).checkpoint()
    hubs = nodes.where(F.col("phone").isNotNull()).groupBy("phone").agg(
        F.min("record_key").alias("_hub"))
    phone_edges = (nodes.join(hubs, "phone")
                   .select(F.col("record_key").alias("src"), F.col("_hub").alias("dst")))
    keys = nodes.select(F.col("record_key").alias("_target"))
    id_edges = (nodes.where(F.col("id").isNotNull() & (F.col("id") != F.col("record_key")))
                .join(keys, F.col("id") == F.col("_target"))
                .select(F.col("record_key").alias("src"), F.col("_target").alias("dst")))
    labels = connected_components(nodes.select(F.col("record_key").alias("node")),
                                  phone_edges.unionByName(id_edges))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (nodes.join(labels, nodes.record_key == labels.node)
            .join(sizes.where(F.col("group_size") >= 2), "component")
            .select("record_key", "phone", F.col("component").alias("group_id"),
                    F.col("group_size").cast("bigint")))


def phone_linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contacts grouped by shared telephone numbers and id-to-key references."""
    return linked_groups(contact_table(spark, data_dir))
