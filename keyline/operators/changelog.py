"""Changelogs read as tables: the latest record per key wins, null deletes.

The latest record of a key is the one with the highest offset when all of the
key's records share one topic partition (offsets order a partition), and
otherwise the last by ``(ts, topic_partition, topic_offset)``. Both choices are
computed with ``max_by`` in one aggregation, which Spark runs in two phases:
a key with millions of versions is reduced on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.sources.topics import seq_col


def latest_per_key(df: DataFrame, key: str = "record_key") -> DataFrame:
    """One row per key: the key's latest record, all columns kept."""
    cols = [c for c in df.columns]
    row = F.struct(*[F.col(c) for c in cols])
    agg = df.groupBy(key).agg(
        F.min("topic_partition").alias("_pmin"),
        F.max("topic_partition").alias("_pmax"),
        F.max_by(row, F.col("topic_offset")).alias("_by_offset"),
        F.max_by(row, seq_col()).alias("_by_seq"),
    )
    latest = F.when(F.col("_pmin") == F.col("_pmax"), F.col("_by_offset")).otherwise(F.col("_by_seq"))
    return agg.select(latest.alias("_r")).select(*[F.col("_r")[c].alias(c) for c in cols])


def changelog_table(versions: DataFrame, key: str = "record_key",
                    deleted: str = "deleted") -> DataFrame:
    """Current table of a decoded changelog: latest version per key, deletes dropped."""
    return latest_per_key(versions, key).where(~F.col(deleted)).drop(deleted)


def as_of(versions: DataFrame, moment, ts: str = "ts") -> DataFrame:
    """Only the versions written at or before ``moment`` (a timestamp literal or column)."""
    return versions.where(F.col(ts) <= F.lit(moment).cast("timestamp"))


def snapshot_changes(old: DataFrame, new: DataFrame, key: str,
                     value_cols: list[str]) -> DataFrame:
    """Rows that turn table ``old`` into table ``new``: insert, update, delete.

    Values compare null-safely. Unchanged keys give no row; for a delete the
    values are null.
    """
    o = old.select(F.col(key), F.struct(*value_cols).alias("_old"))
    n = new.select(F.col(key), F.struct(*value_cols).alias("_new"))
    joined = o.join(n, key, "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("insert"))
        .when(F.col("_new").isNull(), F.lit("delete"))
        .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("update"))
    )
    return (joined.withColumn("change_type", change)
            .where(F.col("change_type").isNotNull())
            .select(key, "change_type", *[F.col("_new")[c].alias(c) for c in value_cols]))


def apply_changes(old: DataFrame, changes: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Apply insert/update/delete rows to a snapshot table (a merge)."""
    kept = old.join(changes.select(key), key, "left_anti").select(key, *value_cols)
    upserts = changes.where(F.col("change_type") != "delete").select(key, *value_cols)
    return kept.unionByName(upserts)
