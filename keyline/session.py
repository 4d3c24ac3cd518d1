"""Session settings that the jobs are written for.

The jobs rely on Spark's own optimizer and adaptive execution rather than on
hand-placed broadcasts: adaptive query execution turns a sort-merge join into
a broadcast join only when the runtime size of a side is below
``spark.sql.adaptive.autoBroadcastJoinThreshold``, and splits skewed join
partitions (one user owning a tenth of all quotes) with the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes. Time zone UTC keeps hour and day buckets stable;
# duplicate JSON members resolve to the last one, as in the quote decoder.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_job_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings the jobs depend on, on an existing session."""
    for key, value in JOB_CONF.items():
        if key == "spark.sql.streaming.stateStore.providerClass":
            continue  # static for a running session; set at build time
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "keyline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session configured for the jobs.

    ``master`` is left to ``spark-submit`` when None. ``shuffle_partitions``
    should be sized so that one shuffle partition fits in executor memory at
    the target data size (roughly input bytes / 128 MB); adaptive execution
    coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which
    writes to this folder; on a cluster it must be shared storage (HDFS, S3,
    ...) so that lost executors do not lose checkpointed data.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running "
            "iterative jobs")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
