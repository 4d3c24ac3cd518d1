"""Runnable streaming applications.

    python -m keyline.streaming.apps JOB --input DIR --output DIR --checkpoint DIR [options]

``--input`` is a folder holding the captured topic folders (``text_lines.parquet``,
``quote_events.parquet``, ...). New files in the topic folders are processed as
they arrive; ``--available-now`` processes what is there and stops. Each job
checkpoints its offsets and keyed state under ``--checkpoint``, so a restart
continues where it stopped and emits no record twice. SIGINT or SIGTERM stops
the queries within ``--stop-timeout`` seconds (10 by default).

``--input kafka://host:9092`` reads the topics ``text_lines``, ``quote_events``, ... from
Kafka, and ``--output kafka://host:9092`` sends requests, words and rejects there. Topics of
other names are given as options: ``kafka://host:9092?quote_events=quotes_created``. Store
changelogs are written to folders only; jobs that restart from one need a folder as output.
"""

from __future__ import annotations

import argparse
import hashlib
import os
import signal
import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyline.operators.decode import QUOTE_COLUMNS, accepted
from keyline.plans.common import STORE_RESTART
from keyline.plans.contacts import contact_table
from keyline.plans.leads import (
    encode_requests, enriched_columns, match_requests, publish_released,
)
from keyline.plans.words import count_changelog
from keyline.session import build_session
from keyline.sources.folders import exists, is_complete
from keyline.sources.kafka import is_kafka, kafka_options, to_kafka
from keyline.sources.topics import (
    CONTACT_CHANGELOG, QUOTE_EVENTS, REQUEST_STORE_CHANGELOG, TEXT_LINES, WORD_STORE_CHANGELOG,
    as_changelog, table_path,
)
from keyline.streaming import jobs

JOB_NAMES = ("long_words", "long_word_counts", "long_word_counts_resume", "leads_enriched",
             "leads_enriched_live", "leads_recovered", "leads_deduplicated", "leads_scheduled",
             "leads_scheduled_wallclock", "leads_scheduled_resume")


def _sink(df: DataFrame, path: str, checkpoint: str, name: str, available_now: bool,
          interval: str | None = None, value: str = "payload") -> StreamingQuery:
    """Append to a topic folder, or to a Kafka topic with ``value`` as the records' value."""
    if is_kafka(path):
        writer = to_kafka(df, value).writeStream.format("kafka").options(**kafka_options(path, "topic"))
    else:
        writer = df.writeStream.format("parquet").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint).queryName(name).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def _batch_sink(df: DataFrame, write_batch, checkpoint: str, name: str, available_now: bool,
                mode: str = "update", interval: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
              .queryName(name).outputMode(mode))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def batch_folder(path: str, checkpoint: str, batch_id: int) -> str:
    """The folder of one micro-batch of one stream, known by its checkpoint.

    A replayed batch overwrites its own folder, and no other stream's.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    return os.path.join(path, f"stream={stream}", f"batch_id={batch_id}")


def _begin_changelog(restored: DataFrame, path: str, checkpoint: str) -> None:
    """Start a stream's store changelog with the restored records, so that it is complete by itself.

    If a crash cut the first write short, all records are written again after it.
    """
    spark, number = restored.sparkSession, -1
    while exists(spark, batch_folder(path, checkpoint, number)):
        if is_complete(spark, batch_folder(path, checkpoint, number)):
            return
        number -= 1
    as_changelog(restored).write.parquet(batch_folder(path, checkpoint, number))


def start_job(spark: SparkSession, job: str, input_dir: str, output_dir: str, checkpoint_dir: str,
              available_now: bool = False, store_dir: str | None = None,
              lateness: str = jobs.DEFAULT_LATENESS, finish: bool = False,
              restart: str = STORE_RESTART, max_files: int | None = None) -> list[StreamingQuery]:
    """Start the queries of one streaming application and return them.

    ``finish`` runs the clock of an event-time release past every deadline, so
    that nobody stays held after the last record. ``restart`` is the moment from
    which a resumed release sends restored requests. ``max_files`` bounds the files of
    a topic that one micro-batch reads.
    """
    lines = table_path(input_dir, TEXT_LINES)
    quotes = table_path(input_dir, QUOTE_EVENTS)
    store_dir = store_dir or input_dir
    clock = os.path.join(checkpoint_dir, "clock")
    if job in ("leads_scheduled", "leads_scheduled_resume"):
        jobs.write_clock(spark, clock, finish)

    def ck(part: str) -> str:
        return os.path.join(checkpoint_dir, part)

    def out(part: str) -> str:
        return os.path.join(output_dir, part)

    if job == "long_words":
        df = jobs.long_words_stream(spark, lines, max_files_per_trigger=max_files)
        return [_sink(df, out("long_words"), ck("long_words"), job, available_now, value="word")]

    if job in ("long_word_counts", "long_word_counts_resume"):
        counts = jobs.word_counts_stream(spark, lines, max_files_per_trigger=max_files)
        target = table_path(output_dir, WORD_STORE_CHANGELOG)
        restored = None
        if job == "long_word_counts_resume":
            restored = jobs.stored_once(jobs.restored_word_counts(spark, store_dir), ck("restored"))
            _begin_changelog(count_changelog(restored, F.current_timestamp()), target, ck("word_counts"))

        def write(batch: DataFrame, batch_id: int) -> None:
            # Updated counts go back to the store changelog: restored + counted so far.
            updated = jobs.with_restored_counts(batch, restored)
            as_changelog(count_changelog(updated, F.current_timestamp())).write.mode(
                "overwrite").parquet(batch_folder(target, ck("word_counts"), batch_id))

        return [_batch_sink(counts, write, ck("word_counts"), job, available_now)]

    if job in ("leads_enriched_live", "leads_recovered"):
        recover = job == "leads_recovered"
        live = jobs.live_requests_stream(spark, quotes, table_path(input_dir, CONTACT_CHANGELOG), recover,
                                         max_files_per_trigger=max_files)
        records = jobs.live_requests_encoded(live, *([F.col("matched_at").alias("ts")] if recover else []))
        return [_sink(records, out("contact_requests"), ck("contact_requests"), job, available_now)]

    if job == "leads_enriched":
        classified = jobs.quote_stream(spark, quotes, max_files_per_trigger=max_files)
        contacts = jobs.stored_once(contact_table(spark, input_dir))
        matched = match_requests(accepted(classified, QUOTE_COLUMNS), contacts)
        members = [F.col(c) for c in ["userId", "quotesNumber", "reference", "contactDetails"]]
        requests = encode_requests(enriched_columns(matched), members).select(
            "topic_partition", "topic_offset", "record_key", "payload")
        return [_sink(requests, out("contact_requests"), ck("contact_requests"), job, available_now),
                _sink(jobs.quarantine(classified), out("quote_rejects"), ck("quote_rejects"),
                      job + "_rejects", available_now)]

    if job == "leads_deduplicated":
        matched = jobs.requests_stream(spark, quotes, input_dir, max_files_per_trigger=max_files)
        first = jobs.first_requests_stream(matched)
        members = [F.col(c) for c in ["userId", "quotesNumber", "reference", "contactDetails",
                                      "deduplicatedNumber"]]
        records = encode_requests(first, members).select("record_key", "userId", "payload")
        return [_sink(records, out("contact_requests"), ck("contact_requests"), job, available_now)]

    if job == "leads_scheduled" and is_kafka(output_dir):
        matched = jobs.requests_stream(spark, quotes, input_dir, lateness=lateness, clock_path=clock,
                                       max_files_per_trigger=max_files)
        released = jobs.released_stream(matched, clock="event")
        return [_sink(publish_released(released), out("contact_requests"), ck("contact_requests"), job,
                      available_now)]

    if job == "leads_scheduled_wallclock":
        matched = jobs.requests_stream(spark, quotes, input_dir, max_files_per_trigger=max_files)
        released = jobs.released_stream(matched, clock="processing")
        return [_sink(publish_released(released), out("contact_requests"), ck("contact_requests"), job,
                      False, interval="1 second")]

    if job in ("leads_scheduled", "leads_scheduled_resume"):
        restored = None
        if job == "leads_scheduled_resume":
            restored = jobs.stored_once(jobs.restored_store(spark, store_dir), ck("restored"))
        matched = jobs.requests_stream(spark, quotes, input_dir, lateness=lateness, clock_path=clock,
                                       max_files_per_trigger=max_files)
        changes = jobs.released_stream(matched, clock="event", restored=restored, restart=restart,
                                       changes=True)
        requests_path = out("contact_requests")
        store_path = table_path(output_dir, REQUEST_STORE_CHANGELOG)
        if restored is not None:
            _begin_changelog(publish_released(restored.withColumn("released_at", F.current_timestamp())),
                             store_path, ck("release"))

        def write(batch: DataFrame, batch_id: int) -> None:
            # Kept for both writes, so that the keyed state is processed once.
            batch.persist()
            publish_released(batch.where(F.col("released_at").isNotNull())).write.mode(
                "overwrite").parquet(batch_folder(requests_path, ck("release"), batch_id))
            jobs.request_store_changes(batch).write.mode("overwrite").parquet(
                batch_folder(store_path, ck("release"), batch_id))
            batch.unpersist()

        return [_batch_sink(changes, write, ck("release"), job, available_now, mode="append")]

    raise ValueError(f"unknown job {job!r}; expected one of {', '.join(JOB_NAMES)}")


def stop_all(queries: list[StreamingQuery], timeout_seconds: float = 10.0) -> None:
    """Stop queries, giving up waiting after ``timeout_seconds`` in total."""
    deadline = time.monotonic() + timeout_seconds
    for query in queries:
        stopper = threading.Thread(target=query.stop, daemon=True)
        stopper.start()
        stopper.join(max(0.0, deadline - time.monotonic()))


def run(queries: list[StreamingQuery], available_now: bool, stop_timeout: float) -> None:
    stop = threading.Event()
    for sig in (signal.SIGINT, signal.SIGTERM):
        signal.signal(sig, lambda *_: stop.set())
    while not stop.is_set():
        if available_now and all(not q.isActive for q in queries):
            break
        for q in queries:
            if q.exception() is not None:
                stop_all(queries, stop_timeout)
                raise RuntimeError(f"query {q.name} failed: {q.exception()}")
        stop.wait(0.5)
    stop_all(queries, stop_timeout)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    parser.add_argument("job", choices=JOB_NAMES)
    parser.add_argument("--input", required=True, help="folder of captured topic folders")
    parser.add_argument("--output", required=True, help="folder for output topic folders")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    parser.add_argument("--store", help="folder with the store changelogs to restore from")
    parser.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    parser.add_argument("--lateness", default=jobs.DEFAULT_LATENESS,
                        help="how long event-time releases wait for late records")
    parser.add_argument("--finish", action="store_true",
                        help="release every held request after the last record")
    parser.add_argument("--restart", default=STORE_RESTART,
                        help="moment from which a resumed release sends restored requests")
    parser.add_argument("--max-files", type=int, help="most files of a topic that one micro-batch reads")
    parser.add_argument("--stop-timeout", type=float, default=10.0)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"keyline-{args.job}",
                          extra={"spark.sql.streaming.stopTimeout": str(int(args.stop_timeout * 1000))})
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(os.path.join(args.checkpoint, "tables"))
    queries = start_job(spark, args.job, args.input, args.output, args.checkpoint,
                        available_now=args.available_now, store_dir=args.store, lateness=args.lateness,
                        finish=args.finish, restart=args.restart, max_files=args.max_files)
    run(queries, args.available_now, args.stop_timeout)


if __name__ == "__main__":
    main()
