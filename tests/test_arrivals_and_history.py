"""Jobs in which contacts change around quotes, on written-out rows; all names and numbers are made up."""

import os

from pyspark.sql import functions as F

from keyline.plans import arrivals, history, leads, outputs, releases, replay
from keyline.sources.kafka import from_kafka
from keyline.sources.topics import QUOTE_EVENTS, TOPIC_SCHEMAS, as_changelog, read_topic, table_path
from tests.builders import at, contact, folder, quote, record, write_topics


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_lost_quotes_are_sent_with_the_next_contact(spark, scratch_dir):
    versions = [record(1, at(10), "a", contact("A", "First", "1")), record(2, at(20), "a", None),
                # At 30 the contact comes and goes again: nobody sees it.
                record(3, at(30), "a", contact("A", "Gone", "2")), record(4, at(30), "a", None),
                record(5, at(40), "a", contact("A", "Back", "3")), record(6, at(50), "a", contact("A", "Later", "4")),
                record(7, at(5), "b", None)]
    asked = [(1, 3, "a"), (2, 10, "a"), (3, 20, "a"), (4, 29.5, "a"), (5, 45, "a"), (6, 6, "b"), (7, 1, None), (8, 3, "a")]
    d = write_topics(spark, folder(scratch_dir, "lost"), {
        "contact_changelog": versions,
        "quote_events": [record(o, at(t), f"q{o}", quote(f"q{o}", "r", user, 1)) for o, t, user in asked]})
    found = rows(arrivals.leads_recovered(spark, d), "topic_offset", "contactDetails.name", "contact_offset", "matched_at", "waited_ms")
    assert found == [(1, "First", 1, at(10), 7000), (3, "Back", 5, at(40), 20000), (4, "Back", 5, at(40), 10500),
                     (8, "First", 1, at(10), 7000)]
    assert not {r[0] for r in found} & {r.topic_offset for r in leads.leads_enriched_live(spark, d).collect()}


def test_arrival_follows_the_log_and_not_the_clock(spark, scratch_dir):
    versions = [record(1, at(10), "a", contact("A", "First", "1")), record(2, at(3), "a", contact("A", "Late", "2")),
                record(1, at(50), "z", "broken", partition=1), record(2, at(4), "b", contact("B", "Behind", "5"), partition=1)]
    # The null payload at 60 holds up the quote behind it.
    asked = [record(1, at(5), "q1", quote("q1", "r", "a", 1)), record(2, at(12), "q2", quote("q2", "r", "a", 1)),
             record(3, at(20), "q3", quote("q3", "r", "b", 1)), record(4, at(60), "n", None), record(5, at(20), "q5", quote("q5", "r", "b", 1))]
    d = write_topics(spark, folder(scratch_dir, "order"), {"contact_changelog": versions, "quote_events": asked})
    found = arrivals.leads_enriched_live_stream_order(spark, d)
    assert rows(found, "topic_offset", "contactDetails.name", "arrived_at") == [(2, "Late", at(12)), (5, "Behind", at(60))]


def lead_topics():
    users = ["1", "2", "1", "1", "3", "1", "2", "9", "1", "4", "1"]
    times = [0, 5, 20.5, 50.9, 51, 51, 55, 60, 70, 100, 300]
    return {"contact_changelog": [record(i, at(-100), u, contact(u, f"name {u}", None)) for i, u in enumerate("1234")],
            "quote_events": [record(i, at(t), f"q{i}", quote(f"q{i}", f"r{i}", u, i)) for i, (t, u) in enumerate(zip(times, users))]}


def test_store_changes_and_delay_curve(spark, scratch_dir):
    d = write_topics(spark, folder(scratch_dir, "changes"), lead_topics())
    changes = releases.request_store_changes(spark, d)
    read = releases.read_requests(changes.withColumn("record_key", F.struct("record_key", "change_no", "ts")))
    own = read.where("record_key.record_key = '1'").orderBy("record_key.change_no")
    assert [(r.record_key.change_no, r.record_key.ts, r.deduplicatedNumber, r.forwarded, r.reference) for r in own.collect()] == [
        (1, at(0), 0, False, "r0"), (2, at(20.5), 1, False, "r0"), (3, at(50.9), 2, False, "r0"), (4, at(51), 2, True, "r0"),
        (5, at(51), 3, True, "r0"), (6, at(70), 4, True, "r0"), (7, at(300), 5, True, "r0")]
    assert changes.count() == leads.matched_requests(spark, d).count() + 4
    assert [tuple(r) for r in releases.release_delay_curve(spark, d).orderBy("delay_seconds").collect()] == [
        (0, 0, 0), (20, 1, 1), (50, 3, 2), (51, 4, 2), (70, 5, 2), (300, 6, 2)]
    assert {r.matches for r in releases.contact_requests_roundtrip(spark, d).collect()} == {True}


def test_a_run_restored_at_any_moment_releases_the_rest(spark, scratch_dir):
    topics = lead_topics()
    d = write_topics(spark, folder(scratch_dir, "whole"), topics)
    columns = ["userId", "reference", "deduplicatedNumber", "scheduledAt", "released_at"]
    whole = rows(leads.leads_scheduled(spark, d), *columns)
    for seconds in (10, 51, 58, 120):
        rest = write_topics(spark, folder(scratch_dir, f"rest{seconds}"), {
            **topics, "quote_events": [r for r in topics["quote_events"] if r["ts"] > at(seconds)]})
        kept = releases.request_store_changes(spark, d).where(F.col("ts") <= F.lit(at(seconds)))
        as_changelog(kept, "change_no").write.mode("append").parquet(table_path(rest, "request_store_changelog"))
        resumed = leads.leads_scheduled_resume(spark, rest, restart=f"{at(seconds).isoformat()}Z")
        assert rows(resumed, *columns) == [r for r in whole if r[-1] > at(seconds)]


def test_store_writers_can_be_read_as_topics(spark, data_dir, scratch_dir):
    changes, updates = (os.path.join(scratch_dir, name, "request_store_changelog.parquet") for name in ("changes", "updates"))
    outputs.write_request_store_changes(spark, data_dir, changes)
    stored = leads.restore_request_store(spark, os.path.dirname(changes))
    columns = ["userId", "reference", "deduplicatedNumber", "forwarded"]
    assert rows(stored, *columns) == rows(leads.leads_scheduled_state(spark, data_dir), *columns)
    sent = outputs.write_release_updates(spark, data_dir, "2026-03-02T00:00:00Z", updates)
    assert read_topic(spark, updates, "request_store_changelog").count() == sent
    assert leads.restore_request_store(spark, os.path.dirname(updates)).where("forwarded").count() == sent


def test_contact_history_is_extended_and_survives_a_crash(spark, scratch_dir):
    first = [record(1, at(0), "a", contact("a", "Ann", "1")), record(2, at(10), "a", contact("a", "Ann", "1")),
             record(3, at(20), "a", None), record(4, at(5), "b", contact("b", "Bo", None))]
    later = [record(5, at(30), "a", contact("a", "Ann", "1")), record(6, at(15), "a", contact("a", "Anna", "1")),
             record(7, at(5), "b", None), record(8, at(1), "c", contact("c", None, None))]
    path, d = os.path.join(scratch_dir, "history"), folder(scratch_dir, "contacts")
    write_topics(spark, d, {"contact_changelog": first})
    assert history.extend_contact_history(spark, d, path) == 2
    dates = ("record_key", "name", "valid_from", "valid_to")
    assert rows(history.read_contact_history(spark, path), *dates) == [("a", "Ann", at(0), at(20)), ("b", "Bo", at(5), None)]
    assert history.extend_contact_history(spark, d, path) == 0
    write_topics(spark, d, {"contact_changelog": first + later})
    # What a crashed run leaves behind: periods without marks.
    spark.createDataFrame([("a", "x", at(1))], "record_key string, name string, valid_from timestamp").write.parquet(
        f"{path}/periods/run=00000001")
    assert history.extend_contact_history(spark, d, path) == 3
    stored = history.read_contact_history(spark, path)
    assert rows(stored, *dates) == [("a", "Ann", at(0), at(15)), ("a", "Ann", at(30), None), ("a", "Anna", at(15), at(20)),
                                    ("c", None, at(1), None)]
    assert rows(stored, *stored.columns) == rows(history.contact_periods(spark, d), *stored.columns)


def test_erased_details_are_in_no_file(spark, scratch_dir):
    versions = [record(1, at(0), "a", contact("a", "Secret Ann", "1")), record(2, at(20), "a", None),
                record(3, at(30), "a", contact("a", "New Ann", "1")), record(4, at(0), "b", contact("b", "Bo", "2"))]
    asked = [record(i, at(t), "q", quote("q", "r", u, 1)) for i, (t, u) in enumerate([(5, "a"), (35, "a"), (5, "b")])]
    d = write_topics(spark, folder(scratch_dir, "erase"), {"contact_changelog": versions, "quote_events": asked})
    published, once, twice = (os.path.join(scratch_dir, name) for name in ("published", "once", "twice"))
    members = [F.col(c) for c in ("userId", "quotesNumber", "reference", "contactDetails")]
    leads.encode_requests(leads.leads_enriched_live(spark, d), members).select(
        "topic_partition", "topic_offset", "record_key", "payload").write.parquet(published)
    assert history.write_without_erased(spark, d, published, once) == 1
    payloads = [r.payload for r in spark.read.parquet(once).orderBy("topic_offset").collect()]
    assert ["Ann" in p for p in payloads] == [False, True, False] and "contactDetails" not in payloads[0] and "Bo" in payloads[2]
    assert history.write_without_erased(spark, d, once, twice) == 0


def test_replayed_records_come_back_as_captured(spark, scratch_dir):
    asked = [record(5, at(1), "k", "", headers=[("a", "é"), ("a", None)]), record(3, at(2), None, None), record(9, at(0), "", "{broken")]
    d = write_topics(spark, folder(scratch_dir, "replay"), {"quote_events": asked + asked[:1], "text_lines": [record(1, at(0), None, "line")]})
    replayed = replay.topic_replay(spark, d)
    assert rows(replayed.where("topic <> 'quotes_created'"), "topic", "value", "headers") == [("TextLinesTopic", b"line", [])]
    sent = replay.in_log_order(replayed).where("topic = 'quotes_created'").collect()
    assert [r.value for r in sent] == [None, b"", b"{broken"]  # by offset
    # A broker gives new offsets; the time is taken from the records here.
    source = replayed.where("topic = 'quotes_created'").select(
        "key", "value", F.col("topic_partition").alias("partition"), F.col("source_offset").alias("offset"),
        F.col("ts").alias("timestamp"), "headers")
    names = TOPIC_SCHEMAS[QUOTE_EVENTS].names
    assert rows(from_kafka(source, TOPIC_SCHEMAS[QUOTE_EVENTS]), *names) == rows(
        read_topic(spark, table_path(d, QUOTE_EVENTS), QUOTE_EVENTS).distinct(), *names)


def test_topics_can_have_other_names():
    path = table_path("kafka://one:9092?quote_events=quotes_created&maxOffsetsPerTrigger=10", "quote_events")
    assert path == "kafka://one:9092/quotes_created?maxOffsetsPerTrigger=10"
    assert table_path("kafka://one:9092?quote_events=quotes_created", "text_lines") == "kafka://one:9092/text_lines"
