"""Visits, campaigns, corrections, trends and captured ranges on written-out rows, all made up for the tests."""

import datetime as dt
import json

from keyline.operators.audit import missing_ranges
from keyline.plans import audit, corrections, marketing, releases, words
from tests.builders import at, contact, folder, quote, record, write_topics

MINUTE = 60


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def asked(*quotes):
    return [record(o, at(t), None, quote(event, "r", user, 2, **more)) for o, (t, event, user, more) in enumerate(quotes)]


def test_visits_end_with_a_pause_of_half_an_hour(spark, scratch_dir):
    d = write_topics(spark, folder(scratch_dir, "visits"), {
        "contact_changelog": [record(1, at(40 * MINUTE), "a", contact("A", "Ada", "1"))],
        "quote_events": asked((0, "e1", "a", {}), (30 * MINUTE - 0.001, "e2", "a", {}), (59 * MINUTE, "e2", "a", {}),
                              # Exactly half an hour later.
                              (89 * MINUTE, None, "a", {}), (5, "e9", "b", {}), (5, "e9", None, {}))})
    assert rows(marketing.quote_visits(spark, d), "userId", "visit_no", "started_at", "ended_at", "quotes", "events",
                "quotes_number", "requests") == [
        ("a", 1, at(0), at(59 * MINUTE), 3, 2, 6, 1), ("a", 2, at(89 * MINUTE), at(89 * MINUTE), 1, 0, 2, 1),
        ("b", 1, at(5), at(5), 1, 1, 2, 0)]


def test_users_count_for_the_first_campaign_they_name(spark, scratch_dir):
    d = write_topics(spark, folder(scratch_dir, "campaigns"), {
        "contact_changelog": [record(i, at(0), u, contact(u, "n", None)) for i, u in enumerate("ab")],
        "quote_events": asked((1, "1", "a", {"channel": "Web "}), (2, "2", "a", {"channel": "web", "meta": {"campaign": "Spring"}}),
                              (3, "3", "a", {"channel": "web", "meta": {"campaign": 1.5}}), (4, "4", "b", {"channel": ["web"], "meta": "Spring"}),
                              (5, "5", "nobody", {"meta": {"campaign": {"x": 1}}}), (6, "6", None, {"channel": " WEB", "campaign": "outside"}))})
    assert rows(marketing.campaign_report(spark, d), "campaign", "channel", "quotes", "requests", "users") == sorted([
        (None, "web", 2, 1, 0), ("Spring", "web", 1, 1, 1), ("1.5", "web", 1, 1, 0), (None, None, 2, 1, 1)], key=str)


def correction_topics(versions):
    return {"contact_changelog": versions, "quote_events": asked((10, "1", "a", {}), (35, "2", "a", {}), (5, "3", "b", {}))}


def test_changes_after_a_request_are_sent_once(spark, scratch_dir):
    versions = [record(1, at(0), "a", contact("A", "Old", "1")), record(2, at(10), "a", contact("A", "Old", "2")),
                # Another id changes no details; there and back gives two; deleted and created again gives none.
                record(3, at(20), "a", contact("B", "Old", "2")), record(4, at(30), "a", contact("A", "New", "2")),
                record(5, at(40), "a", contact("A", "Old", "2")), record(6, at(50), "a", None),
                record(7, at(60), "a", contact("A", "Old", "2")), record(8, at(6), "b", contact("B", "Late", "3")),
                record(9, at(9), "b", contact("B", "Later", "3"))]
    d = write_topics(spark, folder(scratch_dir, "some"), correction_topics(versions))
    assert rows(corrections.request_corrections(spark, d), "record_key", "ts", "contact_offset", "contactDetails.name",
                "previousDetails.name", "requests") == [("a", at(30), 4, "New", "Old", 1), ("a", at(40), 5, "Old", "New", 2)]
    sent = f"{scratch_dir}/corrections"
    for _ in range(2):
        corrections.send_corrections(spark, d, sent)
        assert spark.read.parquet(sent).count() == 2
    more = write_topics(spark, folder(scratch_dir, "more"), correction_topics(
        [*versions, record(10, at(70), "a", contact("A", None, "2"))]))
    corrections.send_corrections(spark, more, sent)
    stored = {r.ts: json.loads(r.payload) for r in spark.read.parquet(sent).collect()}
    assert len(stored) == 3
    assert stored[at(70)] == {"userId": "a", "contactDetails": {"telephoneNumber": "2"},
                              "previousDetails": {"name": "Old", "telephoneNumber": "2"}}


def test_trends_compare_a_day_with_all_before(spark, scratch_dir):
    texts = [(0, "planet planet planet forest"), (1, "planet planet forest forest forest silver"), (3, "silver")]
    d = write_topics(spark, folder(scratch_dir, "trends"), {
        "text_lines": [record(i, at(day * 86_400), None, text) for i, (day, text) in enumerate(texts)]})
    first = dt.date(2026, 3, 2)
    assert rows(words.trending_words(spark, d), "day", "rank", "word", "word_count", "expected") == [
        (first + dt.timedelta(1), 1, "forest", 3, 1.5), (first + dt.timedelta(1), 2, "silver", 1, 0.0),
        (first + dt.timedelta(3), 1, "silver", 1, 0.1)]


def test_captured_ranges_grow_with_each_capture(spark, scratch_dir):
    def capture(name, *offsets):
        return write_topics(spark, folder(scratch_dir, name), {"text_lines": [record(o, at(0), None, None) for o in offsets]})

    columns = ["topic_partition", "first_offset", "last_offset", "copies", "missing_before"]
    account = f"{scratch_dir}/account"
    # The range around offset 1,000,000 crosses two of the blocks in which ranges are merged.
    first = capture("first", 5, 6, 6, 999_999, 1_000_000, 3_000_000)
    second = capture("second", 7, 9, 5, 1_000_001, 999_998)
    assert rows(audit.extend_captured_ranges(spark, first, account), *columns) == [
        (0, 3_000_000, 3_000_000, 0, 1_999_999), (0, 5, 6, 1, None), (0, 999_999, 1_000_000, 0, 999_992)]
    # A run that a crash cut short is passed over.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{account}/run-00000001")
    extended = audit.extend_captured_ranges(spark, second, account)
    assert rows(extended, *columns) == [
        (0, 3_000_000, 3_000_000, 0, 1_999_998), (0, 5, 7, 2, None), (0, 9, 9, 0, 1), (0, 999_998, 1_000_001, 0, 999_988)]
    assert (0, 8, 8) in rows(missing_ranges(extended, ["table_name", "topic_partition"]), "topic_partition", "first_offset", "last_offset")


def test_results_do_not_decode_the_topics_again(spark, data_dir):
    assert corrections.request_corrections(spark, data_dir).inputFiles() == []
    assert releases.release_delay_curve(spark, data_dir).inputFiles() == []
