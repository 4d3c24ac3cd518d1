"""Streaming jobs give the batch result and survive restarts without duplicates."""

import os
import random

from keyline.plans import arrivals, leads, words
from keyline.sources.topics import TOPIC_SCHEMAS, table_path
from keyline.streaming.apps import start_job
from keyline.streaming.state import held_requests
from tests.builders import at, contact, quote, record, write_topics

LATENESS = "10 seconds"


def append_topic(spark, folder, name, rows):
    schema = TOPIC_SCHEMAS[name]
    cols = [f.name for f in schema.fields]
    data = [tuple(r.get(c) if c != "headers" else r.get("headers", []) for c in cols) for r in rows]
    spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(table_path(folder, name))


def run_available(spark, job, input_dir, output_dir, checkpoint_dir, **kwargs):
    for query in start_job(spark, job, input_dir, output_dir, checkpoint_dir, available_now=True,
                           lateness=LATENESS, **kwargs):
        query.awaitTermination(180)
        assert not query.isActive
        assert query.exception() is None


def line_rows():
    rng = random.Random(4)
    vocab = ["alphabet", "common", "streamed", "shortly", "tiny", "words", "longerword", "x"]
    rows = []
    for i in range(120):
        text = " ".join(rng.choice(vocab) for _ in range(rng.randrange(0, 9)))
        rows.append(record(i, at(i * 2), rng.choice(["feed-a", "feed-b", None]), text))
    return rows


def test_long_words_stream_equals_batch_across_restart(spark, scratch_dir):
    inp, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    rows = line_rows()
    append_topic(spark, inp, "text_lines", rows[:50])
    append_topic(spark, inp, "text_lines", rows[40:80])  # overlapping copies of records
    run_available(spark, "long_words", inp, out, ck)
    append_topic(spark, inp, "text_lines", rows[80:])
    run_available(spark, "long_words", inp, out, ck)
    streamed = spark.read.parquet(os.path.join(out, "long_words"))
    expected = words.long_words(spark, inp)
    cols = ["topic_partition", "topic_offset", "token_index", "record_key", "word"]
    got = sorted(map(tuple, streamed.select(*cols).collect()), key=str)
    assert got == sorted(map(tuple, expected.select(*cols).collect()), key=str)


def restored_words(spark, folder):
    return {r.word: r.word_count for r in words.word_store_restore(spark, folder).collect()}


def test_word_count_state_and_changelog(spark, scratch_dir):
    inp, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    rows = line_rows()
    append_topic(spark, inp, "text_lines", rows[:60])
    run_available(spark, "long_word_counts", inp, out, ck)
    append_topic(spark, inp, "text_lines", rows[60:])
    run_available(spark, "long_word_counts", inp, out, ck)
    expected = {r.word: r.word_count for r in words.long_word_counts(spark, inp).collect()}
    assert restored_words(spark, out) == expected
    from keyline.streaming.state import state_table
    state = state_table(spark, os.path.join(ck, "word_counts"))
    assert {r.key.word: r.value["count"] for r in state.collect()} == expected


def quote_rows():
    rng = random.Random(9)
    users = ["100"] * 5 + ["101", "102", "103", "104", "999"]
    rows = []
    t = 0.0
    for i in range(80):
        t += rng.choice([0.5, 3, 20, 45, 70])
        user = rng.choice(users)
        rows.append(record(1000 + i, at(t), f"ev{i}", quote(f"ev{i}", f"ref{i}", user, 1 + i % 3),
                           partition=i % 2))
    return rows


def contact_rows():
    # Made-up contacts with invented names and numbers.
    return [record(i, at(-100), u, contact(u, f"name {u}", f"+1 555 {u}"))
            for i, u in enumerate(["100", "101", "102", "103", "104"])]


def test_first_request_stream_equals_batch(spark, scratch_dir):
    inp, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    write_topics(spark, inp, {"contact_changelog": contact_rows()})
    rows = quote_rows()
    for chunk in (rows[:30], rows[30:55], rows[55:]):
        append_topic(spark, inp, "quote_events", chunk)
        run_available(spark, "leads_deduplicated", inp, out, ck)
    got = sorted((r.userId, r.record_key) for r in
                 spark.read.parquet(os.path.join(out, "contact_requests")).collect())
    expected = sorted((r.userId, r.record_key) for r in leads.leads_deduplicated(spark, inp).collect())
    assert got == expected


def test_delayed_release_stream_equals_batch_and_emits_once(spark, scratch_dir):
    inp, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    write_topics(spark, inp, {"contact_changelog": contact_rows()})
    rows = quote_rows()
    expected_dir = os.path.join(scratch_dir, "expected")
    write_topics(spark, expected_dir, {"contact_changelog": contact_rows(), "quote_events": rows})
    for chunk in (rows[:40], rows[40:]):
        append_topic(spark, inp, "quote_events", chunk)
        run_available(spark, "leads_scheduled", inp, out, ck, finish=chunk[-1] is rows[-1])
    run_available(spark, "leads_scheduled", inp, out, ck)  # a restart after all releases
    published = spark.read.parquet(os.path.join(out, "contact_requests")).collect()
    expected = leads.leads_scheduled_publish(spark, expected_dir).collect()
    assert sorted((r.record_key, r.payload, r.ts) for r in published) == \
        sorted((r.record_key, r.payload, r.ts) for r in expected)
    # The job's own store changelog holds the state after all input.
    columns = ["userId", "reference", "deduplicatedNumber", "forwarded"]
    store = leads.restore_request_store(spark, out).select(columns).collect()
    state = leads.leads_scheduled_state(spark, expected_dir).select(columns).collect()
    assert sorted(map(str, store)) == sorted(map(str, state))


def test_late_requests_are_released_and_late_copies_change_nothing(spark, scratch_dir):
    inp, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    write_topics(spark, inp, {"contact_changelog": contact_rows()})
    early = record(1, at(30000), "q1", quote("q1", "r", "100", 1))
    late = record(2, at(30000 - 6 * 3600), "q2", quote("q2", "r", "101", 1))
    a_day_on = record(3, at(30000 + 86400), "q3", quote("q3", "r", "102", 1))
    for chunk in ([early], [late], [a_day_on], [early, late]):
        append_topic(spark, inp, "quote_events", chunk)
        run_available(spark, "leads_scheduled", inp, out, ck, finish=chunk[0] is early and len(chunk) > 1)
        held = [tuple(r) for r in held_requests(spark, os.path.join(ck, "release")).collect()]
        if chunk == [early]:
            assert held == [("100", 0, at(30051))]
    assert held == []
    published = spark.read.parquet(os.path.join(out, "contact_requests")).select("record_key", "payload", "ts").collect()
    expected = leads.leads_scheduled_publish(spark, inp).collect()
    assert sorted(map(tuple, published)) == sorted(map(tuple, expected))
    assert len(published) == 3


def test_live_join_application_writes_each_request_once(spark, scratch_dir):
    inp, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    append_topic(spark, inp, "contact_changelog", contact_rows())
    rows = quote_rows()
    for chunk in (rows[:50], rows[40:]):
        append_topic(spark, inp, "quote_events", chunk)
        run_available(spark, "leads_enriched_live", inp, out, ck)
    got = spark.read.parquet(os.path.join(out, "contact_requests")).select("topic_partition", "topic_offset")
    expected = leads.leads_enriched_live(spark, inp).select("topic_partition", "topic_offset")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_quotes_wait_for_their_contact_across_restarts(spark, scratch_dir):
    inp, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    versions = [record(1, at(10), "1", contact("1", "First", "1")), record(2, at(20), "1", None),
                record(3, at(40), "1", contact("1", "Back", "1")), record(1, at(45), "2", contact("2", "Eva", "2"), partition=1)]
    asked = [record(i, at(t), f"q{i}", quote(f"q{i}", "r", u, 1)) for i, (t, u) in enumerate(
        [(1, "1"), (2, "1"), (12, "1"), (25, "1"), (30, "2"), (41, "1"), (42, "3")])]
    steps = [(versions[:0], asked[:2]), (versions[:2], asked[1:4]), (versions[1:], asked[4:])]
    for some_versions, some_quotes in steps:
        append_topic(spark, inp, "contact_changelog", some_versions)
        append_topic(spark, inp, "quote_events", some_quotes)
        run_available(spark, "leads_recovered", inp, out, ck)
    columns = ["topic_offset", "payload", "ts"]
    got = spark.read.parquet(os.path.join(out, "contact_requests")).select(columns)
    recovered = arrivals.leads_recovered(spark, inp).withColumnRenamed("matched_at", "ts")
    expected = leads.encode_requests(recovered, ["userId", "quotesNumber", "reference", "contactDetails"]).select(columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert got.count() == 4


def store_rows():
    def stored(user, scheduled_ms, forwarded, counter):
        sched = "" if scheduled_ms is None else ',"scheduledAt":%d' % scheduled_ms
        return ('{"userId":"%s","quotesNumber":2,"reference":"old-%s",'
                '"contactDetails":{"name":"n","telephoneNumber":"t"},"deduplicatedNumber":%d,'
                '"forwarded":%s%s}' % (user, user, counter, "true" if forwarded else "false", sched))
    restart_ms = 1772409600000  # 2026-03-02T00:00:00Z
    return [record(1, at(-50000), "100", stored("100", restart_ms - 7000, False, 2)),
            record(2, at(-50000), "101", stored("101", restart_ms - 90000, True, 5)),
            record(3, at(-50000), "102", stored("102", None, False, 1))]


def test_resumed_release_stream_equals_batch(spark, scratch_dir):
    inp, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    write_topics(spark, inp, {"contact_changelog": contact_rows(), "request_store_changelog": store_rows()})
    rows = quote_rows()
    expected_dir = os.path.join(scratch_dir, "expected")
    write_topics(spark, expected_dir, {"contact_changelog": contact_rows(), "quote_events": rows,
                                       "request_store_changelog": store_rows()})
    for chunk in (rows[:40], rows[40:]):
        append_topic(spark, inp, "quote_events", chunk)
        run_available(spark, "leads_scheduled_resume", inp, out, ck, finish=chunk[-1] is rows[-1])
    published = spark.read.parquet(os.path.join(out, "contact_requests")).collect()
    expected = leads.publish_released(leads.leads_scheduled_resume(spark, expected_dir)).collect()
    assert sorted((r.record_key, r.payload, r.ts) for r in published) == \
        sorted((r.record_key, r.payload, r.ts) for r in expected)
    assert {r.record_key for r in published} >= {"100"}
    assert "101" not in {r.record_key for r in published}
    columns = ["record_key", "reference", "deduplicatedNumber", "scheduledAt", "forwarded"]
    store = leads.restore_request_store(spark, out).select(columns).collect()
    after = leads.request_store_after_resume(spark, expected_dir).select(columns).collect()
    assert sorted(map(str, store)) == sorted(map(str, after))


def test_resumed_word_counts_add_to_restored_store(spark, scratch_dir):
    inp, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    store = [record(1, at(-100), "common", bytes([0, 0, 0, 7])),
             record(2, at(-90), "streamed", bytes([0, 0, 0, 2]))]
    write_topics(spark, inp, {"word_store_changelog": store})
    append_topic(spark, inp, "text_lines", line_rows())
    run_available(spark, "long_word_counts_resume", inp, out, ck)
    expected = {r.word: r.word_count for r in words.long_word_counts_resume(spark, inp).collect()}
    assert restored_words(spark, out) == expected


def test_word_counts_go_on_from_their_own_changelog(spark, scratch_dir):
    first, second, out, ck1, ck2 = (os.path.join(scratch_dir, p) for p in ("a", "b", "out", "ck1", "ck2"))
    rows = line_rows()
    append_topic(spark, first, "text_lines", rows[:60])
    run_available(spark, "long_word_counts", first, out, ck1)
    append_topic(spark, second, "text_lines", rows[60:90])
    run_available(spark, "long_word_counts_resume", second, out, ck2, store_dir=out)
    append_topic(spark, second, "text_lines", rows[90:])
    run_available(spark, "long_word_counts_resume", second, out, ck2, store_dir=out)
    append_topic(spark, first, "text_lines", rows[60:])
    expected = {r.word: r.word_count for r in words.long_word_counts(spark, first).collect()}
    assert restored_words(spark, out) == expected


def test_enrichment_app_writes_requests_and_quarantine(spark, scratch_dir):
    from keyline.plans import quotes as quote_jobs
    inp, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    write_topics(spark, inp, {"contact_changelog": contact_rows()})
    rows = quote_rows()
    # Deliberately broken payloads, made up for the test.
    rows += [record(5000, at(10), "bad1", '{"eventId":"x","userId":"100"'),
             record(5001, at(11), "bad2", '{"eventId":"y","userId":"100","quotesNumber":true}')]
    append_topic(spark, inp, "quote_events", rows[:50])
    run_available(spark, "leads_enriched", inp, out, ck)
    append_topic(spark, inp, "quote_events", rows[50:])
    run_available(spark, "leads_enriched", inp, out, ck)
    got = sorted(map(tuple, spark.read.parquet(os.path.join(out, "contact_requests")).collect()))
    assert got == sorted(map(tuple, leads.request_encode(spark, inp).collect()))
    rejects = {r.record_key: r.reason for r in spark.read.parquet(os.path.join(out, "quote_rejects")).collect()}
    assert rejects == {r.record_key: r.reason for r in quote_jobs.quote_rejects(spark, inp).collect()}
    assert rejects == {"bad1": "malformed", "bad2": "type"}


def test_command_line_application(spark, scratch_dir):
    import subprocess
    import sys
    inp, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    append_topic(spark, inp, "text_lines", line_rows())
    result = subprocess.run(
        [sys.executable, "-m", "keyline.streaming.apps", "long_words", "--input", inp, "--output", out,
         "--checkpoint", ck, "--available-now", "--master", "local[2]"],
        capture_output=True, text=True, timeout=600,
        env={**os.environ, "PYTHONPATH": os.environ.get("PYTHONPATH", "")})
    assert result.returncode == 0, result.stderr[-2000:]
    written = spark.read.parquet(os.path.join(out, "long_words")).count()
    assert written == words.long_words(spark, inp).count()
