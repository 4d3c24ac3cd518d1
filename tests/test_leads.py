"""Enrichment, first-request deduplication and delayed release on hand-built topics."""

import datetime as dt

from keyline.plans import contacts, leads
from tests.builders import at, contact, folder, quote, record, write_topics

# A made-up contact: the name and number are invented for the test.
CONTACT_1 = record(1, at(-3600), "1", contact("1", "Rosa", "1"))


def run(spark, scratch_dir, name, quotes_rows, contact_rows=(CONTACT_1,), store_rows=()):
    d = write_topics(spark, folder(scratch_dir, name), {
        "quote_events": list(quotes_rows), "contact_changelog": list(contact_rows),
        "request_store_changelog": list(store_rows)})
    return d


def test_one_request_per_matched_quote(spark, scratch_dir):
    d = run(spark, scratch_dir, "e3", [record(10, at(0), "xx", quote("xx", "ref1", "1", 1))])
    rows = leads.leads_enriched(spark, d).collect()
    assert [(r.record_key, r.userId, r.quotesNumber, r.reference, tuple(r.contactDetails))
            for r in rows] == [("xx", "1", 1, "ref1", ("Rosa", "1"))]
    payloads = [r.payload for r in leads.request_encode(spark, d).collect()]
    assert payloads == ['{"userId":"1","quotesNumber":1,"reference":"ref1",'
                        '"contactDetails":{"name":"Rosa","telephoneNumber":"1"}}']


def test_first_request_kept_and_counter_in_state(spark, scratch_dir):
    d = run(spark, scratch_dir, "e4", [record(10, at(0), "xx1", quote("xx1", "ref1", "1", 1)),
                                       record(11, at(1), "xx2", quote("xx2", "ref2", "1", 3))])
    emitted = leads.leads_deduplicated(spark, d).collect()
    assert [(r.record_key, r.userId, r.reference, r.deduplicatedNumber) for r in emitted] == [
        ("xx1", "1", "ref1", 0)]
    state = leads.leads_dedup_state(spark, d).collect()
    assert [(r.record_key, r.reference, r.deduplicatedNumber) for r in state] == [("xx1", "ref1", 1)]


def test_delayed_release_counts_duplicates_seen_while_waiting(spark, scratch_dir):
    d = run(spark, scratch_dir, "e5", [record(10, at(0.25), "xx1", quote("xx1", "ref1", "1", 1)),
                                       record(11, at(11), "xx2", quote("xx2", "ref2", "1", 3)),
                                       record(12, at(49), "xx3", quote("xx3", "ref3", "1", 2)),
                                       record(13, at(200), "xx4", quote("xx4", "ref4", "1", 2))])
    rows = leads.leads_scheduled(spark, d).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.record_key, r.userId, r.reference, r.forwarded) == ("1", "1", "ref1", True)
    assert r.scheduledAt == at(50.25)
    assert r.released_at == at(51)
    assert r.deduplicatedNumber == 2
    state = leads.leads_scheduled_state(spark, d).collect()[0]
    assert (state.deduplicatedNumber, state.after_release) == (3, 1)
    one_day = leads.leads_delayed_one_day(spark, d).collect()[0]
    assert (one_day.deduplicatedNumber, one_day.released_at) == (3, at(86401))
    published = leads.leads_scheduled_publish(spark, d).collect()[0]
    assert published.record_key == "1" and published.ts == at(51)
    assert '"deduplicatedNumber":2' in published.payload and '"forwarded":true' in published.payload


def test_deadline_on_a_whole_second_releases_at_the_next_tick(spark, scratch_dir):
    d = run(spark, scratch_dir, "tick", [record(10, at(0), "a", quote("a", "r", "1", 1)),
                                         record(11, at(50.999), "b", quote("b", "r", "1", 1)),
                                         record(12, at(51), "c", quote("c", "r", "1", 1))])
    r = leads.leads_scheduled(spark, d).collect()[0]
    assert (r.released_at, r.deduplicatedNumber) == (at(51), 1)


def test_unmatched_quotes_do_not_claim_the_user(spark, scratch_dir):
    contacts_rows = [record(1, at(5), "1", contact("1", "Rosa", "1"))]
    d = run(spark, scratch_dir, "race",
            [record(10, at(0), "q0", quote("q0", "r0", "1", 1)),
             record(11, at(10), "q1", quote("q1", "r1", "1", 1)),
             record(12, at(11), "q2", quote("q2", "r2", None, 1)),
             record(13, at(12), "q3", quote("q3", "r3", "2", 1))], contacts_rows)
    live = leads.leads_enriched_live(spark, d).collect()
    assert [(r.record_key, r.contact_offset) for r in live] == [("q1", 1)]
    misses = {r.topic_offset: r.reason for r in leads.live_join_misses(spark, d).collect()}
    assert misses == {10: "not_yet"}
    unmatched = {r.topic_offset: r.reason for r in leads.unmatched_quotes(spark, d).collect()}
    assert unmatched == {12: "no_user", 13: "no_contact"}


def test_live_join_follows_updates_and_deletes(spark, scratch_dir):
    versions = [record(1, at(0), "1", contact("1", "First", "1")),
                record(2, at(10), "1", contact("1", "Second", "2")),
                record(3, at(20), "1", None),
                record(4, at(30), "1", contact("1", "Third", "3"))]
    qs = [record(10 + i, at(t), f"q{t}", quote(f"q{t}", "r", "1", 1)) for i, t in
          enumerate([5, 10, 15, 25, 35])]
    d = run(spark, scratch_dir, "versions", qs, versions)
    live = {r.record_key: r.contactDetails.name for r in leads.leads_enriched_live(spark, d).collect()}
    assert live == {"q5": "First", "q10": "Second", "q15": "Second", "q35": "Third"}
    misses = {r.topic_offset: r.reason for r in leads.live_join_misses(spark, d).collect()}
    assert misses == {13: "deleted"}
    table = [(r.record_key, r.name) for r in contacts.contact_table(spark, d).collect()]
    assert table == [("1", "Third")]


def test_contact_id_differs_from_its_key(spark, scratch_dir):
    d = run(spark, scratch_dir, "idmismatch", [record(10, at(0), "q", quote("q", "r", "7", 1))],
            [record(1, at(-1), "7", contact("legacy-7", "Ola", "5"))])
    assert [r.userId for r in leads.leads_enriched(spark, d).collect()] == ["legacy-7"]
    assert [r.userId for r in leads.leads_scheduled(spark, d).collect()] == ["7"]
    assert [r.record_key for r in contacts.contact_id_mismatch(spark, d).collect()] == ["7"]


def test_first_is_lowest_order_across_partitions(spark, scratch_dir):
    d = run(spark, scratch_dir, "partitions",
            [record(50, at(3), "late", quote("late", "r3", "1", 1), partition=0),
             record(7, at(1), "first", quote("first", "r1", "1", 1), partition=2),
             record(9, at(1), "tie", quote("tie", "r2", "1", 1), partition=3)])
    assert [r.record_key for r in leads.leads_deduplicated(spark, d).collect()] == ["first"]


def test_pending_at_a_moment(spark, scratch_dir):
    moment = "2026-03-02T10:00:30Z"
    d = run(spark, scratch_dir, "pending", [record(10, at(0), "a", quote("a", "r", "1", 1)),
                                            record(11, at(30), "b", quote("b", "r", "1", 1)),
                                            record(12, at(40), "c", quote("c", "r", "1", 1))])
    rows = leads.pending_requests(spark, d, as_of=moment).collect()
    assert [(r.userId, r.scheduledAt, r.waiting) for r in rows] == [("1", at(50), 1)]
    assert leads.pending_requests(spark, d, as_of="2026-03-02T10:00:51Z").count() == 0


def test_release_due_is_strict_and_skips_missing_deadlines(spark, scratch_dir):
    restart_ms = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)

    def stored(user, scheduled, forwarded):
        body = ('{"userId":"%s","quotesNumber":1,"reference":"r","deduplicatedNumber":2,'
                '"forwarded":%s%s}' % (user, "true" if forwarded else "false",
                                         "" if scheduled is None else ',"scheduledAt":%d' % scheduled))
        return body

    store = [record(1, at(-100000), "past", stored("past", restart_ms - 1, False)),
             record(2, at(-100000), "equal", stored("equal", restart_ms, False)),
             record(3, at(-100000), "none", stored("none", None, False)),
             record(4, at(-100000), "sent", stored("sent", restart_ms - 5000, True))]
    d = run(spark, scratch_dir, "due", [], (), store)
    got = {r.record_key: (r.due, r.next_forwarded) for r in leads.release_due(spark, d).collect()}
    assert got == {"past": (True, True), "equal": (False, False), "none": (False, False),
                   "sent": (False, True)}
    # On resume, unsent restored requests are released at the first tick at or
    # after the restart that is strictly after their deadline.
    resumed = {r.userId: (r.released_at, r.deduplicatedNumber, r.restored)
               for r in leads.leads_scheduled_resume(spark, d).collect()}
    restart = dt.datetime(2026, 3, 2)
    assert resumed == {"past": (restart, 2, True),
                       "equal": (restart + dt.timedelta(seconds=1), 2, True)}


def test_resume_never_reschedules_a_restored_user(spark, scratch_dir):
    store = [record(1, at(-100000), "1",
                    '{"userId":"1","quotesNumber":1,"reference":"old","deduplicatedNumber":3,'
                    '"scheduledAt":1772000000000,"forwarded":true}')]
    d = run(spark, scratch_dir, "resume", [record(10, at(0), "a", quote("a", "new", "1", 1)),
                                           record(11, at(1), "b", quote("b", "r", "2", 1))],
            [CONTACT_1, record(2, at(-10), "2", contact("2", "Eva", "9"))], store)
    got = {r.userId: (r.reference, r.restored) for r in leads.leads_scheduled_resume(spark, d).collect()}
    assert got == {"2": ("r", False)}


def test_store_after_resume_keeps_counting_and_sent_flags(spark, scratch_dir):
    store = [record(1, at(-100000), "1",
                    '{"userId":"1","quotesNumber":1,"reference":"old","deduplicatedNumber":3,'
                    '"scheduledAt":1772000000000,"forwarded":true}'),
             record(2, at(-100000), "3",
                    '{"userId":"3","quotesNumber":1,"reference":"held","deduplicatedNumber":0}')]
    d = run(spark, scratch_dir, "store_after", [record(10, at(0), "a", quote("a", "new", "1", 1)),
                                                record(11, at(1), "b", quote("b", "r", "2", 1)),
                                                record(12, at(2), "c", quote("c", "r", "2", 1)),
                                                record(13, at(3), "d", quote("d", "r", "3", 1))],
            [CONTACT_1, record(2, at(-10), "2", contact("2", "Eva", "9")),
             record(3, at(-10), "3", contact("3", "Ida", "8"))], store)
    got = {r.userId: (r.reference, r.deduplicatedNumber, r.forwarded, r.restored)
           for r in leads.request_store_after_resume(spark, d).collect()}
    assert got == {"1": ("old", 4, True, True), "2": ("r", 1, True, False),
                   "3": ("held", 1, False, True)}


def test_processing_time_replay_counts_all_other_requests(spark, scratch_dir):
    d = run(spark, scratch_dir, "wallclock", [record(10, at(0), "a", quote("a", "r1", "1", 1)),
                                              record(11, at(500), "b", quote("b", "r2", "1", 1)),
                                              record(12, at(9000), "c", quote("c", "r3", "1", 1))])
    rows = leads.leads_scheduled_wallclock(spark, d).collect()
    assert [(r.userId, r.reference, r.deduplicatedNumber) for r in rows] == [("1", "r1", 2)]
    r = rows[0]
    assert (r.forwarded, r.released_at) == (False, None) and (r.scheduledAt - at(0)).days > 0
