"""Reports over small topics, with every expected row written out."""

import pytest

from keyline.plans import audit, contacts, leads, quotes, words
from tests.builders import at, contact, quote, record, write_topics

LINE = "Planet planet moon"


@pytest.fixture(scope="module")
def topics(spark, tmp_path_factory):
    """Made-up records: one user with a contact, one whose contact was deleted, and bad payloads."""
    quote_rows = [record(10, at(0), "a", quote("a", "r1", "1", 1)), record(11, at(10), "a", quote("a", "r1", "1", 2)),
                  record(12, at(3600), "b", quote("b", "r2", "1", 3)), record(13, at(20), "c", quote("c", "r3", "2", 1)),
                  record(14, at(30), "d", quote("d", "r4", None, 1)), record(16, at(40), "e", None),
                  record(17, at(50), "f", "broken")]
    return write_topics(spark, str(tmp_path_factory.mktemp("reports")), {
        "quote_events": quote_rows + [dict(quote_rows[1])],
        "contact_changelog": [record(1, at(-60), "1", contact("1", "Ana", "100")), record(2, at(-50), "2", contact("2", "Ben", "300")),
                              record(3, at(-40), "2", None), record(4, at(-30), "3", "{")],
        "text_lines": [record(1, at(1), "f1", LINE), record(2, at(2), "f1", None), record(3, at(3), "f2", LINE),
                       record(4, at(4), None, "?!"), record(5, at(5), None, "comets")],
        "word_store_changelog": [record(1, at(-9), "planet", bytes([0, 0, 0, 7]))],
        "request_store_changelog": [record(1, at(-9), "1", "{"), record(2, at(-8), "2", '{"userId":"2"}')]})


EXPECTED = [
    (words.word_counts_by_feed, [("f1", "planet", 2), ("f2", "planet", 2), (None, "comets", 1)]),
    (words.new_long_words, [("comets", 1, at(5))]),
    (words.feed_line_stats, [("f1", 2, 1, 0, 3, 2, 3), ("f2", 1, 0, 0, 3, 2, 3), (None, 2, 0, 1, 1, 1, 1)]),
    (words.duplicate_lines, [(LINE, 2, 2, at(1), at(3))]),
    (quotes.duplicate_quote_events, [("a", 2, 1, at(0), at(10))]),
    (contacts.contact_history, [("1", 1, 0, 0, at(-60), at(-60), True), ("2", 1, 1, 0, at(-50), at(-40), False),
                                ("3", 0, 0, 1, at(-30), at(-30), False)]),
    (leads.hot_users, [(1, "1", 3, 1.0)]),
    (leads.lead_funnel_summary, [(7, 1, 1, 5, 1, 1, 3, 1, 2)]),
    (leads.hourly_lead_volume, [(at(0), 4, 2, 1, 1), (at(3600), 1, 1, 0, 0)]),
    (leads.user_quote_summary, [("1", 3, 2, 6, at(0), at(3600), True), ("2", 1, 1, 1, at(20), at(20), False)]),
    (leads.request_store_rejects, [(0, 1, at(-9), "1", "{", "malformed")]),
    (audit.capture_audit, [("text_lines", 0, 5, 5, 0, 1, 5, 0, 1, 2, at(1), at(5)),
                           ("quote_events", 0, 8, 7, 1, 10, 17, 1, 1, 0, at(0), at(3600)),
                           ("contact_changelog", 0, 4, 4, 0, 1, 4, 0, 1, 0, at(-60), at(-30)),
                           ("request_store_changelog", 0, 2, 2, 0, 1, 2, 0, 0, 0, at(-9), at(-8)),
                           ("word_store_changelog", 0, 1, 1, 0, 1, 1, 0, 0, 0, at(-9), at(-9))]),
]


@pytest.mark.parametrize("report, rows", EXPECTED, ids=lambda value: getattr(value, "__name__", ""))
def test_report(spark, topics, report, rows):
    assert sorted(map(tuple, report(spark, topics).collect()), key=str) == sorted(rows, key=str)
