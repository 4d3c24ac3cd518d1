"""Decoding of quote, contact and stored-request payloads, and the quarantine."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from keyline.plans import contacts, leads, quotes
from tests.builders import at, folder, record, write_topics

# Payloads made up for the test, one per decoding rule.
QUOTE_CASES = [
    ('{"eventId":"e1","reference":"r","userId":"u1","quotesNumber":3}', ("e1", "r", "u1", 3)),
    ('  {"eventId":"e2","reference":"r","userId":"u1","quotesNumber":"4"}\n', ("e2", "r", "u1", 4)),
    ('{"eventId":"e3","reference":"r","userId":"u1","quotesNumber":-2.7}', ("e3", "r", "u1", -2)),
    ('{"eventId":"e4","reference":"r","userId":"u1"}', ("e4", "r", "u1", 0)),
    ('{"eventId":"e5","reference":"r","userId":"u1","quotesNumber":null}', ("e5", "r", "u1", 0)),
    ('{"eventId":"e6","reference":"r","userId":"u1","quotesNumber":""}', ("e6", "r", "u1", 0)),
    ('{"eventId":"e7","userId":" u1 ","quotesNumber":"+5","channel":"web","meta":{"a":[1]}}',
     ("e7", None, " u1 ", 5)),
    ('{\n  "quotesNumber": 1,\n  "userId": "u2",\n  "eventId": "e8"\n}', ("e8", None, "u2", 1)),
    ('{"eventId":123,"reference":true,"userId":"u3","quotesNumber":1}', ("123", "true", "u3", 1)),
    ('{"eventId":"e9","reference":"ß ø é ✓","userId":null,"quotesNumber":1}',
     ("e9", "ß ø é ✓", None, 1)),
    ('{"eventId":"e10","reference":"r","userId":"u1","quotesNumber":1,"userId":"u4"}',
     ("e10", "r", "u4", 1)),
]
MALFORMED = ['{"eventId":"x","reference":"QR-1', "quote abc 123", "[1,2]", '"text"',
             '{"eventId":"x"} trailing', '{"a":1}{"b":2}', '{"a":1}}', "", "   "]
TYPE_ERRORS = ['{"eventId":"x","userId":"u","quotesNumber":true}',
               '{"eventId":"x","userId":"u","quotesNumber":"three"}',
               '{"eventId":"x","userId":"u","quotesNumber":"3.5"}',
               '{"eventId":"x","userId":"u","quotesNumber":3000000000}',
               '{"eventId":"x","userId":{"id":"u"},"quotesNumber":1}',
               '{"eventId":["x"],"userId":"u","quotesNumber":1}']


@pytest.fixture(scope="module")
def quote_dir(spark, tmp_path_factory):
    payloads = [p for p, _ in QUOTE_CASES] + MALFORMED + TYPE_ERRORS + [None]
    rows = [record(i, at(i), f"k{i}", p) for i, p in enumerate(payloads)]
    rows.append(dict(rows[0]))  # a repeated capture row
    return write_topics(spark, str(tmp_path_factory.mktemp("quotes")), {"quote_events": rows})


def test_accepted_quotes(spark, quote_dir):
    got = {r.topic_offset: (r.eventId, r.reference, r.userId, r.quotesNumber)
           for r in quotes.quote_decode(spark, quote_dir).collect()}
    assert got == {i: expected for i, (_, expected) in enumerate(QUOTE_CASES)}


def test_rejected_quotes_with_reason(spark, quote_dir):
    got = {r.payload: r.reason for r in quotes.quote_rejects(spark, quote_dir).collect()}
    assert got == {**{p: "malformed" for p in MALFORMED}, **{p: "type" for p in TYPE_ERRORS}}


def test_decode_law(spark, quote_dir):
    decoded = quotes.quote_decode(spark, quote_dir).count()
    rejected = quotes.quote_rejects(spark, quote_dir).count()
    assert decoded + rejected + 1 == len(QUOTE_CASES) + len(MALFORMED) + len(TYPE_ERRORS) + 1
    assert quotes.drop_null_values(spark, quote_dir).count() == decoded + rejected


def test_fail_on_request(spark, quote_dir):
    with pytest.raises((PySparkException, Py4JJavaError)):
        quotes.quote_decode(spark, quote_dir, fail=True).collect()


def test_schema_drift_counts_kinds(spark, quote_dir):
    got = {(r.member_name, r.kind): r.records for r in quotes.quote_schema_drift(spark, quote_dir).collect()}
    assert got[("quotesNumber", "string")] == 5
    assert got[("eventId", "number")] == 1
    assert got[("meta", "object")] == 1
    assert got[("userId", "object")] == 1
    assert ("a", "number") not in got


def test_contact_versions_and_rejects(spark, scratch_dir):
    rows = [
        record(1, at(1), "1", '{"id":"1","name":" Anna ","telephoneNumber":"+49 1"}'),
        record(2, at(2), "2", None),
        record(3, at(3), "3", '{"id":"3","name":{"first":"x"}}'),
        record(4, at(4), "4", '{"id":"4","name":"Bo'),
        record(5, at(5), "5", '{"id":5,"name":null,"updatedBy":"x","consent":{"sms":true}}'),
    ]
    d = write_topics(spark, folder(scratch_dir, "contacts"), {"contact_changelog": rows})
    got = {r.record_key: (r.deleted, r.id, r.name, r.telephoneNumber)
           for r in contacts.contact_decode(spark, d).collect()}
    assert got == {"1": (False, "1", " Anna ", "+49 1"), "2": (True, None, None, None),
                   "5": (False, "5", None, None)}
    rejects = {r.record_key: r.reason for r in contacts.contact_rejects(spark, d).collect()}
    assert rejects == {"3": "type", "4": "malformed"}


def test_stored_requests_of_three_releases(spark, scratch_dir):
    old = '{"userId":"u1","quotesNumber":2,"reference":"r1","contactDetails":{"name":"A","telephoneNumber":"1"}}'
    middle = ('{"userId":"u2","quotesNumber":1,"reference":"r2",'
              '"contactDetails":{"name":"B","telephoneNumber":null},"deduplicatedNumber":4}')
    new = ('{"userId":"u3","quotesNumber":1,"reference":"r3","contactDetails":{"name":"C"},'
           '"deduplicatedNumber":1,"scheduledAt":1772400000000,"forwarded":false,"fresh":true}')
    rows = [record(1, at(-9), "u1", old), record(2, at(-8), "u2", middle), record(3, at(-7), "u3", new),
            record(4, at(-6), "u4", new.replace("u3", "u4")), record(5, at(-5), "u4", None),
            record(6, at(-4), "u5", '{"userId":"u5","forwarded":"yes"}')]
    d = write_topics(spark, folder(scratch_dir, "store"), {"request_store_changelog": rows})
    got = {r.record_key: (r.userId, r.quotesNumber, tuple(r.contactDetails) if r.contactDetails else None,
                          r.deduplicatedNumber, r.scheduledAt is not None, r.forwarded)
           for r in leads.request_store_decode(spark, d).collect()}
    assert got == {"u1": ("u1", 2, ("A", "1"), 0, False, False),
                   "u2": ("u2", 1, ("B", None), 4, False, False),
                   "u3": ("u3", 1, ("C", None), 1, True, False)}


def test_only_json_white_space_may_follow_an_object_or_number(spark):
    from keyline.functions.json import is_single_object

    rows = spark.createDataFrame([('{"a": 1} \n', True), ('{"a": 1}\u0085', False), ('{"a": 1} ', False)],
                                 "payload string, single boolean")
    found = rows.select("single", is_single_object(F.col("payload"), F.try_parse_json("payload")).alias("found"))
    assert all(r.single == bool(r.found) for r in found.collect())


def test_numbers_keep_their_spelling(spark, scratch_dir):
    long_id = "9" * 47
    payloads = ['{"eventId":1.50,"userId":1e3,"reference":%s}' % long_id,
                '{"meta":{"eventId":7.0},"eventId" : -7.00,"userId":"\\"userId\\":5","reference":true}',
                '{"eventId":1.0,"eventId":1.00,"reference":{"eventId":1}}',
                '{"eventId":2,"eventId":3.10}']
    d = write_topics(spark, folder(scratch_dir, "numbers"), {
        "quote_events": [record(i, at(i), "k", p) for i, p in enumerate(payloads)]})
    got = {r.topic_offset: (r.eventId, r.userId, r.reference) for r in quotes.quote_decode(spark, d).collect()}
    assert got == {0: ("1.50", "1e3", long_id), 1: ("-7.00", '"userId":5', "true"), 3: ("3.10", None, None)}


def test_long_ids_of_nested_objects_are_not_taken_for_the_users(spark, scratch_dir):
    own, nested = "12345678901234567890", "12345678901234567891"
    payloads = ['{"userId":%s,"meta":{"userId":%s}}' % (own, nested),
                '{"meta":[{"userId":%s}, "}"],"userId":%s,"more":{"a":{"userId":%s}}}' % (nested, own, nested)]
    d = write_topics(spark, folder(scratch_dir, "nested"), {
        "quote_events": [record(i, at(i), "k", p) for i, p in enumerate(payloads)],
        "request_store_changelog": [record(0, at(0), "u", '{"userId":1,"name":9.0,"contactDetails":{"telephoneNumber":1.50,'
                                                          '"x":{"name":7.0},"name":1.0},"y":{"telephoneNumber":1.500}}')]})
    assert {r.userId for r in quotes.quote_decode(spark, d).collect()} == {own}
    assert tuple(leads.request_store_decode(spark, d).first().contactDetails) == ("1.0", "1.50")
