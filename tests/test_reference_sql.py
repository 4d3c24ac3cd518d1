"""Every job with a SQL statement of its result matches DuckDB on the sf0.01 topics."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from keyline.plans import (arrivals, arrivals_sql, audit, audit_sql, contacts, contacts_sql, corrections, corrections_sql,
                           history, history_sql, leads, leads_sql, marketing, marketing_sql, quotes, quotes_sql, releases,
                           releases_sql, words, words_sql)
from tests.compare import diff, duckdb_rows, spark_rows

TOPICS = ["text_lines", "quote_events", "contact_changelog", "request_store_changelog",
          "word_store_changelog"]



def decoded_changes(spark, path):
    """Store changes with their payload read back."""
    changes = releases.request_store_changes(spark, path)
    read = releases.read_requests(changes.withColumn("record_key", F.struct("record_key", "change_no", "ts")))
    return read.select("record_key.*", *read.columns[1:])


CASES = {
    "line_source": (words.line_source, words_sql.LINE_SOURCE),
    "tokenize": (words.tokenize, words_sql.TOKENIZE),
    "long_words": (words.long_words, words_sql.LONG_WORDS),
    "long_word_counts": (words.long_word_counts, words_sql.LONG_WORD_COUNTS),
    "long_word_top_k": (words.long_word_top_k, words_sql.LONG_WORD_TOP_K),
    "word_counts_by_feed": (words.word_counts_by_feed, words_sql.WORD_COUNTS_BY_FEED),
    "word_running_tally": (words.word_running_tally, words_sql.WORD_RUNNING_TALLY),
    "feed_line_stats": (words.feed_line_stats, words_sql.FEED_LINE_STATS),
    "duplicate_lines": (words.duplicate_lines, words_sql.DUPLICATE_LINES),
    "word_store_restore": (words.word_store_restore, words_sql.WORD_STORE_RESTORE),
    "long_word_counts_resume": (words.long_word_counts_resume, words_sql.LONG_WORD_COUNTS_RESUME),
    "new_long_words": (words.new_long_words, words_sql.NEW_LONG_WORDS),
    "contact_decode": (contacts.contact_decode, contacts_sql.CONTACT_DECODE),
    "contact_rejects": (contacts.contact_rejects, contacts_sql.CONTACT_REJECTS),
    "contact_table": (contacts.contact_table, contacts_sql.CONTACT_TABLE),
    "contact_as_of": (contacts.contact_as_of, contacts_sql.CONTACT_AS_OF),
    "contact_snapshot_merge": (contacts.contact_snapshot_merge, contacts_sql.CONTACT_SNAPSHOT_MERGE),
    "contact_changelog_compaction": (contacts.contact_changelog_compaction,
                                     contacts_sql.CONTACT_CHANGELOG_COMPACTION),
    "contact_history": (contacts.contact_history, contacts_sql.CONTACT_HISTORY),
    "contact_id_mismatch": (contacts.contact_id_mismatch, contacts_sql.CONTACT_ID_MISMATCH),
    "quote_decode": (quotes.quote_decode, quotes_sql.QUOTE_DECODE),
    "quote_rejects": (quotes.quote_rejects, quotes_sql.QUOTE_REJECTS),
    "drop_null_values": (quotes.drop_null_values, quotes_sql.DROP_NULL_VALUES),
    "duplicate_quote_events": (quotes.duplicate_quote_events, quotes_sql.DUPLICATE_QUOTE_EVENTS),
    "late_quote_records": (quotes.late_quote_records, quotes_sql.LATE_QUOTE_RECORDS),
    "quote_schema_drift": (quotes.quote_schema_drift, quotes_sql.QUOTE_SCHEMA_DRIFT),
    "leads_enriched": (leads.leads_enriched, leads_sql.LEADS_ENRICHED),
    "unmatched_quotes": (leads.unmatched_quotes, leads_sql.UNMATCHED_QUOTES),
    "leads_dedup_state": (leads.leads_dedup_state, leads_sql.LEADS_DEDUP_STATE),
    "leads_deduplicated": (leads.leads_deduplicated, leads_sql.LEADS_DEDUPLICATED),
    "leads_scheduled": (leads.leads_scheduled, leads_sql.LEADS_SCHEDULED),
    "leads_delayed_one_day": (leads.leads_delayed_one_day, leads_sql.LEADS_DELAYED_ONE_DAY),
    "leads_scheduled_state": (leads.leads_scheduled_state, leads_sql.LEADS_SCHEDULED_STATE),
    "pending_requests": (leads.pending_requests, leads_sql.PENDING_REQUESTS),
    "leads_enriched_live": (leads.leads_enriched_live, leads_sql.LEADS_ENRICHED_LIVE),
    "live_join_misses": (leads.live_join_misses, leads_sql.LIVE_JOIN_MISSES),
    "hot_users": (leads.hot_users, leads_sql.HOT_USERS),
    "user_quote_summary": (leads.user_quote_summary, leads_sql.USER_QUOTE_SUMMARY),
    "lead_funnel_summary": (leads.lead_funnel_summary, leads_sql.LEAD_FUNNEL_SUMMARY),
    "hourly_lead_volume": (leads.hourly_lead_volume, leads_sql.HOURLY_LEAD_VOLUME),
    "request_store_decode": (leads.request_store_decode, leads_sql.REQUEST_STORE_DECODE),
    "release_due": (leads.release_due, leads_sql.RELEASE_DUE),
    "leads_scheduled_resume": (leads.leads_scheduled_resume, leads_sql.LEADS_SCHEDULED_RESUME),
    "capture_audit": (audit.capture_audit, audit_sql.CAPTURE_AUDIT),
    "word_store_rejects": (words.word_store_rejects, words_sql.WORD_STORE_REJECTS),
    "request_store_rejects": (leads.request_store_rejects, leads_sql.REQUEST_STORE_REJECTS),
    "stateful_process": (leads.stateful_process, leads_sql.STATEFUL_PROCESS),
    "leads_recovered": (arrivals.leads_recovered, arrivals_sql.LEADS_RECOVERED),
    "leads_enriched_live_stream_order": (arrivals.leads_enriched_live_stream_order,
                                         arrivals_sql.LEADS_ENRICHED_LIVE_STREAM_ORDER),
    "release_forecast": (releases.release_forecast, releases_sql.RELEASE_FORECAST),
    "contact_periods": (history.contact_periods, history_sql.CONTACT_PERIODS),
    "contact_erasure": (history.contact_erasure, history_sql.CONTACT_ERASURE),
    "request_store_changes": (decoded_changes, releases_sql.REQUEST_STORE_CHANGES),
    "trending_words": (words.trending_words, words_sql.TRENDING_WORDS),
    "captured_ranges": (audit.captured_ranges, audit_sql.CAPTURED_RANGES),
    "campaign_report": (marketing.campaign_report, marketing_sql.CAMPAIGN_REPORT),
    "quote_visits": (marketing.quote_visits, marketing_sql.QUOTE_VISITS),
    "request_corrections": (corrections.request_corrections, corrections_sql.REQUEST_CORRECTIONS),
    "release_delay_curve": (releases.release_delay_curve, releases_sql.RELEASE_DELAY_CURVE),
}


FOLDERS = ["sf0.01", "odd"]


def duck(folder_path):
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TOPICS:
        path = os.path.join(folder_path, f"{name}.parquet")
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return connection


@pytest.fixture(scope="module")
def connections():
    opened = {}
    yield opened
    for connection in opened.values():
        connection.close()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, folder, spark, data_dir, connections):
    path = os.path.join(os.path.dirname(data_dir), folder)
    if folder not in connections:
        connections[folder] = duck(path)
    con = connections[folder]
    job, sql = CASES[name]
    df = job(spark, path)
    columns, expected = duckdb_rows(con, sql)
    assert df.columns == columns
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
