"""Writers of job results."""

import os

from keyline.plans import contacts, outputs, quotes


def test_quarantine_count_and_snapshot_merge(spark, data_dir, scratch_dir):
    n = outputs.write_quote_rejects(spark, data_dir, os.path.join(scratch_dir, "rejects"))
    assert n == quotes.quote_rejects(spark, data_dir).count() > 0
    snapshot = os.path.join(scratch_dir, "snapshot")
    contacts.contact_as_of(spark, data_dir).write.parquet(snapshot)
    merged = os.path.join(scratch_dir, "merged")
    outputs.merge_contact_snapshot(spark, data_dir, snapshot, merged)
    got = sorted(map(tuple, spark.read.parquet(merged).collect()), key=str)
    expected = sorted(map(tuple, contacts.contact_table(spark, data_dir).select(
        "record_key", "id", "name", "telephoneNumber").collect()), key=str)
    assert got == expected


def test_release_updates_mark_due_requests_as_sent(spark, data_dir):
    from keyline.plans import leads
    now = "2026-03-02T00:00:00Z"
    updates = outputs.release_updates(spark, data_dir, now)
    due = leads.release_due(spark, data_dir, now).where("due").count()
    assert updates.count() == due
    assert all('"forwarded":true' in r.payload for r in updates.collect())


def test_writers_store_new_topic_folders(spark, data_dir, scratch_dir):
    import pytest
    from keyline.plans import leads
    n = outputs.write_compacted_contacts(spark, data_dir, os.path.join(scratch_dir, "compacted"))
    assert n == contacts.contact_changelog_compaction(spark, data_dir).count()
    n = outputs.write_contact_requests(spark, data_dir, os.path.join(scratch_dir, "requests"))
    assert n == leads.leads_enriched(spark, data_dir).count()
    n = outputs.write_released_requests(spark, data_dir, os.path.join(scratch_dir, "released"))
    assert n == leads.leads_scheduled(spark, data_dir).count()
    now = "2026-03-02T00:00:00Z"
    n = outputs.write_release_updates(spark, data_dir, now, os.path.join(scratch_dir, "updates"))
    assert n == leads.release_due(spark, data_dir, now).where("due").count()
    with pytest.raises(Exception):  # an existing target is never overwritten
        outputs.write_compacted_contacts(spark, data_dir, os.path.join(scratch_dir, "compacted"))
