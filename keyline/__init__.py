"""keyline: keyed event processing on Spark DataFrames.

The library turns captured topic dumps (text lines, quote events, a contact
changelog and the changelogs of two keyed stores) into the results of a small
lead-management workload: long-word extraction and counting, JSON decoding
with quarantine, changelog compaction, enrichment from a lookup table,
first-per-key deduplication with suppressed-duplicate counters and a delayed,
exactly-once release of the first request per user.

Every job is a plain ``DataFrame -> DataFrame`` function, so batch replays and
Structured Streaming applications share the same expressions.
"""

from keyline.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
