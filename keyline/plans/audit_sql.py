"""DuckDB statement of the capture audit, over views named after the topics."""


def _per_partition(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, topic_partition, sum(copies) AS row_count, count(*) AS records,
       sum(copies) - count(*) AS repeated_rows, min(topic_offset) AS min_offset,
       max(topic_offset) AS max_offset,
       max(topic_offset) - min(topic_offset) + 1 - count(*) AS gaps,
       count(*) FILTER (WHERE null_value) AS null_values,
       count(*) FILTER (WHERE null_key) AS null_keys, min(min_ts) AS min_ts, max(max_ts) AS max_ts
FROM (SELECT topic_partition, topic_offset, count(*) AS copies, bool_or(payload IS NULL) AS null_value,
             bool_or(record_key IS NULL) AS null_key, min(ts) AS min_ts, max(ts) AS max_ts
      FROM {table} GROUP BY topic_partition, topic_offset)
GROUP BY topic_partition"""


CAPTURE_AUDIT = "\nUNION ALL\n".join(
    _per_partition(t) for t in ("text_lines", "quote_events", "contact_changelog",
                                "request_store_changelog", "word_store_changelog"))


def _ranges(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       CAST(sum(n) - count(*) AS BIGINT) AS copies,
       min(topic_offset) - lag(max(topic_offset)) OVER (PARTITION BY topic_partition ORDER BY min(topic_offset)) - 1
         AS missing_before
FROM (SELECT topic_partition, topic_offset, count(*) AS n,
             topic_offset - row_number() OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS run
      FROM {table} GROUP BY topic_partition, topic_offset)
GROUP BY topic_partition, run"""


CAPTURED_RANGES = "\nUNION ALL\n".join(
    _ranges(t) for t in ("text_lines", "quote_events", "contact_changelog",
                         "request_store_changelog", "word_store_changelog"))
