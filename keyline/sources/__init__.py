"""Reading and writing captured topics (Parquet folders of log records)."""

from keyline.sources.topics import (
    CONTACT_CHANGELOG, QUOTE_EVENTS, REQUEST_STORE_CHANGELOG, TEXT_LINES,
    WORD_STORE_CHANGELOG, TOPIC_SCHEMAS, distinct_records, read_table,
    read_topic, read_topic_stream, table_path, write_topic,
)

__all__ = [
    "CONTACT_CHANGELOG", "QUOTE_EVENTS", "REQUEST_STORE_CHANGELOG", "TEXT_LINES",
    "WORD_STORE_CHANGELOG", "TOPIC_SCHEMAS", "distinct_records", "read_table",
    "read_topic", "read_topic_stream", "table_path", "write_topic",
]
