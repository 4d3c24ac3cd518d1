"""DuckDB statements of the quote jobs, over views named after the topics."""

# Distinct quote records and their classification (accepted, rejected, null payload).
QUOTES = """
quote_raw AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j
  FROM (SELECT DISTINCT ON (topic_partition, topic_offset)
               topic_partition, topic_offset, ts, record_key, payload FROM quote_events)),
quote_parsed AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj,
         json_type(j, '$.quotesNumber') AS qt,
         json_extract_string(j, '$.quotesNumber') AS qs
  FROM quote_raw),
quote_typed AS (
  SELECT *, CASE
      WHEN NOT obj THEN NULL
      WHEN qt IS NULL OR qt = 'NULL' THEN 0
      WHEN qt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(qs AS INTEGER)
      WHEN qt = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(qs AS DOUBLE)) AS INTEGER)
      WHEN qt = 'VARCHAR' AND qs = '' THEN 0
      WHEN qt = 'VARCHAR' AND regexp_full_match(qs, '[+-]?[0-9]+') THEN TRY_CAST(qs AS INTEGER)
    END AS qn
  FROM quote_parsed),
quote_classified AS (
  SELECT *, CASE
      WHEN payload IS NULL THEN NULL
      WHEN NOT obj THEN 'malformed'
      WHEN qn IS NULL
        OR coalesce(json_type(j, '$.eventId'), '') IN ('OBJECT', 'ARRAY')
        OR coalesce(json_type(j, '$.reference'), '') IN ('OBJECT', 'ARRAY')
        OR coalesce(json_type(j, '$.userId'), '') IN ('OBJECT', 'ARRAY') THEN 'type'
    END AS reason
  FROM quote_typed),
quotes AS (
  SELECT topic_partition, topic_offset, ts, record_key,
         json_extract_string(j, '$.eventId') AS eventId,
         json_extract_string(j, '$.reference') AS reference,
         json_extract_string(j, '$.userId') AS userId,
         qn AS quotesNumber
  FROM quote_classified WHERE payload IS NOT NULL AND reason IS NULL)
"""

QUOTE_DECODE = "WITH " + QUOTES + """
SELECT * FROM quotes"""

QUOTE_REJECTS = "WITH " + QUOTES + """
SELECT topic_partition, topic_offset, ts, record_key, payload, reason
FROM quote_classified WHERE payload IS NOT NULL AND reason IS NOT NULL"""

DROP_NULL_VALUES = """
SELECT DISTINCT ON (topic_partition, topic_offset) topic_partition, topic_offset, ts, record_key, payload
FROM quote_events WHERE payload IS NOT NULL"""

DUPLICATE_QUOTE_EVENTS = "WITH " + QUOTES + """
SELECT eventId, count(*) AS records, count(DISTINCT userId) AS distinct_users,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM quotes WHERE eventId IS NOT NULL GROUP BY eventId HAVING count(*) >= 2"""

LATE_QUOTE_RECORDS = """
WITH raw AS (SELECT DISTINCT ON (topic_partition, topic_offset) topic_partition, topic_offset, ts
             FROM quote_events),
scanned AS (
  SELECT *, max(ts) OVER (PARTITION BY topic_partition ORDER BY topic_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_ts
  FROM raw)
SELECT topic_partition, topic_offset, ts, max_earlier_ts,
       (epoch_us(max_earlier_ts) - epoch_us(ts)) // 1000 AS lag_ms
FROM scanned WHERE ts < max_earlier_ts"""

QUOTE_SCHEMA_DRIFT = "WITH " + QUOTES + """,
objects AS (SELECT ts, j FROM quote_classified WHERE obj),
members AS (SELECT ts, j, unnest(json_keys(j)) AS member_name FROM objects)
SELECT member_name,
       CASE json_type(json_extract(j, '$."' || member_name || '"'))
         WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
         WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind,
       count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts
FROM members GROUP BY 1, 2"""
