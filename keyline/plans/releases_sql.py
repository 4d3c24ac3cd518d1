"""DuckDB statements of the jobs on the delayed release, over views named after the topics."""

from keyline.plans.leads_sql import MATCHED, scheduled

# The payload is compared as the values it holds.
REQUEST_STORE_CHANGES = scheduled(50) + """,
events AS (
  SELECT userId, ts, 1 AS request, topic_partition, topic_offset FROM matched
  UNION ALL SELECT userId, released_at, 0, NULL, NULL FROM released),
numbered AS (
  SELECT *, row_number() OVER changes AS change_no, sum(request) OVER changes AS requests,
         bool_or(request = 0) OVER changes AS forwarded
  FROM events WINDOW changes AS (PARTITION BY userId ORDER BY ts, request, topic_partition, topic_offset
                                 ROWS UNBOUNDED PRECEDING))
SELECT n.userId AS record_key, n.change_no, n.ts, h.userId, h.quotesNumber, h.reference,
       {'name': h.name, 'telephoneNumber': h.telephoneNumber} AS contactDetails,
       CAST(n.requests - 1 AS INTEGER) AS deduplicatedNumber,
       date_trunc('millisecond', h.scheduledAt) AS scheduledAt, n.forwarded
FROM numbered n JOIN released h USING (userId)"""

RELEASE_DELAY_CURVE = MATCHED + """,
waits AS (
  SELECT m.userId, epoch_us(m.ts) // 1000000 - epoch_us(f.ts) // 1000000 AS k
  FROM matched m JOIN firsts f USING (userId)
  WHERE (m.topic_partition, m.topic_offset) <> (f.topic_partition, f.topic_offset)),
delays AS (SELECT DISTINCT k FROM waits UNION SELECT 0 FROM (SELECT 1 FROM matched LIMIT 1)),
per_delay AS (SELECT k, count(*) AS n FROM waits GROUP BY k),
per_user AS (SELECT k, count(*) AS u FROM (SELECT min(k) AS k FROM waits GROUP BY userId) GROUP BY k)
SELECT k AS delay_seconds, CAST(sum(coalesce(n, 0)) OVER (ORDER BY k) AS BIGINT) AS duplicates,
       CAST(sum(coalesce(u, 0)) OVER (ORDER BY k) AS BIGINT) AS users
FROM delays LEFT JOIN per_delay USING (k) LEFT JOIN per_user USING (k)"""

RELEASE_FORECAST = scheduled(86400) + """,
as_of AS (SELECT TIMESTAMPTZ '2026-03-09 00:00:00+00' AS moment)
SELECT to_timestamp(epoch_us(released_at) // 3600000000 * 3600) AS hour_start, count(*) AS requests,
       CAST(sum((SELECT count(*) FROM matched m WHERE m.userId = h.userId AND m.ts <= moment) - 1) AS BIGINT) AS duplicates
FROM held h, as_of WHERE ts <= moment AND released_at > moment GROUP BY 1"""
