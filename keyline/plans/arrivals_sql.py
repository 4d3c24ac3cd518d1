"""DuckDB statements of the jobs on arriving contacts, over views named after the topics."""

from keyline.plans.contacts_sql import CONTACTS
from keyline.plans.leads_sql import LIVE
from keyline.plans.quotes_sql import QUOTES

LEADS_ENRICHED_LIVE_STREAM_ORDER = "WITH " + QUOTES + "," + CONTACTS + """,
quote_arrivals AS (
  SELECT topic_partition, topic_offset,
         max(ts) OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS arrived_at
  FROM quote_raw),
contact_arrivals AS (
  SELECT topic_partition, topic_offset,
         max(ts) OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS arrived_at
  FROM contact_raw),
arrived_quotes AS (SELECT * FROM quotes JOIN quote_arrivals USING (topic_partition, topic_offset)),
arrived_versions AS (SELECT * FROM contact_versions JOIN contact_arrivals USING (topic_partition, topic_offset)),
live AS (
  SELECT q.*, v.deleted, v.id, v.name, v.telephoneNumber, v.topic_offset AS contact_offset
  FROM arrived_quotes q JOIN arrived_versions v ON v.record_key = q.userId AND v.arrived_at <= q.arrived_at
  QUALIFY row_number() OVER (PARTITION BY q.topic_partition, q.topic_offset
                             ORDER BY v.arrived_at DESC, v.topic_partition DESC, v.topic_offset DESC) = 1)
SELECT topic_partition, topic_offset, record_key, id AS userId, quotesNumber, reference,
       {'name': name, 'telephoneNumber': telephoneNumber} AS contactDetails, contact_offset, arrived_at
FROM live WHERE NOT deleted"""

LEADS_RECOVERED = LIVE + """,
moments AS (SELECT DISTINCT record_key, ts AS moment FROM contact_versions),
states AS (
  SELECT m.moment, v.*
  FROM moments m JOIN contact_versions v ON v.record_key = m.record_key AND v.ts <= m.moment
  QUALIFY row_number() OVER (PARTITION BY m.record_key, m.moment ORDER BY v.topic_offset DESC) = 1),
missed AS (
  SELECT q.* FROM quotes q LEFT JOIN live l USING (topic_partition, topic_offset)
  WHERE q.userId IS NOT NULL AND coalesce(l.deleted, true))
SELECT q.topic_partition, q.topic_offset, q.record_key, s.id AS userId, q.quotesNumber, q.reference,
       {'name': s.name, 'telephoneNumber': s.telephoneNumber} AS contactDetails,
       s.topic_offset AS contact_offset, s.moment AS matched_at,
       (epoch_us(s.moment) - epoch_us(q.ts)) // 1000 AS waited_ms
FROM missed q JOIN states s ON s.record_key = q.userId AND s.moment > q.ts AND NOT s.deleted
QUALIFY row_number() OVER (PARTITION BY q.topic_partition, q.topic_offset ORDER BY s.moment) = 1"""
