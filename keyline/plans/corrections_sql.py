"""DuckDB statement of the corrections, over views named after the topics."""

from keyline.plans.leads_sql import LIVE

REQUEST_CORRECTIONS = LIVE + """,
moments AS (SELECT DISTINCT record_key, ts AS moment FROM contact_versions),
states AS (
  SELECT m.moment, v.*
  FROM moments m JOIN contact_versions v ON v.record_key = m.record_key AND v.ts <= m.moment
  QUALIFY row_number() OVER (PARTITION BY m.record_key, m.moment ORDER BY v.topic_offset DESC) = 1),
firsts AS (SELECT userId, min(ts) AS first_ts FROM live WHERE NOT deleted GROUP BY userId),
shown AS (
  SELECT s.record_key, s.moment, s.topic_offset, f.first_ts,
         {'name': s.name, 'telephoneNumber': s.telephoneNumber} AS details,
         lag({'name': s.name, 'telephoneNumber': s.telephoneNumber})
           OVER (PARTITION BY s.record_key ORDER BY s.moment) AS previous
  FROM states s JOIN firsts f ON f.userId = s.record_key WHERE NOT s.deleted)
SELECT record_key, moment AS ts, topic_offset AS contact_offset, details AS contactDetails, previous AS previousDetails,
       (SELECT count(*) FROM live l WHERE NOT l.deleted AND l.userId = s.record_key AND l.ts < s.moment) AS requests
FROM shown s WHERE moment > first_ts AND (details.name IS DISTINCT FROM previous.name
                                          OR details.telephoneNumber IS DISTINCT FROM previous.telephoneNumber)"""
