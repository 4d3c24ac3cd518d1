"""DuckDB statements of the lead jobs, over views named after the topics."""

from keyline.plans.contacts_sql import CONTACTS
from keyline.plans.quotes_sql import QUOTES

# Matched requests (quote userId kept) and the first request per user.
MATCHED = "WITH " + QUOTES + "," + CONTACTS + """,
matched AS (
  SELECT q.*, c.id AS contactId, c.name, c.telephoneNumber
  FROM quotes q JOIN contacts c ON q.userId = c.record_key),
firsts AS (
  SELECT *, count(*) OVER (PARTITION BY userId) AS n FROM matched
  QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts, topic_partition, topic_offset) = 1)
"""


def scheduled(delay_seconds: int) -> str:
    return MATCHED + f""",
held AS (
  SELECT *, ts + INTERVAL {delay_seconds} SECOND AS scheduledAt,
         to_timestamp(epoch_us(ts + INTERVAL {delay_seconds} SECOND) // 1000000 + 1) AS released_at
  FROM firsts),
released AS (
  SELECT h.*, (SELECT count(*) FROM matched m WHERE m.userId = h.userId AND m.ts < h.released_at)
           AS before_release
  FROM held h)
"""


def _released_rows(delay_seconds: int) -> str:
    return scheduled(delay_seconds) + """
SELECT userId AS record_key, userId, quotesNumber, reference,
       {'name': name, 'telephoneNumber': telephoneNumber} AS contactDetails,
       CAST(before_release - 1 AS INTEGER) AS deduplicatedNumber, scheduledAt,
       true AS forwarded, released_at
FROM released"""


LEADS_ENRICHED = MATCHED + """
SELECT topic_partition, topic_offset, record_key, contactId AS userId, quotesNumber, reference,
       {'name': name, 'telephoneNumber': telephoneNumber} AS contactDetails
FROM matched"""

UNMATCHED_QUOTES = "WITH " + QUOTES + "," + CONTACTS + """
SELECT topic_partition, topic_offset, ts, record_key, userId,
       CASE WHEN userId IS NULL THEN 'no_user' ELSE 'no_contact' END AS reason
FROM quotes WHERE userId IS NULL OR userId NOT IN (SELECT record_key FROM contacts)"""

LEADS_DEDUP_STATE = MATCHED + """
SELECT userId, topic_partition, topic_offset, record_key, quotesNumber, reference,
       {'name': name, 'telephoneNumber': telephoneNumber} AS contactDetails,
       n - 1 AS deduplicatedNumber
FROM firsts"""

LEADS_DEDUPLICATED = MATCHED + """
SELECT userId, topic_partition, topic_offset, record_key, quotesNumber, reference,
       {'name': name, 'telephoneNumber': telephoneNumber} AS contactDetails,
       0 AS deduplicatedNumber
FROM firsts"""

LEADS_SCHEDULED = _released_rows(50)

LEADS_DELAYED_ONE_DAY = _released_rows(86400)

LEADS_SCHEDULED_STATE = scheduled(50) + """
SELECT userId, quotesNumber, reference,
       {'name': name, 'telephoneNumber': telephoneNumber} AS contactDetails,
       CAST(n - 1 AS INTEGER) AS deduplicatedNumber,
       CAST(n - before_release AS INTEGER) AS after_release,
       scheduledAt, true AS forwarded, released_at
FROM released"""

PENDING_REQUESTS = scheduled(50) + """
SELECT userId, scheduledAt,
       CAST((SELECT count(*) FROM matched m WHERE m.userId = h.userId
             AND m.ts <= TIMESTAMPTZ '2026-03-09 00:00:00+00') - 1 AS INTEGER) AS waiting
FROM held h
WHERE ts <= TIMESTAMPTZ '2026-03-09 00:00:00+00' AND released_at > TIMESTAMPTZ '2026-03-09 00:00:00+00'"""

# For each decoded quote with a user, the contact version current at its time.
LIVE = "WITH " + QUOTES + "," + CONTACTS + """,
live AS (
  SELECT q.*, v.deleted, v.id, v.name, v.telephoneNumber, v.topic_offset AS contact_offset
  FROM quotes q JOIN contact_versions v ON v.record_key = q.userId AND v.ts <= q.ts
  QUALIFY row_number() OVER (PARTITION BY q.topic_partition, q.topic_offset
                             ORDER BY v.topic_offset DESC) = 1)
"""

LEADS_ENRICHED_LIVE = LIVE + """
SELECT topic_partition, topic_offset, record_key, id AS userId, quotesNumber, reference,
       {'name': name, 'telephoneNumber': telephoneNumber} AS contactDetails, contact_offset
FROM live WHERE NOT deleted"""

LIVE_JOIN_MISSES = LIVE + """
SELECT q.topic_partition, q.topic_offset, q.ts, q.userId,
       CASE WHEN l.topic_offset IS NULL THEN 'not_yet' ELSE 'deleted' END AS reason
FROM quotes q JOIN contacts c ON q.userId = c.record_key
LEFT JOIN live l ON l.topic_partition = q.topic_partition AND l.topic_offset = q.topic_offset
WHERE l.topic_offset IS NULL OR l.deleted"""

HOT_USERS = MATCHED + """,
per_user AS (SELECT userId, count(*) AS requests FROM matched GROUP BY userId)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, userId) AS INTEGER) AS rank_no, userId,
       requests, requests / (SELECT count(*) FROM matched) AS share
FROM per_user ORDER BY requests DESC, userId LIMIT 20"""

USER_QUOTE_SUMMARY = "WITH " + QUOTES + "," + CONTACTS + """
SELECT userId, count(*) AS quotes, count(DISTINCT eventId) AS events,
       CAST(sum(quotesNumber) AS BIGINT) AS quotes_number, min(ts) AS first_ts, max(ts) AS last_ts,
       userId IN (SELECT record_key FROM contacts) AS has_contact
FROM quotes WHERE userId IS NOT NULL GROUP BY userId"""

LEAD_FUNNEL_SUMMARY = MATCHED + """
SELECT (SELECT count(*) FROM quote_classified) AS records,
       (SELECT count(*) FROM quote_classified WHERE payload IS NULL) AS null_values,
       (SELECT count(*) FROM quote_classified WHERE payload IS NOT NULL AND reason IS NOT NULL)
         AS rejected,
       (SELECT count(*) FROM quotes) AS decoded,
       (SELECT count(*) FROM quotes WHERE userId IS NULL) AS no_user,
       (SELECT count(*) FROM quotes WHERE userId IS NOT NULL
          AND userId NOT IN (SELECT record_key FROM contacts)) AS no_contact,
       (SELECT count(*) FROM matched) AS matched,
       (SELECT count(*) FROM firsts) AS users,
       (SELECT sum(n - 1) FROM firsts) AS suppressed"""

HOURLY_LEAD_VOLUME = scheduled(50) + """,
hours AS (
  SELECT to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS h, 1 AS q, 0 AS m, 0 AS f, 0 AS r FROM quotes
  UNION ALL SELECT to_timestamp(epoch_us(ts) // 3600000000 * 3600), 0, 1, 0, 0 FROM matched
  UNION ALL SELECT to_timestamp(epoch_us(ts) // 3600000000 * 3600), 0, 0, 1, 0 FROM firsts
  UNION ALL SELECT to_timestamp(epoch_us(released_at) // 3600000000 * 3600), 0, 0, 0, 1 FROM held)
SELECT h AS hour_start, sum(q) AS quotes, sum(m) AS matched, sum(f) AS first_requests,
       sum(r) AS released
FROM hours GROUP BY h"""

# The request store restored from its changelog.
STORE = """
store_raw AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j
  FROM (SELECT DISTINCT ON (topic_partition, topic_offset) * FROM request_store_changelog)),
store_parsed AS (
  SELECT *, payload IS NULL AS deleted,
         coalesce(json_type(j) = 'OBJECT', false) AS obj,
         json_type(j, '$.quotesNumber') AS qt, json_extract_string(j, '$.quotesNumber') AS qs,
         json_type(j, '$.deduplicatedNumber') AS dt,
         json_extract_string(j, '$.deduplicatedNumber') AS ds,
         json_type(j, '$.contactDetails') AS ct,
         json_type(j, '$.scheduledAt') AS st,
         json_type(j, '$.forwarded') AS ft
  FROM store_raw),
store_typed AS (
  SELECT *,
    CASE WHEN qt IS NULL OR qt = 'NULL' THEN 0
         WHEN qt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(qs AS INTEGER)
         WHEN qt = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(qs AS DOUBLE)) AS INTEGER)
         WHEN qt = 'VARCHAR' AND qs = '' THEN 0
         WHEN qt = 'VARCHAR' AND regexp_full_match(qs, '[+-]?[0-9]+') THEN TRY_CAST(qs AS INTEGER)
    END AS qn,
    CASE WHEN dt IS NULL OR dt = 'NULL' THEN 0
         WHEN dt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ds AS INTEGER)
         WHEN dt = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(ds AS DOUBLE)) AS INTEGER)
         WHEN dt = 'VARCHAR' AND ds = '' THEN 0
         WHEN dt = 'VARCHAR' AND regexp_full_match(ds, '[+-]?[0-9]+') THEN TRY_CAST(ds AS INTEGER)
    END AS dn
  FROM store_parsed),
store_ok AS (
  SELECT * FROM store_typed
  WHERE deleted OR (obj AND qn IS NOT NULL AND dn IS NOT NULL
    AND coalesce(json_type(j, '$.userId'), '') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type(j, '$.reference'), '') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(ct, 'NULL') IN ('NULL', 'OBJECT')
    AND coalesce(json_type(j, '$.contactDetails.name'), '') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type(j, '$.contactDetails.telephoneNumber'), '') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(st, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(ft, 'NULL') IN ('NULL', 'BOOLEAN'))),
store_latest AS (
  SELECT * FROM (
    SELECT *, min(topic_partition) OVER (PARTITION BY record_key) =
              max(topic_partition) OVER (PARTITION BY record_key) AS one_partition
    FROM store_ok)
  QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY
      CASE WHEN one_partition THEN topic_offset END DESC NULLS LAST,
      ts DESC, topic_partition DESC, topic_offset DESC) = 1),
store AS (
  SELECT record_key, json_extract_string(j, '$.userId') AS userId, qn AS quotesNumber,
         json_extract_string(j, '$.reference') AS reference,
         CASE WHEN ct = 'OBJECT' THEN {'name': json_extract_string(j, '$.contactDetails.name'),
           'telephoneNumber': json_extract_string(j, '$.contactDetails.telephoneNumber')} END
           AS contactDetails,
         dn AS deduplicatedNumber,
         CASE WHEN st IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TIMESTAMPTZ '1970-01-01 00:00:00+00'
           + to_milliseconds(CAST(TRY_CAST(json_extract_string(j, '$.scheduledAt') AS DOUBLE) AS BIGINT))
         END AS scheduledAt,
         coalesce(CAST(json_extract_string(j, '$.forwarded') AS BOOLEAN), false) AS forwarded,
         topic_offset
  FROM store_latest WHERE NOT deleted)
"""

REQUEST_STORE_DECODE = "WITH " + STORE + """
SELECT * FROM store"""

RELEASE_DUE = "WITH " + STORE + """
SELECT record_key, userId, deduplicatedNumber, scheduledAt, forwarded,
       NOT forwarded AND coalesce(scheduledAt < TIMESTAMPTZ '2026-03-02 00:00:00+00', false) AS due,
       forwarded OR (NOT forwarded AND coalesce(scheduledAt < TIMESTAMPTZ '2026-03-02 00:00:00+00', false))
         AS next_forwarded
FROM store"""

LEADS_SCHEDULED_RESUME = scheduled(50) + "," + STORE + """,
new_users AS (
  SELECT userId AS record_key, userId, quotesNumber, reference,
         {'name': name, 'telephoneNumber': telephoneNumber} AS contactDetails,
         CAST(before_release - 1 AS INTEGER) AS deduplicatedNumber, scheduledAt, true AS forwarded,
         released_at, false AS restored
  FROM released WHERE userId NOT IN (SELECT record_key FROM store)),
old_held AS (
  SELECT *, greatest(TIMESTAMPTZ '2026-03-02 00:00:00+00',
                     to_timestamp(epoch_us(scheduledAt) // 1000000 + 1)) AS released_at
  FROM store WHERE NOT forwarded AND scheduledAt IS NOT NULL),
old_users AS (
  SELECT o.record_key, o.record_key AS userId, o.quotesNumber, o.reference, o.contactDetails,
         CAST(o.deduplicatedNumber + (SELECT count(*) FROM matched m
              WHERE m.userId = o.record_key AND m.ts < o.released_at) AS INTEGER) AS deduplicatedNumber,
         o.scheduledAt, true AS forwarded, o.released_at, true AS restored
  FROM old_held o)
SELECT * FROM new_users UNION ALL SELECT * FROM old_users"""

REQUEST_STORE_REJECTS = "WITH " + STORE + """
SELECT topic_partition, topic_offset, ts, record_key, payload,
       CASE WHEN NOT obj THEN 'malformed' ELSE 'type' END AS reason
FROM store_typed
WHERE NOT deleted AND NOT EXISTS (
  SELECT 1 FROM store_ok o WHERE o.topic_partition = store_typed.topic_partition
                             AND o.topic_offset = store_typed.topic_offset)"""

# The generic keyed-process hook runs the 50-second release logic.
STATEFUL_PROCESS = LEADS_SCHEDULED
