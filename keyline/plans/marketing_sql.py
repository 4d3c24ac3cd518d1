"""DuckDB statements of the marketing jobs, over views named after the topics."""

from keyline.plans.leads_sql import LIVE, MATCHED

CAMPAIGN_REPORT = MATCHED + """,
origins AS (
  SELECT topic_partition, topic_offset,
         CASE WHEN json_type(j, '$.meta') = 'OBJECT' AND json_type(j, '$.meta.campaign') NOT IN ('OBJECT', 'ARRAY')
              THEN json_extract_string(j, '$.meta.campaign') END AS campaign,
         CASE WHEN json_type(j, '$.channel') NOT IN ('OBJECT', 'ARRAY')
              THEN lower(trim(json_extract_string(j, '$.channel'), ' ')) END AS channel
  FROM quote_classified WHERE payload IS NOT NULL AND reason IS NULL),
requests AS (SELECT * FROM matched JOIN origins USING (topic_partition, topic_offset)),
credited AS (
  SELECT * FROM requests
  QUALIFY row_number() OVER (PARTITION BY userId ORDER BY campaign IS NULL, ts, topic_partition, topic_offset) = 1),
counted AS (
  SELECT campaign, channel, 1 AS q, 0 AS r, 0 AS u FROM origins
  UNION ALL SELECT campaign, channel, 0, 1, 0 FROM requests
  UNION ALL SELECT campaign, channel, 0, 0, 1 FROM credited)
SELECT campaign, channel, CAST(sum(q) AS BIGINT) AS quotes, CAST(sum(r) AS BIGINT) AS requests, CAST(sum(u) AS BIGINT) AS users
FROM counted GROUP BY campaign, channel"""

QUOTE_VISITS = LIVE + """,
paused AS (
  SELECT q.*, l.deleted, coalesce(q.ts - lag(q.ts) OVER (PARTITION BY q.userId ORDER BY q.ts) >= INTERVAL 30 MINUTE, true) AS new
  FROM quotes q LEFT JOIN live l USING (topic_partition, topic_offset) WHERE q.userId IS NOT NULL),
visits AS (
  SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY userId ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit_no
  FROM paused)
SELECT userId, CAST(visit_no AS BIGINT) AS visit_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS quotes,
       count(DISTINCT eventId) AS events, CAST(sum(quotesNumber) AS BIGINT) AS quotes_number,
       count(*) FILTER (WHERE NOT deleted) AS requests
FROM visits GROUP BY userId, visit_no"""
