"""DuckDB statements of the contact jobs over time, over views named after the topics."""

from keyline.plans.contacts_sql import CONTACTS
from keyline.plans.leads_sql import LIVE

CONTACT_PERIODS = "WITH " + CONTACTS + """,
states AS (
  SELECT record_key, ts, CASE WHEN NOT deleted THEN {'id': id, 'name': name, 'phone': telephoneNumber} END AS v
  FROM contact_versions
  QUALIFY row_number() OVER (PARTITION BY record_key, ts ORDER BY topic_partition DESC, topic_offset DESC) = 1),
changes AS (
  SELECT * FROM states
  QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY record_key ORDER BY ts)),
periods AS (SELECT *, lead(ts) OVER (PARTITION BY record_key ORDER BY ts) AS valid_to FROM changes)
SELECT record_key, v.id AS id, v.name AS name, v.phone AS telephoneNumber, ts AS valid_from, valid_to
FROM periods WHERE v IS NOT NULL"""

CONTACT_ERASURE = LIVE + """,
judged AS (
  SELECT *, EXISTS (SELECT 1 FROM contact_versions d WHERE d.deleted AND d.record_key = live.userId
                    AND d.topic_offset > live.contact_offset) AS erased
  FROM live WHERE NOT deleted)
SELECT topic_partition, topic_offset, record_key, id AS userId, quotesNumber, reference,
       CASE WHEN NOT erased THEN {'name': name, 'telephoneNumber': telephoneNumber} END AS contactDetails, erased
FROM judged"""
