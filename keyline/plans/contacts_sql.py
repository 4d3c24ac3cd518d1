"""DuckDB statements of the contact jobs, over views named after the topics."""

# Distinct contact records, decoded versions and the latest version per key.
CONTACTS = """
contact_raw AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j
  FROM (SELECT DISTINCT ON (topic_partition, topic_offset) * FROM contact_changelog)),
contact_parsed AS (
  SELECT *, payload IS NULL AS deleted,
         coalesce(json_type(j) = 'OBJECT', false) AS obj
  FROM contact_raw),
contact_classified AS (
  SELECT *, CASE
      WHEN deleted THEN NULL
      WHEN NOT obj THEN 'malformed'
      WHEN coalesce(json_type(j, '$.id'), '') IN ('OBJECT', 'ARRAY')
        OR coalesce(json_type(j, '$.name'), '') IN ('OBJECT', 'ARRAY')
        OR coalesce(json_type(j, '$.telephoneNumber'), '') IN ('OBJECT', 'ARRAY') THEN 'type'
    END AS reason
  FROM contact_parsed),
contact_versions AS (
  SELECT topic_partition, topic_offset, ts, record_key, deleted,
         json_extract_string(j, '$.id') AS id,
         json_extract_string(j, '$.name') AS name,
         json_extract_string(j, '$.telephoneNumber') AS telephoneNumber
  FROM contact_classified WHERE reason IS NULL),
contact_latest AS (
  SELECT * FROM (
    SELECT *, min(topic_partition) OVER (PARTITION BY record_key) =
              max(topic_partition) OVER (PARTITION BY record_key) AS one_partition
    FROM contact_versions)
  QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY
      CASE WHEN one_partition THEN topic_offset END DESC NULLS LAST,
      ts DESC, topic_partition DESC, topic_offset DESC) = 1),
contacts AS (
  SELECT record_key, id, name, telephoneNumber, ts, topic_offset FROM contact_latest WHERE NOT deleted)
"""

# The contact table at the audit moment.
CONTACTS_AS_OF = """
old_latest AS (
  SELECT * FROM (
    SELECT *, min(topic_partition) OVER (PARTITION BY record_key) =
              max(topic_partition) OVER (PARTITION BY record_key) AS one_partition
    FROM contact_versions WHERE ts <= TIMESTAMPTZ '2026-03-09 00:00:00+00')
  QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY
      CASE WHEN one_partition THEN topic_offset END DESC NULLS LAST,
      ts DESC, topic_partition DESC, topic_offset DESC) = 1),
old_contacts AS (
  SELECT record_key, id, name, telephoneNumber, ts, topic_offset FROM old_latest WHERE NOT deleted)
"""

CONTACT_DECODE = "WITH " + CONTACTS + """
SELECT * FROM contact_versions"""

CONTACT_REJECTS = "WITH " + CONTACTS + """
SELECT topic_partition, topic_offset, ts, record_key, payload, reason
FROM contact_classified WHERE reason IS NOT NULL"""

CONTACT_TABLE = "WITH " + CONTACTS + """
SELECT * FROM contacts"""

CONTACT_AS_OF = "WITH " + CONTACTS + "," + CONTACTS_AS_OF + """
SELECT * FROM old_contacts"""

CONTACT_SNAPSHOT_MERGE = "WITH " + CONTACTS + "," + CONTACTS_AS_OF + """
SELECT coalesce(n.record_key, o.record_key) AS record_key,
       CASE WHEN o.record_key IS NULL THEN 'insert'
            WHEN n.record_key IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       n.id, n.name, n.telephoneNumber
FROM old_contacts o FULL OUTER JOIN contacts n ON o.record_key = n.record_key
WHERE o.record_key IS NULL OR n.record_key IS NULL
   OR o.id IS DISTINCT FROM n.id OR o.name IS DISTINCT FROM n.name
   OR o.telephoneNumber IS DISTINCT FROM n.telephoneNumber"""

CONTACT_CHANGELOG_COMPACTION = """
WITH raw AS (SELECT DISTINCT ON (topic_partition, topic_offset) * FROM contact_changelog)
SELECT topic_partition, topic_offset, ts, record_key, payload FROM (
  SELECT *, min(topic_partition) OVER (PARTITION BY record_key) =
            max(topic_partition) OVER (PARTITION BY record_key) AS one_partition
  FROM raw)
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY
    CASE WHEN one_partition THEN topic_offset END DESC NULLS LAST,
    ts DESC, topic_partition DESC, topic_offset DESC) = 1"""

CONTACT_HISTORY = "WITH " + CONTACTS + """
SELECT c.record_key,
       count(*) FILTER (WHERE reason IS NULL AND NOT deleted) AS versions,
       count(*) FILTER (WHERE reason IS NULL AND deleted) AS deletes,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       min(c.ts) AS first_ts, max(c.ts) AS last_ts,
       bool_or(l.record_key IS NOT NULL) AS live
FROM contact_classified c LEFT JOIN contacts l ON c.record_key = l.record_key
GROUP BY c.record_key"""

CONTACT_ID_MISMATCH = "WITH " + CONTACTS + """
SELECT record_key, id, name FROM contacts WHERE id IS DISTINCT FROM record_key"""
