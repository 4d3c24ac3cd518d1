"""DuckDB statements of the word jobs, over views named after the topics.

They restate each job's result in SQL and serve as an independent check of
the Spark plans in the tests.
"""

# Distinct line records, their tokens and long words. Lower-casing uses the full
# Unicode mapping, in which the capital I with dot above becomes i and a
# combining dot (U+0307); DuckDB's lower() applies the simple mapping, so that
# one character is mapped first.
LINES = """
lines AS (SELECT DISTINCT ON (topic_partition, topic_offset) * FROM text_lines),
token_lists AS (
  SELECT topic_partition, topic_offset, record_key, ts, payload,
         list_filter(regexp_split_to_array(lower(replace(payload, 'İ', 'i' || chr(775))), '[^a-z0-9_]+'),
                     lambda x: x <> '') AS t
  FROM lines WHERE payload IS NOT NULL),
tokens AS (
  SELECT topic_partition, topic_offset, record_key, ts,
         unnest(t) AS token, generate_subscripts(t, 1) - 1 AS token_index
  FROM token_lists),
long_words AS (
  SELECT topic_partition, topic_offset, token_index, record_key, token AS word, ts
  FROM tokens WHERE length(token) > 5)
"""

# The long-word store restored from its changelog.
WORD_STORE = """
store_raw AS (SELECT DISTINCT ON (topic_partition, topic_offset) * FROM word_store_changelog
              WHERE payload IS NULL OR octet_length(payload) = 4),
store_latest AS (
  SELECT *, min(topic_partition) OVER (PARTITION BY record_key) = max(topic_partition)
            OVER (PARTITION BY record_key) AS one_partition
  FROM store_raw),
store_pick AS (
  SELECT * FROM store_latest
  QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY
      CASE WHEN one_partition THEN topic_offset END DESC NULLS LAST,
      ts DESC, topic_partition DESC, topic_offset DESC) = 1),
word_store AS (
  SELECT record_key AS word,
         CASE WHEN CAST('0x' || hex(payload) AS BIGINT) >= 2147483648
              THEN CAST('0x' || hex(payload) AS BIGINT) - 4294967296
              ELSE CAST('0x' || hex(payload) AS BIGINT) END AS word_count,
         topic_offset
  FROM store_pick WHERE payload IS NOT NULL)
"""

TOKENIZE = "WITH " + LINES + """
SELECT topic_partition, topic_offset, record_key, CAST(token_index AS INTEGER) AS token_index, token
FROM tokens"""

LONG_WORDS = "WITH " + LINES + """
SELECT topic_partition, topic_offset, CAST(token_index AS INTEGER) AS token_index, record_key, word, ts
FROM long_words"""

LONG_WORD_COUNTS = "WITH " + LINES + """
SELECT word, count(*) AS word_count FROM long_words GROUP BY word"""

LONG_WORD_TOP_K = "WITH " + LINES + """,
counts AS (SELECT word, count(*) AS word_count FROM long_words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INTEGER) AS rank_no, word, word_count
FROM counts ORDER BY word_count DESC, word LIMIT 100"""

WORD_COUNTS_BY_FEED = "WITH " + LINES + """
SELECT record_key, word, count(*) AS word_count FROM long_words GROUP BY record_key, word"""

WORD_RUNNING_TALLY = "WITH " + LINES + """
SELECT topic_partition, topic_offset, CAST(token_index AS INTEGER) AS token_index, word,
       row_number() OVER (PARTITION BY word ORDER BY ts, topic_partition, topic_offset, token_index)
         AS running
FROM long_words"""

FEED_LINE_STATS = "WITH " + LINES + """,
per_line AS (
  SELECT l.record_key, l.payload IS NULL AS is_null,
         coalesce(len(t.t), 0) AS n_tokens,
         coalesce(len(list_filter(t.t, lambda x: length(x) > 5)), 0) AS n_long
  FROM lines l LEFT JOIN token_lists t USING (topic_partition, topic_offset))
SELECT record_key, count(*) AS records, count(*) FILTER (WHERE is_null) AS null_values,
       count(*) FILTER (WHERE NOT is_null AND n_tokens = 0) AS no_tokens,
       CAST(sum(n_tokens) AS BIGINT) AS tokens, CAST(sum(n_long) AS BIGINT) AS long_words,
       CAST(max(n_tokens) AS BIGINT) AS max_tokens
FROM per_line GROUP BY record_key"""

DUPLICATE_LINES = "WITH " + LINES + """
SELECT payload, count(*) AS records, count(DISTINCT record_key) AS keys,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM token_lists WHERE len(t) > 0
GROUP BY payload HAVING count(*) >= 2"""

WORD_STORE_RESTORE = "WITH " + WORD_STORE + """
SELECT word, word_count, topic_offset FROM word_store"""

LONG_WORD_COUNTS_RESUME = "WITH " + LINES + "," + WORD_STORE + """,
added AS (SELECT word, count(*) AS n FROM long_words GROUP BY word)
SELECT coalesce(s.word, a.word) AS word, coalesce(s.word_count, 0) AS restored,
       coalesce(a.n, 0) AS added, coalesce(s.word_count, 0) + coalesce(a.n, 0) AS word_count
FROM word_store s FULL OUTER JOIN added a ON s.word = a.word"""

NEW_LONG_WORDS = "WITH " + LINES + "," + WORD_STORE + """
SELECT word, count(*) AS word_count, min(ts) AS first_ts FROM long_words
WHERE word NOT IN (SELECT word FROM word_store)
GROUP BY word"""

LINE_SOURCE = "WITH " + LINES + """
SELECT topic_partition, topic_offset, record_key, payload, ts,
       {'ts': ts, 'partition': topic_partition, 'offset': topic_offset} AS seq
FROM lines"""

WORD_STORE_REJECTS = """
SELECT DISTINCT ON (topic_partition, topic_offset) topic_partition, topic_offset, ts, record_key, payload,
       'length' AS reason
FROM word_store_changelog WHERE payload IS NOT NULL AND octet_length(payload) <> 4"""

TRENDING_WORDS = "WITH " + LINES + """,
daily AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, word, count(*) AS word_count FROM long_words GROUP BY ALL),
days AS (SELECT day, sum(word_count) AS n FROM daily GROUP BY day),
compared AS (
  SELECT d.day, d.word, d.word_count, t.n,
         (SELECT sum(e.n) FROM days e WHERE e.day < d.day) AS n_before,
         coalesce(sum(d.word_count) OVER (PARTITION BY d.word ORDER BY d.day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  0) AS before
  FROM daily d JOIN days t USING (day))
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY word_count * n_before - n * before DESC, word) AS INTEGER) AS rank,
       word, word_count, CAST(n * before AS DOUBLE) / n_before AS expected
FROM compared WHERE word_count * n_before > n * before
QUALIFY rank <= 20"""
