"""Approximate jobs stay within their stated error on the sf0.01 topics."""

from collections import Counter

from pyspark.sql import functions as F

from keyline.plans import leads, quotes, words


def test_distinct_long_words_within_two_percent(spark, data_dir):
    exact = words.long_word_counts(spark, data_dir).count()
    est = words.distinct_long_words_approx(spark, data_dir).collect()[0].distinct_words
    assert abs(est - exact) <= 0.02 * exact


def test_daily_distinct_users_within_two_percent(spark, data_dir):
    q = quotes.quote_decode(spark, data_dir).where(F.col("userId").isNotNull())
    exact = {r.d: r.n for r in q.groupBy(F.to_date("ts").alias("d")).agg(
        F.count_distinct("userId").alias("n")).collect()}
    est = {r.quote_day: r.users for r in quotes.daily_distinct_users_approx(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.02 * n


def test_quantiles_within_rank_error(spark, data_dir):
    values = sorted(r.quotesNumber for r in quotes.quote_decode(spark, data_dir).collect())
    n = len(values)
    for r in quotes.quotes_number_quantiles_approx(spark, data_dir).collect():
        positions = [i + 1 for i, v in enumerate(values) if v == r.quantile_value]
        assert positions and min(abs(p - r.q * n) for p in positions) <= 0.01 * n


def test_top_k_approx_bounds(spark, data_dir):
    counts = {r.word: r.word_count for r in words.long_word_counts(spark, data_dir).collect()}
    n = sum(counts.values())
    c100 = sorted(counts.values(), reverse=True)[:100][-1]
    rows = words.long_word_top_k_approx(spark, data_dir).collect()
    listed = {r.word for r in rows}
    assert len(listed) == len(rows) <= 100
    for r in rows:
        assert abs(r.count_estimate - counts[r.word]) <= 0.001 * n
    for w, c in counts.items():
        if c >= c100 + 0.002 * n:
            assert w in listed
        if c <= c100 - 0.002 * n:
            assert w not in listed


def test_hot_users_approx_bounds(spark, data_dir):
    matched = leads.matched_requests(spark, data_dir)
    counts = Counter({r.userId: r.n for r in matched.groupBy("userId").agg(F.count("*").alias("n")).collect()})
    n = sum(counts.values())
    rows = {r.userId: r.requests_estimate for r in leads.hot_users_approx(spark, data_dir).collect()}
    for u, c in counts.items():
        if c >= 0.01 * n:
            assert u in rows
        if c < 0.005 * n:
            assert u not in rows
    for u, e in rows.items():
        assert abs(e - counts[u]) <= 0.001 * n
