"""Long words and their counts on hand-built text lines."""

from keyline.plans import words
from tests.builders import at, folder, record, write_topics


def lines_topic(spark, scratch_dir, lines):
    rows = [record(i, at(i), key, text) for i, (key, text) in enumerate(lines)]
    return write_topics(spark, folder(scratch_dir, "lines"), {"text_lines": rows})


def test_long_words_keep_order_and_key(spark, scratch_dir):
    d = lines_topic(spark, scratch_dir, [("k1", "the old sailors mend a silver net")])
    got = [(r.word, r.record_key, r.token_index)
           for r in words.long_words(spark, d).orderBy("token_index").collect()]
    assert got == [("sailors", "k1", 2), ("silver", "k1", 5)]


def test_running_counts_of_two_lines(spark, scratch_dir):
    d = lines_topic(spark, scratch_dir, [(None, "the old sailors mend a silver net"),
                                         (None, "More sailors, more fish")])
    got = {r.word: r.word_count for r in words.long_word_counts(spark, d).collect()}
    assert got == {"sailors": 2, "silver": 1}


def test_token_rules(spark, scratch_dir):
    d = lines_topic(spark, scratch_dir, [
        ("a", "Größenordnung snake_case 1234567"),
        ("b", "fives sixsix"),
        ("c", None), ("d", ""), ("e", "  \t "), ("f", "?!... --"),
        ("g", "  Leading, trailing!  "),
        ("h", "MiXeD CaSe WORDS"),
    ])
    toks = {}
    for r in words.tokenize(spark, d).collect():
        toks.setdefault(r.record_key, []).append((r.token_index, r.token))
    assert sorted(toks["a"]) == [(0, "gr"), (1, "enordnung"), (2, "snake_case"), (3, "1234567")]
    assert sorted(toks["g"]) == [(0, "leading"), (1, "trailing")]
    assert not {"c", "d", "e", "f"} & set(toks)
    long = sorted((r.record_key, r.word) for r in words.long_words(spark, d).collect())
    assert long == [("a", "1234567"), ("a", "enordnung"), ("a", "snake_case"),
                    ("b", "sixsix"), ("g", "leading"), ("g", "trailing")]


def test_repeated_capture_rows_count_once(spark, scratch_dir):
    rows = [record(1, at(1), "k", "alpha betagamma"), record(1, at(1), "k", "alpha betagamma"),
            record(2, at(2), "k", "alpha betagamma")]
    d = write_topics(spark, folder(scratch_dir, "dups"), {"text_lines": rows})
    got = {r.word: r.word_count for r in words.long_word_counts(spark, d).collect()}
    assert got == {"betagamma": 2}


def test_running_tally_is_a_prefix_count(spark, scratch_dir):
    texts = ["common rarely common", "common", "others common"]
    d = lines_topic(spark, scratch_dir, [("k", t) for t in texts])
    got = sorted((r.topic_offset, r.token_index, r.word, r.running)
                 for r in words.word_running_tally(spark, d).collect())
    assert got == [(0, 0, "common", 1), (0, 1, "rarely", 1), (0, 2, "common", 2),
                   (1, 0, "common", 3), (2, 0, "others", 1), (2, 1, "common", 4)]


def test_resume_adds_lines_to_restored_counts(spark, scratch_dir):
    store = [record(1, at(-100), "common", bytes([0, 0, 0, 7])),
             record(2, at(-90), "common", bytes([0, 0, 0, 9])),
             record(3, at(-80), "gone", bytes([0, 0, 0, 2])),
             record(4, at(-70), "gone", None),
             record(5, at(-60), "broken", bytes([0, 0, 1])),
             record(6, at(-50), "negative", bytes([255, 255, 255, 254]))]
    lines = [record(10, at(1), None, "common fresh")]
    d = write_topics(spark, folder(scratch_dir, "resume"),
                     {"text_lines": lines, "word_store_changelog": store})
    restored = {r.word: r.word_count for r in words.word_store_restore(spark, d).collect()}
    assert restored == {"common": 9, "negative": -2}
    got = {r.word: (r.restored, r.added, r.word_count)
           for r in words.long_word_counts_resume(spark, d).collect()}
    assert got == {"common": (9, 1, 10), "negative": (-2, 0, -2)}
    rejects = [r.record_key for r in words.word_store_rejects(spark, d).collect()]
    assert rejects == ["broken"]


def test_topic_with_wrong_column_type_is_refused(spark, scratch_dir):
    import pytest
    from keyline.sources.topics import read_topic_stream, table_path
    d = folder(scratch_dir, "wrong")
    spark.createDataFrame([(0, "1", None, "k", "text")],
                          "topic_partition int, topic_offset string, ts timestamp, record_key string, "
                          "payload string").write.parquet(table_path(d, "text_lines"))
    with pytest.raises(ValueError):
        words.line_source(spark, d)
    with pytest.raises(ValueError):
        read_topic_stream(spark, table_path(d, "text_lines"), "text_lines")
