"""Text operators on small made-up rows, against brute force, round trips and held-out accuracy."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyline.llm import language, mixture, pieces, quality, repeated_spans, toxicity, weighted_minhash
from keyline.llm.words import Words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, key string, n_words int"


def prose(rng, n, letters="abcde"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with exact and near copies, shared passages, odd rows and clashing column names."""
    rng = random.Random(4)
    passage = prose(rng, 60)
    texts = [prose(rng, rng.randint(1, 300)) for _ in range(60)]
    texts += [f"{prose(rng, 20)}\n{passage}  {prose(rng, 20)}" for _ in range(8)]
    long = prose(rng, 400).split(" ")
    texts += [" ".join(long[:k] + ["other"] + long[k + 1:]) for k in range(0, 400, 40)]
    texts += [texts[0]] * 3 + ["same " * 500, "same " * 450, "", " \t\n", None, None, "word", "word", prose(rng, 20_000), "é日本 𠀀\n"]
    rows = [(i, t, None, rng.choice(["a", "b", None]), "k", 1) for i, t in enumerate(texts)]
    rows += [rows[5], (None, "text without an id", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_windows_are_cut_like_brute_force(docs):
    got = defaultdict(list)
    for r in repeated_spans.cut_repeats(docs).collect():
        got[r.doc_id].append((r.n_words, r.n_removed, WORD.findall(r.text or ""), r.text is None, r.key))
    rows = [(r.doc_id, r.text, WORD.findall(r.text or ""), r.key) for r in docs.collect()]
    seen = Counter(tuple(w[j:j + 35]) for _, _, w, _ in rows for j in range(len(w) - 34))
    for doc_id, text, words, key in rows:
        gone = set()
        for j in range(len(words) - 34):
            if seen[tuple(words[j:j + 35])] > 1:
                gone.update(range(j, j + 35))
        kept = [w for j, w in enumerate(words) if j not in gone]
        assert (len(words), len(gone), kept, text is None, key) in got[doc_id]
    assert sum(map(len, got.values())) == len(rows)


def shingles(text):
    words = WORD.findall(text or "")
    return Counter(tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))) if words else None


def classes(texts):
    """The smallest id linked to each id, from comparing all pairs of ``{id: text}``."""
    rows = [(i, shingles(text)) for i, text in texts.items()]
    group = {i: i for i, _ in rows}
    for a, x in rows:
        for b, y in rows:
            if a < b and x and y and (x & y).total() >= 0.8 * (x | y).total() and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_crowded_bands_link_texts_that_no_leader_reaches(spark, monkeypatch):
    monkeypatch.setattr(weighted_minhash, "FEW", 4)
    monkeypatch.setattr(weighted_minhash, "BLOCK", 7)
    # Each version changes one more word than the one before, so the first and last of a row differ much.
    words = prose(random.Random(8), 200).split(" ")
    changed = [*range(50), *range(100, 130)]
    texts = {i: " ".join(["new"] * k + words[k:]) if k < 100 else " ".join([f"w{j}" for j in range(k)] + words[k:])
             for i, k in enumerate(changed)}
    expected = classes(texts)
    assert len(set(expected.values())) == 2
    found = weighted_minhash.near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == expected


def test_near_duplicate_classes_match_all_pairs(docs):
    group = classes({r.doc_id: r.text for r in docs.where("doc_id is not null").collect()})
    found = weighted_minhash.near_duplicate_classes(docs).where("doc_id is not null").collect()
    assert {r.doc_id: r.class_id for r in found} == group
    kept = [r.doc_id for r in weighted_minhash.keep_one_of_each(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted({g for g in group.values()})


def test_mix_reaches_its_targets(docs):
    rows = mixture.takes(docs, block_words=50).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    sources = {}
    for r in rows:
        known = sources.setdefault((r.source_size, r.target), [0, 0])
        known[0] += r["size"]
        known[1] += r.taken
    assert sum(t for _, t in sources) == pytest.approx(sum(r["size"] for r in rows))
    for (size, target), (own, taken) in sources.items():
        assert own == size and abs(taken - target) <= 0.5
    words = mixture.mixed_documents(docs, block_words=50).select(F.sum(mixture.word_count("text"))).first()[0]
    assert words == sum(r.taken for r in rows)


def test_mix_alternates_between_sources(spark):
    rows = [(i, f"w{i} " * 50, "ab"[i % 2]) for i in range(400)]
    mixed = mixture.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=50).collect()
    assert all(a.doc_id != b.doc_id for a, b in zip(mixed, mixed[1:]))
    for at in range(0, 350, 50):  # weights 5 and 2
        assert abs(sum(r.source == "a" for r in mixed[at:at + 50]) - 50 * 5 / 7) < 4


def test_share_over_the_limit_goes_to_other_sources(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, size long")
    targets = {r.source: r.target for r in mixture.source_targets(sized).collect()}
    assert targets == {"a": 30, "b": pytest.approx(1980 * 2 / 3), "c": pytest.approx(1980 / 3), None: 0}


def test_pieces_equal_the_library_and_decode_back(docs):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    encoded = pieces.encode(docs, model, chunk=300)
    for r in encoded.collect():
        assert r.piece_ids == (None if r.text is None else library.encode(r.text))
    decoded = pieces.decode(encoded, model, into="decoded")
    assert decoded.where(~F.col("decoded").eqNullSafe(F.col("text"))).count() == 0


def test_chunks_without_word_starts_join_to_the_whole_encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = pieces.Model(file.read())
    rng = random.Random(8)
    for _ in range(200):
        text = "".join(rng.choice(rng.choice(["ab", "thein", "  x", "===-", "日é𠀀a"])) for _ in range(rng.randint(1, 80)))
        spaced, size, around = pieces.SPACE + text.replace(" ", pieces.SPACE), rng.choice([5, 17, 40]), 2 * model.longest
        chunks = [pieces.chunk_ways(model, spaced[max(0, a - around):a + size + around], min(a, around),
                                    min(a, around) + min(size, len(spaced) - a)) for a in range(0, len(spaced), size)]
        assert pieces.join_chunks(chunks) == model.processor.encode(text)


def test_languages_and_toxicity_hold_on_unseen_texts(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        lang, letters = (("x", "abcdef"), ("y", "ghijkl"))[i % 2]
        text = prose(rng, 60, letters)
        if i % 5 == 0:
            text += " zzvile zzvile zzvile"  # an invented insult
        rows.append((i, text, lang))
        labels.append((i, int(i % 5 == 0)))
    rows += [(900, None, "x"), (901, "123 ...", None), (902, "", "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learn = F.col("doc_id") < 300
    found = {r.doc_id: r for r in language.predict_languages(table, learn).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[300:400])
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    scores = toxicity.toxicity_scores(table, spark.createDataFrame(labels + [(3, None)], "doc_id long, toxic int"), learn)
    score = {r.doc_id: r.score for r in scores.collect()}
    assert len(score) == len(rows) and all(0 <= s <= 1 for s in score.values())
    assert all((score[i] >= 0.5) == bool(toxic) for i, toxic in labels[300:])


def test_languages_with_long_texts_or_without_spaces_are_learned(spark):
    rng = random.Random(13)
    # Invented languages: one only in long texts, two written without spaces, one ordinary.
    kinds = {"a": lambda: prose(rng, 60, "ghijkl"), "book": lambda: prose(rng, 5000, "abcdef"),
             "one": lambda: "".join(rng.choices("天地人山水火木金", k=300)),
             "two": lambda: "".join(rng.choices("あいうえおかきく", k=300))}
    rows = [(i, kinds[lang](), lang) for i, lang in enumerate(list(kinds) * 20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(table, F.col("doc_id") < 40).collect()}
    assert [found[i] for i, _, _ in rows] == [lang for _, _, lang in rows]


def test_calibration_uses_every_labelled_value(spark):
    # Of 40,000 made-up values, a quarter of the zeros and three quarters of the ones are toxic.
    n = F.col("id")
    points = spark.range(40_000).select((n % 2).cast("double").alias("x"), (n % 8 < 2 + n % 2 * 4).cast("int").alias("y"))
    slope, shift = toxicity.fit_line(points)
    assert abs(1 / (1 + np.exp(-shift)) - 0.25) < 1e-3 and abs(1 / (1 + np.exp(-slope - shift)) - 0.75) < 1e-3


def test_rare_sequences_do_not_weaken_toxic_ones(spark):
    rng = random.Random(12)
    texts = {i: prose(rng, 30) + (" zqx zqx zqx" if i % 4 == 0 else "") for i in range(400)}  # zqx is an invented insult
    # Made-up noise of both classes: millions of different sequences, nearly all of them seen once or twice.
    symbols = [chr(c) for c in range(33, 127) if not 65 <= c < 91]
    for i in range(1000, 1080):
        noise = "".join(rng.choices(symbols, k=100_000))
        texts[i] = " ".join(noise[k:k + 20] for k in range(0, len(noise), 20))
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(8)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in texts], "doc_id long, toxic int")
    # The noise only counts; the score is calibrated on the other texts.
    learn = (F.col("doc_id") < 300) | ((F.col("doc_id") >= 1000) & (F.pmod(F.xxhash64("doc_id"), F.lit(4)) != 0))
    scores = toxicity.toxicity_scores(table, labels, learn)
    score = {r.doc_id: r.score for r in scores.where("doc_id between 300 and 399").collect()}
    assert all((score[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))


def test_quality_scorer_rejects_junk(spark):
    rng = random.Random(9)
    junk = [lambda: " ".join(w.upper() + "!!" for w in prose(rng, 80).split()), lambda: (prose(rng, 1) + " ") * 80,
            lambda: " | ".join(prose(rng, 80).split()), lambda: " ".join(w + "###" for w in prose(rng, 80).split())]
    rows = [(i, junk[i // 10 % 4]() if i % 10 == 0 else prose(rng, 80).capitalize() + ".", 1.0) for i in range(600)]
    table = spark.createDataFrame(rows + [(900, None, None), (901, " ", None)], "doc_id long, text string, quality_score double")
    kept = {r.doc_id: r.quality_keep for r in quality.quality_scores(table).collect()}
    assert len(kept) == 602 and not kept[900] and not kept[901]
    assert sum(kept[i] == (i % 10 != 0) for i in range(600)) >= 590


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (repeated_spans.cut_repeats(none), weighted_minhash.near_duplicate_classes(none), mixture.takes(none),
                   mixture.mixed_documents(none), quality.quality_scores(none), language.predict_languages(none, F.lit(True)),
                   toxicity.toxicity_scores(none, labels, F.lit(True))):
        assert result.count() == 0


def test_quality_examples_reach_the_trainer_whole_but_small():
    rng = random.Random(6)
    texts = pa.array([prose(rng, 200) for _ in range(50)] + ["", None, "Word word 12!"], pa.string())
    examples = pa.Table.from_batches(quality._examples(iter([pa.record_batch({"text": texts})])))
    matrix = quality._matrix(examples)
    assert (matrix[:, :-1] == quality._shapes(Words(texts))).all() and (matrix[:, -1] == 1).all()
    assert examples.nbytes < matrix.nbytes / 10


def test_quality_keeps_prose_without_spaces(spark):
    """Invented Chinese sentences, some with an ASCII mark or symbol."""
    texts = ["今天下雨，明天晴天。" * 6 + str(i) + "?" * (i % 2) for i in range(200)]
    texts += ["我们使用" + ("API/SDK" if i % 2 else "工具") + "来构建系统。" * 8 + str(i) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert quality.quality_scores(docs).where("quality_keep").count() == 400
