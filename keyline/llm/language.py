"""Language of texts by cross-parsing with suffix automata.

A suffix automaton of known text of a language accepts every substring of it. A
text is cut greedily into the longest phrases that the automaton accepts; the
fewer phrases it takes, the closer the text is to the language. Phrases end with
their word, so the number of phrases of a word is computed once and reused for all
its occurrences.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Known text of each language: a passage of up to LONGEST characters from each of about this many
#: documents, and the distinct words of these up to LEARNED characters in all.
SAMPLE_DOCUMENTS, LONGEST, LEARNED = 300, 20_000, 60_000
#: Words whose phrases a task remembers, and the longest word worth it. Longer ones, such as sentences
#: written without spaces, are learned in pieces of this length.
REMEMBERED, LONGEST_WORD = 1_000_000, 64


def predict_languages(docs: DataFrame, learn: Column) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text, lang``).

    Known text comes from the documents that ``learn``, a condition on ``doc_id``,
    accepts and whose ``lang`` is not null. ``score`` is the share of phrases that
    the best language saves against the second best. Texts that are null or have no
    letter are ``und`` with score 0, as are all texts if nothing was learned. Ties go
    to the first language by name.
    """
    known = known_text(docs.where(learn))
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _predict(batches, known), "doc_id long, lang_pred string, score double")


def known_text(docs: DataFrame) -> tuple[tuple[str, str], ...]:
    """Languages and a bounded sample of their distinct words, chosen by a hash of the document."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = usable.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.xxhash64("doc_id", F.lit("language")) / F.lit(2.0**64) + 0.5
    # A long document gives a passage from anywhere in it, since beginnings are often alike.
    place = F.pmod(F.xxhash64("doc_id", F.lit("passage")), F.greatest(F.length("text") - LONGEST, F.lit(0)) + 1)
    passage = F.substring("text", place.cast("int") + 1, F.lit(LONGEST))
    sample = (usable.select("doc_id", "lang", "text", share.alias("share")).join(F.broadcast(counts), "lang")
              .where(F.col("share") * F.col("n") < SAMPLE_DOCUMENTS)
              .select("lang", "share", passage.alias("text")).orderBy("lang", "share", "text"))
    texts, seen = Counter(), defaultdict(Counter)
    for row in sample.select("lang", "text").toLocalIterator():
        texts[row.lang] += 1
        seen[row.lang].update({w[k:k + LONGEST_WORD] for w in row.text.lower().split()
                               for k in range(0, len(w), LONGEST_WORD)})
    usual: dict[str, float] = {}
    for lang, found in seen.items():
        for word, n in found.items():
            usual[word] = max(usual.get(word, 0), n / texts[lang])
    # Texts with a wrong label bring words that are much more usual in another language.
    return tuple((lang, _joined(w for w, n in _ranked(found) if 2 * n / texts[lang] >= usual[w]))
                 for lang, found in sorted(seen.items()))


def _ranked(found: Counter) -> list[tuple[str, int]]:
    """The most usual words first; equally usual ones mixed, so that no document fills the learned text alone."""
    return sorted(found.items(), key=lambda item: (-item[1], crc32(item[0].encode("utf-8", "replace")), item[0]))


def _joined(words: Iterator[str]) -> str:
    """Words from the most usual one on, up to the learned length."""
    out = " "
    for word in words:
        if len(out) >= LEARNED:
            break
        out += word + " "
    return out


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts the substrings of ``text``; it starts in state 0."""
    moves: list[dict[str, int]] = [{}]
    longest, link, last = [0], [-1], 0
    for char in text:
        state = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at, last = last, state
        while at >= 0 and char not in moves[at]:
            moves[at][char] = state
            at = link[at]
        if at < 0:
            continue
        target = moves[at][char]
        if longest[target] != longest[at] + 1:
            # The target also ends longer substrings: split off a state for the shorter ones.
            split = len(moves)
            moves.append(dict(moves[target]))
            longest.append(longest[at] + 1)
            link.append(link[target])
            link[target] = split
            while at >= 0 and moves[at].get(char) == target:
                moves[at][char] = split
                at = link[at]
            target = split
        link[state] = target
    return moves


def phrases(text: str, moves: list[dict[str, int]]) -> int:
    """Number of longest accepted phrases that ``text`` is cut into; an unknown character is one."""
    count, state = 0, 0
    for char in text:
        after = moves[state].get(char)
        if after is None:
            count += state != 0
            after = moves[0].get(char)
            if after is None:
                count += 1
                after = 0
        state = after
    return count + (state != 0)


@lru_cache(maxsize=1)
def _automata(known: tuple[tuple[str, str], ...]) -> tuple[list, dict]:
    return [suffix_automaton(text) for _, text in known], {}


def _predict(batches: Iterator[pa.RecordBatch], known: tuple[tuple[str, str], ...]) -> Iterator[pa.RecordBatch]:
    automata, memory = _automata(known)
    names = [lang for lang, _ in known]

    class Phrases(dict):
        def __missing__(self, word: str) -> tuple[int, ...]:
            found = tuple(phrases(f" {word} ", moves) for moves in automata)
            if len(word) <= LONGEST_WORD and len(self) < REMEMBERED:
                self[word] = found
            return found

    counts = memory.setdefault("phrases", Phrases())
    for batch in batches:
        langs, scores = [], []
        for text in batch["text"]:
            text = text.as_py()
            if not names or text is None or not any(map(str.isalpha, text)):
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = np.zeros(len(names), np.int64)
            words = text.lower().split()
            for at in range(0, len(words), 10_000):
                total += np.array([counts[w] for w in words[at:at + 10_000]]).sum(0)
            best = int(total.argmin())
            others = np.delete(total, best)
            langs.append(names[best])
            scores.append(1 - total[best] / others.min() if len(others) else 1.0)
        yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(langs, pa.string()),
                               "score": pa.array(scores, pa.float64())})
