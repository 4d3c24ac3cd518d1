"""SentencePiece encoding of texts, with giant texts encoded in parallel.

A byte-pair encoding is the only sequence of pieces in which every two neighbours
are what the two would be encoded to on their own. So a text can be encoded as a
best path: pieces are steps, a step after another scores 0 if the two may be
neighbours and minus infinity if not.

Ordinary texts go to the SentencePiece library whole. A giant text is split into
chunks. A boundary state is the piece that reaches or crosses a chunk's end; the
transfer matrix of a chunk tells which states at its start lead to which at its end.
Matrices combine associatively by the max-plus product, which leaves one state at
every boundary, and between its two states each chunk traces its own pieces. The
pieces of the model never continue over the start of a word, so within a chunk only
the parts before its first and after its last word start need this care.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.words import slices
from keyline.session import checkpoint_dir

SPACE = "▁"
#: Characters of a chunk; texts of more than twice as many are split.
CHUNK = 50_000

Piece = tuple[int, int]  # start and end in the text, which begins with the space that the model puts first


class Model:
    """A byte-pair model: the library's processor, and its merges for pieces next to chunk boundaries."""

    def __init__(self, proto: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        normal = [i for i in range(self.processor.get_piece_size())
                  if not (self.processor.is_control(i) or self.processor.is_byte(i) or self.processor.is_unknown(i))]
        self.ids = {self.processor.id_to_piece(i): i for i in normal}
        self.scores = {piece: self.processor.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.neighbours = lru_cache(1_000_000)(self._neighbours)

    def split(self, text: str) -> list[str]:
        """Pieces of a short string: the best merge first, the leftmost of equal ones."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(itertools.pairwise(parts)))
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _neighbours(self, left: str, right: str) -> bool:
        return self.split(left + right) == [left, right]

    def piece_ids(self, piece: str) -> list[int]:
        found = self.ids.get(piece)
        return [found] if found is not None else [self.processor.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()]


@lru_cache(maxsize=2)
def _model(proto: bytes) -> Model:
    return Model(proto)


def follow(model: Model, text: str, start: Piece, end: int) -> dict[Piece, Piece]:
    """Every piece that can come after ``start`` up to the first ones that end at ``end`` or later.

    Each is mapped to the piece before it, which is unique: the way to a piece is
    the encoding of the text up to there.
    """
    before, last = {}, {start[1]: start}
    for at in range(start[1], end):
        left = last.pop(at, None)
        if left is None:
            continue
        for stop in range(at + 1, min(at + model.longest, len(text)) + 1):
            right = text[at:stop]
            if (stop == at + 1 or right in model.ids) and (
                    left[0] == left[1] or model.neighbours(text[left[0]:at], right)):
                before[at, stop], last[stop] = left, (at, stop)
    return before


def way(model: Model, text: str, before: dict[Piece, Piece], piece: Piece) -> list[int]:
    """Ids of the pieces up to and with ``piece``, without the one that they follow."""
    out: list[list[int]] = []
    while piece in before:
        out.append(model.piece_ids(text[slice(*piece)]))
        piece = before[piece]
    return list(itertools.chain.from_iterable(reversed(out)))


def chunk_ways(model: Model, text: str, low: int, high: int) -> tuple[list[int], list[tuple[int, int, list[int]]]]:
    """Encode ``text[low:high]`` for every state at its boundaries.

    ``text`` also holds the longest piece's length of context on both sides, if
    there is more text. Returns the ids between the first and the last word start,
    and the finite entries of the transfer matrix as (state before, state after,
    ids). With word starts inside, every state before leads to every state after:
    the entries then are (state before, FREE, ids) and (FREE, state after, ids).
    """
    words = [k for k in range(low + 1, high) if text[k] == SPACE != text[k - 1]]
    starts = [(s, e) for s in range(max(0, low - model.longest), low) for e in range(low, min(s + model.longest, len(text)) + 1)
              if e == s + 1 or text[s:e] in model.ids] if low else [(0, 0)]
    first, last = (words[0], words[-1]) if words else (high, high)
    entries = []
    for start in starts:
        if start[1] > first and words:
            continue
        before = follow(model, text, start, first)
        for piece in {start, *before}:
            if piece[1] == first if words else piece[1] >= high > piece[0]:
                entries.append((_state(start, low), FREE if words else _state(piece, high), way(model, text, before, piece)))
    if not words:
        return [], entries
    before = follow(model, text, (last, last), high)
    entries += [(FREE, _state(piece, high), way(model, text, before, piece)) for piece in before if piece[1] >= high]
    # The library puts a space first; here it is the one that starts the word.
    return (model.processor.encode(text[first + 1:last].replace(SPACE, " ")) if last > first else []), entries


FREE = -1


def _state(piece: Piece, boundary: int) -> int:
    """A boundary state: how far its piece reaches to the left and to the right."""
    return (boundary - piece[0]) * 1000 + piece[1] - boundary


def matrix(entries: list[tuple[int, int, list[int]]]) -> dict[int, set[int]]:
    """The finite entries of a chunk's transfer matrix: states after, by state before."""
    ends = {after for before, after, _ in entries if before == FREE}
    out: dict[int, set[int]] = {}
    for before, after, _ in entries:
        if before != FREE:
            out.setdefault(before, set()).update(ends if after == FREE else {after})
    return out


def combine(left: dict[int, set[int]], right: dict[int, set[int]]) -> dict[int, set[int]]:
    """Max-plus product of two transfer matrices; all their finite entries are 0."""
    found = {a: set().union(*(right.get(b, ()) for b in between)) for a, between in left.items()}
    return {a: ends for a, ends in found.items() if ends}


def join_chunks(chunks: list[tuple[list[int], list[tuple[int, int, list[int]]]]]) -> list[int]:
    """The ids of a text from its chunks in order."""
    matrices = [matrix(entries) for _, entries in chunks]
    # What each state can still lead to, from every boundary to the end of the text.
    ahead = list(itertools.accumulate(reversed(matrices), lambda right, left: combine(left, right)))[::-1]
    out, state = [], next(iter(ahead[0]))
    for k, (middle, entries) in enumerate(chunks):
        after = {b for b in matrices[k][state] if (b in ahead[k + 1] if k + 1 < len(chunks) else b % 1000 == 0)}
        (state, before) = (after.pop(), state)
        ways = {(a, b): ids for a, b, ids in entries}
        if (before, state) in ways:
            out += ways[before, state]
        else:
            out += ways[before, FREE] + middle + ways[FREE, state]
    return out


def encode(docs: DataFrame, model_file: str, text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """All rows and columns of ``docs`` with ``piece_ids`` added: the ids of the text's pieces.

    ``model_file`` is a byte-pair SentencePiece model that the caller can read; its
    content goes to the tasks. The ids are those that the library gives for the
    whole text. A null text has null ids, an empty one none.
    """
    checkpoint_dir(docs.sparkSession)
    with open(model_file, "rb") as file:
        proto = file.read()
    columns = [c for c in docs.columns if c != "piece_ids"]
    rows = docs.select(F.struct(*columns).alias("_row"), F.col(text).alias("text"))
    kind = rows.schema["_row"].dataType.simpleString()
    giant = F.coalesce(F.length("text") > 2 * chunk, F.lit(False))
    whole = rows.where(~giant).mapInArrow(lambda b: _encode(b, proto), f"_row {kind}, piece_ids array<int>")
    large = rows.where(giant).withColumn("key", F.xxhash64("text"))
    parts = (large.select("key", "text").mapInArrow(lambda b: _chunks(b, proto, chunk),
                                                    "key long, part int, text string, low int, high int")
             .dropDuplicates(["key", "part"]))
    ways = parts.mapInArrow(lambda b: _ways(b, proto), "key long, part int, middle array<int>, "
                            "entries array<struct<before:int,after:int,ids:array<int>>>")
    joined = ways.groupBy("key").applyInArrow(lambda table: _joined(table), "key long, piece_ids array<int>")
    found = whole.unionByName(large.join(joined, "key").select("_row", "piece_ids"))
    return found.select(*[F.col("_row")[c].alias(c) for c in columns], "piece_ids")


def decode(docs: DataFrame, model_file: str, into: str = "text") -> DataFrame:
    """All rows of ``docs`` with the text of their ``piece_ids`` in column ``into``; null ids give a null text.

    This gives back the encoded text, except that the model's own mark for a space,
    U+2581, returns as a space.
    """
    with open(model_file, "rb") as file:
        proto = file.read()
    columns = [c for c in docs.columns if c != into]
    rows = docs.select(F.struct(*columns).alias("_row"), "piece_ids")
    kind = rows.schema["_row"].dataType.simpleString()
    found = rows.mapInArrow(lambda b: _decode(b, proto), f"_row {kind}, _text string")
    return found.select(*[F.col("_row")[c].alias(c) for c in columns], F.col("_text").alias(into))


def _id_lists(ids: list[list[int] | None]) -> pa.Array:
    return pa.array(ids, pa.list_(pa.int32()))


def _encode(batches: Iterator[pa.RecordBatch], proto: bytes) -> Iterator[pa.RecordBatch]:
    processor = _model(proto).processor
    for batch in slices(batches, "text", 1 << 20):
        texts = batch["text"].to_pylist()
        found = iter(processor.encode([t for t in texts if t is not None], num_threads=1))
        yield pa.record_batch({"_row": batch["_row"], "piece_ids": _id_lists([None if t is None else next(found) for t in texts])})


def _decode(batches: Iterator[pa.RecordBatch], proto: bytes) -> Iterator[pa.RecordBatch]:
    processor = _model(proto).processor
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.slice(at, 200)
            ids = part["piece_ids"].flatten().to_numpy().tolist()
            ends = np.cumsum(part["piece_ids"].value_lengths().fill_null(0).to_numpy()).tolist()
            lists = [ids[a:b] for a, b in zip([0, *ends], ends)]
            found = iter(processor.decode([x for x in lists if x]) if ids else ())
            texts = [next(found) if x else "" if known.as_py() else None for x, known in zip(lists, part["piece_ids"].is_valid())]
            yield pa.record_batch({"_row": part["_row"], "_text": pa.array(texts, pa.string())})


def _chunks(batches: Iterator[pa.RecordBatch], proto: bytes, chunk: int) -> Iterator[pa.RecordBatch]:
    around = _model(proto).longest
    for batch in slices(batches, "text", 1):
        text = SPACE + batch["text"][0].as_py().replace(" ", SPACE)
        for part, at in enumerate(range(0, len(text), chunk)):
            left = max(0, at - 2 * around)
            stop = min(at + chunk, len(text))
            yield pa.record_batch({
                "key": batch["key"], "part": pa.array([part], pa.int32()), "text": [text[left:stop + 2 * around]],
                "low": pa.array([at - left], pa.int32()), "high": pa.array([stop - left], pa.int32())})


def _ways(batches: Iterator[pa.RecordBatch], proto: bytes) -> Iterator[pa.RecordBatch]:
    model = _model(proto)
    kind = pa.list_(pa.struct({"before": pa.int32(), "after": pa.int32(), "ids": pa.list_(pa.int32())}))
    for batch in slices(batches, "text", 1):
        middle, entries = chunk_ways(model, *(batch[c][0].as_py() for c in ("text", "low", "high")))
        entries = [{"before": a, "after": b, "ids": ids} for a, b, ids in entries]
        yield pa.record_batch({"key": batch["key"], "part": batch["part"], "middle": _id_lists([middle]),
                               "entries": pa.array([entries], kind)})


def _joined(table: pa.Table) -> pa.Table:
    chunks = sorted(table.to_pylist(), key=lambda row: row["part"])
    ids = join_chunks([(c["middle"], [tuple(e.values()) for e in c["entries"]]) for c in chunks])
    return pa.table({"key": table["key"][:1], "piece_ids": _id_lists([ids])})
