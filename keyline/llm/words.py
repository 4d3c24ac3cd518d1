"""Vectorized views of text columns: word positions and word hashes of Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. These are single bytes in UTF-8, so words are
found on the raw bytes of an Arrow string column without making Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Bytes that separate words, as a regular expression class and for ``btrim``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODE = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
#: Positions for which powers are tabulated; longer inputs are hashed block by block.
_BLOCK = 1 << 20


def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    inverse = pow(base, -1, 2**64)
    out = []
    for factor in (base, inverse):
        column = np.full(_BLOCK + 1, factor, np.uint64)
        column[0] = 1
        out.append(np.multiply.accumulate(column))
    return out[0], out[1]


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    if base not in _POWERS:
        _POWERS[base] = _powers(base)
    return _POWERS[base]


BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """Hash ``codes[start:end]`` for each span; equal content gives equal hashes.

    Spans must be sorted by start. Each span shorter than a block is hashed with
    prefix sums; a longer one is folded block by block.
    """
    up, down = powers(base)
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = int(starts[at])
        stop = int(np.searchsorted(starts, origin + _BLOCK // 2))
        inside = np.flatnonzero(ends[at:stop] - origin > _BLOCK)
        if len(inside) and inside[0] == 0:  # one very long span
            total = np.uint64(0)
            for k, b in enumerate(range(origin, int(ends[at]), _BLOCK)):
                part = codes[b:min(b + _BLOCK, int(ends[at]))]
                total = total + mix((part * up[:len(part)]).sum(dtype=np.uint64, keepdims=True) + np.uint64(k))[0]
            out[at] = total
            at += 1
            continue
        if len(inside):
            stop = at + int(inside[0])
        last = int(ends[at:stop].max())
        part = codes[origin:last]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        s, e = starts[at:stop] - origin, ends[at:stop] - origin
        out[at:stop] = (sums[e] - sums[s]) * down[s]
        at = stop
    return mix(out + (ends - starts).astype(np.uint64))


class Words:
    """Words of the texts of one Arrow string array.

    ``text`` holds the bytes of all texts; word i is ``text[starts[i]:ends[i]]``
    and belongs to document ``doc[i]``. Words of document d are
    ``first[d]`` to ``first[d + 1]``.
    """

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
        data = column.buffers()[2]
        self.text = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
        self.bounds = offsets - offsets[0]
        word = ~_SPACE[self.text]
        first = np.zeros(len(self.text) + 1, bool)  # where a document begins, a word ends
        first[self.bounds] = True
        before = np.r_[False, word[:-1]] if len(word) else word
        after = np.r_[word[1:], False] if len(word) else word
        self.starts = np.flatnonzero(word & (~before | first[:-1]))
        self.ends = np.flatnonzero(word & (~after | first[1:])) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self.doc = np.repeat(np.arange(len(column)), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return span_hashes(_BYTE_CODE[self.text], self.starts, self.ends)


def runs(hashes: np.ndarray, length: int, base: int = BASES[0]) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by its first word."""
    starts = np.arange(max(0, len(hashes) - length + 1))
    return span_hashes(hashes, starts, starts + length, base)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        lengths = pa.compute.binary_length(batch[column].cast(pa.large_string())).fill_null(0)
        total = np.cumsum(np.asarray(lengths)) if len(batch) else np.zeros(0)
        at = 0
        while at < len(batch):
            before = total[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(at, stop - at)
            at = stop
