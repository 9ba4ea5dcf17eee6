"""Words of whole texts as arrays.

A batch of texts is split into words and hashed in a few array passes over its
bytes, so the work per word stays small however long one text is.  Word
classes here only treat ASCII bytes as separators, so UTF-8 needs no decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a single longer text is a slice of its own.
SLICE_BYTES = 8 << 20

_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_LOW = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _table(separators: list[range]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for r in separators:
        table[list(r)] = False
    return table


#: Everything but ASCII white space: ``[^\x20\x09-\x0D]+``.
SPACED = _table([range(9, 14), range(32, 33)])
#: Digits, lower-case letters and all non-ASCII: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+``.
ALNUM = _table([range(0, 48), range(58, 97), range(123, 128)])


class Words(NamedTuple):
    """Words of consecutive texts: byte ranges into ``data``, and for text i
    the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    def text(self, i: int, j: int) -> bytes:
        """Bytes from word i to before word j, as they stand in the text."""
        return self.data[self.start[i] : self.end[j - 1]].tobytes()


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into runs of about ``limit`` bytes, with their first row."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_string())
        ends = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset :][1 : len(chunk) + 1] if len(chunk) else []
        at = 0
        while at < len(chunk):
            base = ends[at - 1] if at else np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset]
            to = max(at + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield row + at, chunk.slice(at, to - at)
            at = to
        row += len(chunk)


def split(texts: pa.Array, kind: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Words of each text; a null text has none."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset :][: len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = kind[data]
    change = np.empty(len(data) + 1, dtype=bool)
    change[0] = inside[0]
    np.not_equal(inside[1:], inside[:-1], out=change[1:])
    edges = np.flatnonzero(change)
    start, end = edges[::2], edges[1::2]
    # Texts lie side by side: cut the words that run across a border.
    cut = offsets[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(data))])
    cut = cut[inside[cut] & inside[cut - 1]]
    if len(cut):
        start = np.sort(np.concatenate([start, cut]), kind="stable")
        end = np.sort(np.concatenate([end, cut]), kind="stable")
    return Words(data, start, end, np.searchsorted(start, offsets, "left"))


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * _M2
    h = (h ^ (h >> np.uint64(27))) * _M3
    return h ^ (h >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """64-bit hash of each word's bytes, eight bytes a step."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray(shape=(len(padded) - 7,), dtype="<u8", buffer=padded.data, strides=(1,))
    left = words.end - words.start
    hashes = mix(left.astype(np.uint64) * _M1)
    at, rows = words.start, slice(None)
    while len(left):
        hashes[rows] = mix(hashes[rows] * _M1 + (eight[at] & _LOW[np.minimum(left, 8)]))
        more = left > 8
        rows = np.flatnonzero(more) if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes


def join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two sequences in a row, from the hashes of each."""
    return mix(a * _M1 + b)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; the last n - 1 positions,
    which lack words, are left out."""
    size, done, out, power = len(hashes) - n + 1, 0, None, hashes
    if size <= 0:
        return np.zeros(0, np.uint64)
    span = 1
    while True:
        if n & span:
            part = power[done : done + size]
            out = part if out is None else join_hashes(out, part)
            done += span
        if 2 * span > n:
            return out.copy() if out is hashes or out.base is not None else out
        power, span = join_hashes(power[:-span], power[span:]), 2 * span


def room(words: Words) -> np.ndarray:
    """Words from each word to the end of its text, itself included."""
    return np.repeat(words.first[1:], words.count) - np.arange(len(words.start))


def sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        x, span = pick(x[:-span], x[span:]), 2 * span
    return pick(x[: len(x) - (width - span)], x[width - span :])


class Winnowed(NamedTuple):
    """Fingerprints of a slice: word positions ``at`` and k-gram hashes
    ``print``; ``least`` is the smallest k-gram hash of the window at each word,
    the largest hash where the text has no such window."""

    at: np.ndarray
    print: np.ndarray
    least: np.ndarray


def gram_size(span: int) -> int:
    """Words per hashed k-gram so that every shared run of ``span`` words shares a fingerprint."""
    return max(1, min((span + 1) // 2, 8))


def winnow(words: Words, hashes: np.ndarray, span: int) -> Winnowed:
    """Keep the smallest k-gram hash of every window of ``span`` words.

    Texts that share ``span`` words in a row share a whole window and so its
    smallest hash.  Equal smallest hashes are all kept.
    """
    size, none = gram_size(span), np.uint64(2**64 - 1)
    if len(hashes) < span:
        return Winnowed(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.full(len(hashes), none))
    whole = room(words)[: len(hashes) - span + 1] >= span
    grams = gram_hashes(hashes, size)
    least = sliding(np.minimum, grams, span - size + 1)
    # A k-gram is kept if it is the smallest of some window that holds it.
    edge = np.zeros(span - size, np.uint64)
    most = sliding(np.maximum, np.concatenate([edge, np.where(whole, least, 0), edge]), span - size + 1)
    at = np.flatnonzero((most == grams) & (grams > 0))
    return Winnowed(at, grams[at], np.concatenate([np.where(whole, least, none), np.full(span - 1, none)]))
