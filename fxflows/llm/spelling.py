"""Group spelling variants: words that differ by a single letter.

A word is a point whose coordinates say how often it holds each letter.  One
edit moves it by a squared distance of at most two, so a matrix product over
blocks of words finds all candidates at once, and only these are compared letter
by letter.

Blocks are small: letters are dealt into a few classes, and a block holds the
words with the same number of letters of each class.  One edit leads to the same
block or to one of a few others, among them those of the next length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxflows.llm import words as w
from fxflows.llm.storage import stored

#: Letter classes that make up a block.
CLASSES = 8
#: Coordinates of a word; letters that share one only add candidates.
AXES = 64
#: Words of one block that a task holds; larger blocks are dealt over several tiles.
TILE = 2048
#: Words compared with a tile at once.
GUESTS_AT_ONCE = 4096

#: One random number a class.  A block's number is the sum over its words' letters,
#: so that an edit adds or subtracts a known amount.
_STEPS = w.mix(np.arange(1, CLASSES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _letters_only(texts: pa.Array) -> pa.Array:
    """Texts with a blank for every byte outside ``A-Za-z`` and U+00C0 to U+00FF."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    accented = data == 0xC3  # the first byte of U+00C0 to U+00FF and of nothing else
    accented[1:] |= accented[:-1].copy()
    letter = accented | ((data | 32) - np.uint8(97) < 26)
    blanked = np.where(letter, data, np.uint8(32))
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(blanked))


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts, A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in w.slices(batch.column(0)):
                found = w.split(_letters_only(texts), lower=True)
                long = found.end - found.start >= least_letters
                found = w.Words(found.data, found.start[long], found.end[long], found.first)
                _, first, n = np.unique(w.word_hashes(found), return_index=True, return_counts=True)
                raw = found.data.tobytes()
                spelled = pa.array([raw[a:b] for a, b in zip(found.start[first].tolist(), found.end[first].tolist())], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_pydict({"word": spelled, "n": pa.array(n, pa.int64())}).filter(pc.greater_equal(pc.utf8_length(spelled), least_letters))

    counted = docs.select(text_col).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Spelled(NamedTuple):
    """Words with their letters: word i has ``codes[first[i]:first[i] + size[i]]``
    and the point ``points[i]``."""

    words: pa.Array
    n: np.ndarray
    codes: np.ndarray
    first: np.ndarray
    size: np.ndarray
    points: np.ndarray

    def part(self, a: int, b: int) -> Spelled:
        return Spelled(self.words.slice(a, b - a), self.n[a:b], self.codes, self.first[a:b], self.size[a:b], self.points[a:b])


def _spelled(words: pa.Array, n: np.ndarray) -> Spelled:
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    size = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    at = np.repeat(np.arange(len(size)), size) * AXES + codes % AXES
    points = np.bincount(at, minlength=len(size) * AXES).reshape(len(size), AXES).astype(np.float32)
    return Spelled(words, n, codes, np.cumsum(size) - size, size, points)


def _joined(a: Spelled, b: Spelled) -> Spelled:
    return _spelled(pa.concat_arrays([a.words, b.words]), np.concatenate([a.n, b.n]))


def _alike(a: Spelled, i: np.ndarray, b: Spelled, j: np.ndarray, backwards: bool) -> np.ndarray:
    """Letters that words ``i`` of ``a`` and ``j`` of ``b`` share at the start, or at the end."""
    least = np.minimum(a.size[i], b.size[j])
    same, open_, step = np.zeros(len(i), np.int64), np.arange(len(i)), 0
    at_a, at_b = (s.first[k] + (s.size[k] - 1 if backwards else 0) for s, k in ((a, i), (b, j)))
    sign = -1 if backwards else 1
    while True:
        open_ = open_[least[open_] > step]
        open_ = open_[a.codes[at_a[open_] + sign * step] == b.codes[at_b[open_] + sign * step]]
        if not len(open_):
            return same
        step += 1
        same[open_] = step


def near_pairs(home: Spelled, guests: Spelled) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words in ``home`` and ``guests`` that differ by exactly one letter."""
    def extended(points: np.ndarray, left: bool) -> np.ndarray:
        norm, one = (points * points).sum(axis=1, keepdims=True), np.ones((len(points), 1), np.float32)
        return np.hstack([2 * points, -norm, -one] if left else [points, one, norm])

    # 2ab - a² - b² is the squared distance below zero.
    i, j = np.nonzero(extended(home.points, True) @ extended(guests.points, False).T >= -2)
    close = np.abs(home.size[i] - guests.size[j]) <= 1
    i, j = i[close], j[close]
    longer = np.maximum(home.size[i], guests.size[j])
    start = _alike(home, i, guests, j, False)
    differ = start < longer
    i, j, start, longer = i[differ], j[differ], start[differ], longer[differ]
    near = start + _alike(home, i, guests, j, True) >= longer - 1
    return i[near], j[near]


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word at home in its own block (``guest`` 0), as a guest there (1), and
    as a guest in the blocks one edit away (2), of each two such blocks only one."""
    one, other = np.array(list(combinations(range(CLASSES), 2))).T
    away = np.concatenate([_STEPS, _STEPS[one] - _STEPS[other]])
    for batch in batches:
        size = pc.utf8_length(batch["word"]).to_numpy(zero_copy_only=False)
        codes = np.frombuffer("".join(batch["word"].to_pylist()).encode("utf-32-le"), np.uint32)
        up_to = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_STEPS[codes % CLASSES])])
        end = np.cumsum(size)
        block = up_to[end] - up_to[end - size]
        for guest, step in [(0, np.uint64(0)), (1, np.uint64(0))] + [(2, s) for s in away]:
            yield pa.RecordBatch.from_pydict({
                "block": pa.array((block - step).view(np.int64)),
                "guest": pa.array(np.full(len(block), guest, np.int32)),
                "word": batch["word"], "n": batch["n"],
            })


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the guests of each tile with the words at home there, which come first."""
    at, home = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        here = _spelled(batch["word"], batch["n"].to_numpy())
        block, tile, guest = (batch[c].to_numpy() for c in ("block", "tile", "guest"))
        edges = np.flatnonzero((np.diff(block, prepend=block[0]) != 0) | (np.diff(tile, prepend=tile[0]) != 0) | (np.diff(guest, prepend=guest[0]) != 0))
        edges = [0, *edges.tolist(), len(block)]
        for a, b in zip(edges, edges[1:]):
            if not guest[a]:
                home = _joined(home, here.part(a, b)) if at == (block[a], tile[a]) else here.part(a, b)
                at = block[a], tile[a]
                continue
            if at != (block[a], tile[a]):
                continue  # no word is at home in this tile
            for c in range(a, b, GUESTS_AT_ONCE):
                visiting = here.part(c, min(b, c + GUESTS_AT_ONCE))
                i, j = near_pairs(home, visiting)
                ends = [(home, i, visiting, j), (visiting, j, home, i)][: guest[a]]  # both words are at home in one block
                for one, x, other, y in ends:
                    if len(x):
                        yield pa.RecordBatch.from_pydict({"word": one.words.take(pa.array(x)), "near": other.words.take(pa.array(y)), "near_n": pa.array(other.n[y])})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, each once, and ``n``) that differ by one
    letter, in both directions: ``word``, ``near`` and the latter's ``near_n``."""
    visits = stored(words.select("word", "n").mapInArrow(_visits, "block bigint, guest int, word string, n bigint"), "block-visits")
    tiles = visits.where("guest = 0").groupBy("block").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    own_tile = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    dealt = visits.join(tiles, "block").select(
        "block", F.explode(F.when(F.col("guest") == 0, F.array(own_tile)).otherwise(every)).alias("tile"), "guest", "word", "n"
    )
    sorted_ = dealt.repartition("block", "tile").sortWithinPartitions("block", "tile", "guest")
    return sorted_.mapInArrow(_links, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """Last form of each ``word`` that has a ``form``.

    Every step doubles the way covered.  A form is several times as frequent as
    its word, so chains are short.
    """
    way = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = way.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(way.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        way = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return way


def variants(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word with the form it is probably a misspelling of.

    Words are runs of ``A-Za-z`` and U+00C0 to U+00FF, A-Z in lower case, of at
    least ``least_letters`` letters and ``least_count`` occurrences.  Two are near
    if one letter inserted, deleted or replaced makes them equal.  A word's
    ``form`` is its most frequent near word, the first in code-point order among
    equals, if that is at least ``ratio`` times as frequent; ``root`` follows the
    forms to the last, and is the word itself without one.

    Null and empty texts have no words; repeated rows count as often as they
    stand; an empty table gives no rows.  Other columns are ignored.
    """
    words = stored(word_counts(docs, text_col, least_letters, least_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    common = -F.col("best.less") >= ratio * F.col("n")
    formed = stored(
        found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")),
        "word-forms",
    )
    rooted = formed.join(_roots(formed.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
