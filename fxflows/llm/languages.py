"""Language of texts, also of texts that mix languages.

The letters' scripts narrow down the languages a word can be in.  Each word is
scored for these by its letter trigrams and as a whole, and Viterbi search over
the words' scores, with a penalty for each switch, labels spans of one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxflows.llm import words as w

#: Unicode ranges of scripts that tell languages apart; letters elsewhere are "other".
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}

#: Sizes of the hashed tables of trigrams and of whole words.
TRIGRAMS, WHOLE = 1 << 16, 1 << 16
#: Log-odds that a switch to another language must gain.
SWITCH = 12.0
#: Share of a language's letters from which a script counts as one of its own.
SCRIPT_SHARE = 0.01

_SLICE = 2 << 20
_LETTERS = w._table([range(0, 97), range(123, 128)])


class Model(NamedTuple):
    """``scores``: log-probability of each trigram and word bucket by language;
    ``scripts``: bit mask of each language's scripts."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


@lru_cache(maxsize=1)
def _script_table() -> np.ndarray:
    """Script number of every code point, 0 for what is no letter."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    table = np.full(0x110000, len(SCRIPTS) + 1, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for low, high in ranges:
            table[low : high + 1] = number
    return table * letters


class _Spelled(NamedTuple):
    words: w.Words
    scripts: np.ndarray  # bit mask of each word's scripts
    trigrams: np.ndarray  # bucket of the trigram around each byte of each word
    first: np.ndarray  # of each word, its first trigram
    whole: np.ndarray  # bucket of each word


def _spelled(texts: pa.Array) -> _Spelled:
    """Runs of letters in each text, with their features."""
    words = w.split(texts, _LETTERS, lower=True)
    data, table = words.data.astype(np.uint32), _script_table()
    lead = np.flatnonzero(data >= 0xC0)
    next_ = [data[np.minimum(lead + i, len(data) - 1)] & 0x3F for i in (1, 2, 3)] if len(lead) else []
    scripts = np.zeros(len(data), np.uint32)
    scripts[(data >= 97) & (data < 123)] = 1 << 1
    if len(lead):
        b = data[lead]
        two, three = (b & 0x1F) << 6 | next_[0], (b & 0x0F) << 12 | next_[0] << 6 | next_[1]
        four = (b & 0x07) << 18 | next_[0] << 12 | next_[1] << 6 | next_[2]
        point = np.where(b < 0xE0, two, np.where(b < 0xF0, three, np.minimum(four, 0x10FFFF)))
        scripts[lead] = np.left_shift(1, table[point].astype(np.uint32)) & ~np.uint32(1)
    if not len(words.start):
        none = np.zeros(0, np.int64)
        return _Spelled(words, none, none, none, none)
    size = words.end - words.start
    first = np.concatenate([[0], np.cumsum(size)[:-1]])
    at = np.arange(int(size.sum())) + np.repeat(words.start - first, size)
    before, after = data[at - 1], data[np.minimum(at + 1, len(data) - 1)]
    before[first] = after[first + size - 1] = 0
    trigrams = ((before << 16 | data[at] << 8 | after) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    whole = (w.word_hashes(words) & np.uint64(WHOLE - 1)).astype(np.int64) + TRIGRAMS
    return _Spelled(words, np.bitwise_or.reduceat(scripts[at], first), trigrams.astype(np.int64), first, whole)


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> Model:
    """Learn all languages named in ``lang_col`` from all texts that have one.

    Each task counts features in tables of fixed size, so what is gathered is
    bounded by the number of languages, not by the corpus.  Rows without a
    language or text are left out.
    """
    size = TRIGRAMS + WHOLE + 32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            for row, part in w.slices(batch.column(1), _SLICE):
                text = _spelled(part)
                owner = np.repeat(names[row : row + len(part)], text.words.count)
                for name in set(owner.tolist()):
                    mine, counts = owner == name, seen.setdefault(name, np.zeros(size, np.int64))
                    length = text.words.end - text.words.start
                    counts += np.bincount(text.trigrams[np.repeat(mine, length)], minlength=size)
                    counts += np.bincount(text.whole[mine], minlength=size)
                    for script in range(1, len(SCRIPTS) + 2):
                        counts[TRIGRAMS + WHOLE + script] += np.count_nonzero(text.scripts[mine] >> script & 1)
        for name, counts in seen.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], ["lang", "at", "n"])

    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(lang_col, text_col)
    counts = labelled.mapInArrow(run, "lang string, at bigint, n bigint").groupBy("lang", "at").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(counts["lang"].to_pylist(), dtype=object)
    languages = sorted(set(names.tolist()))
    table = np.zeros((size, len(languages)))
    table[counts["at"].to_numpy(), np.searchsorted(languages, names) if len(names) else []] = counts["n"].to_numpy()
    words = table[TRIGRAMS : TRIGRAMS + WHOLE].sum(axis=0)
    own = table[TRIGRAMS + WHOLE :] > SCRIPT_SHARE * words
    parts = [t + 0.5 for t in (table[:TRIGRAMS], table[TRIGRAMS : TRIGRAMS + WHOLE])]
    scores = np.concatenate([np.log(t / t.sum(axis=0)) for t in parts]).astype(np.float32)
    return Model(languages, scores, (own * (1 << np.arange(32))[:, None]).sum(axis=0).astype(np.uint32))


def _word_scores(text: _Spelled, model: Model) -> np.ndarray:
    """Score of each word in each language; languages whose scripts lack the
    word's are out, unless that leaves none."""
    scores = np.add.reduceat(model.scores[text.trigrams], text.first, axis=0) + model.scores[text.whole]
    fits = (text.scripts[:, None] & model.scripts[None, :]) != 0
    fits |= ~fits.any(axis=1, keepdims=True)
    scores -= scores.max(axis=1, keepdims=True)
    return np.where(fits, scores, -1e4)


def _best_path(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Language of each word on each text's best path.  Word t of all texts is
    handled at once, longest texts first, so a step costs the same for one
    text as for thousands."""
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, count = first[:-1][order], count[order]
    active = np.searchsorted(-count, -np.arange(1, int(count[0]) + 1), "right") if len(count) else []
    stay, jump = np.ones(scores.shape, bool), np.zeros(len(scores), np.int16)
    total = scores[begin[: active[0]]] if len(active) else scores
    last = np.zeros(len(count), np.int16)
    for t in range(1, len(active)):
        n = active[t]
        if n < len(total):
            last[n : len(total)] = total[n:].argmax(axis=1)
            total = total[:n]
        at, top = begin[:n] + t, total.argmax(axis=1)
        moved = total[np.arange(n), top][:, None] - SWITCH
        stay[at], jump[at] = total >= moved, top
        total = np.maximum(total, moved) + scores[at]
    if len(active):
        last[: len(total)] = total.argmax(axis=1)
    path = np.zeros(len(scores), np.int16)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        path[at] = last[:n]
        last[:n] = np.where(stay[at, last[:n]], last[:n], jump[at])
    return path


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Label every text with its main language and its spans of one language.

    Returns, with one row per row of ``docs``: ``id_col``, ``lang_pred``,
    ``score`` (that language's share of the text's letters, in bytes) and
    ``spans``, an array of (lang, first_word, n_words) over the text's runs of
    letters.  A text that is null or has no letter is ``und``, with score 0 and
    no spans, as is every text if no language was learned.  Ties go to the
    language that comes first in the alphabet.  Other columns are ignored.
    """
    names = np.array([*model.languages, "und"], dtype=object)
    n, kind = len(model.languages), docs.schema[id_col].dataType.simpleString()
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in w.slices(batch.column(1), _SLICE):
                text = _spelled(part)
                lettered = text.scripts != 0
                first = np.concatenate([[0], np.cumsum(lettered)])[text.words.first]
                share, path = np.zeros((len(part), n + 1)), np.zeros(0, np.int16)
                owner = np.repeat(np.arange(len(part)), np.diff(first))
                if n and len(owner):
                    path = _best_path(_word_scores(text, model)[lettered], first)
                    size = (text.words.end - text.words.start)[lettered]
                    share = np.bincount(owner * (n + 1) + path, size, len(part) * (n + 1)).reshape(-1, n + 1)
                whole = share.sum(axis=1)
                best = np.where(whole > 0, share.argmax(axis=1), n)
                edge = np.flatnonzero(np.diff(path, prepend=-1).astype(bool) | (np.diff(owner, prepend=-1) != 0)) if len(path) else np.zeros(0, np.int64)
                runs = pa.StructArray.from_arrays(
                    [
                        pa.array(names[path[edge]], pa.string()),
                        pa.array((edge - first[owner[edge]]).astype(np.int32)),
                        pa.array(np.diff(edge, append=len(path)).astype(np.int32)),
                    ],
                    fields=list(span),
                )
                offsets = np.searchsorted(owner[edge], np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(part)),
                        pa.array(names[best], pa.string()),
                        pa.array(share[np.arange(len(part)), best] / np.maximum(whole, 1)),
                        pa.ListArray.from_arrays(pa.array(offsets), runs),
                    ],
                    ["id", "lang_pred", "score", "spans"],
                )

    schema = f"id {kind}, lang_pred string, score double, spans array<struct<lang: string, first_word: int, n_words: int>>"
    return docs.select(id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)
