"""Quality rules from how a public tokenizer cuts a text.

Ordinary prose of a language gives about the same number of characters for each
token, few tokens that spell out bytes, and a token entropy that depends on its
length alone.  Texts outside these bands are rejected.  The bands are learned
from all texts, for each language (or script, where no language is known) and
each length class.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxflows.llm import words as w
from fxflows.llm.languages import SCRIPTS
from fxflows.llm.storage import stored

#: Bytes of a word or line that are hashed and encoded at once; longer ones are cut.
PART = 256
#: Words encoded in one call.
ENCODED_AT_ONCE = 50_000
#: A band reaches this many quartile distances beyond the quartiles ...
REACH = 3.0
#: ... and at least this share of the median to both sides of it.
LEAST_WIDTH = 0.05

_LINES = w._table([range(10, 11)])
_SYMBOLS = ~w._table([range(ord(c), ord(c) + 1) for c in "#*$%&|<>"])
_LEADS = w._table([range(128, 192)]) & w.SPACED

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_tokens bigint, chars_per_token double, byte_share double, entropy double, script string"
)


class Parts(NamedTuple):
    """Spans cut into parts of at most ``PART`` bytes, between characters."""

    start: np.ndarray
    end: np.ndarray
    span: np.ndarray
    hashes: np.ndarray


def _parts(spans: w.Words) -> Parts:
    size = np.maximum(-(-(spans.end - spans.start) // PART), 1)
    span = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(span)) - np.repeat(np.cumsum(size) - size, size)
    start = spans.start[span] + PART * place
    later = np.flatnonzero(place)
    for _ in range(3):  # a character has at most three bytes after its first
        start[later] += (spans.data[np.minimum(start[later], len(spans.data) - 1)] & 0xC0) == 0x80
    end = np.append(start[1:], 0)
    last = np.append(place[1:] == 0, True) if len(place) else np.zeros(0, bool)
    end = np.where(last, spans.end[span], end[: len(start)])
    return Parts(start, end, span, w.join_hashes(w.word_hashes(w.Words(spans.data, start, end, spans.first)), place.astype(np.uint64)))


def _span_hashes(parts: Parts, spans: int) -> np.ndarray:
    """Hash of each whole span from those of its parts."""
    return np.add.reduceat(parts.hashes, np.searchsorted(parts.span, np.arange(spans))) if spans else parts.hashes


def _script_of(words: list[str]) -> np.ndarray:
    """Number in ``SCRIPTS`` of each word's first letter of a known script, 0 if it has none."""
    edges = [(low, high, i) for i, ranges in enumerate(SCRIPTS.values(), 1) for low, high in ranges]
    low, high, number = (np.array(x) for x in zip(*sorted(edges)))
    codes = np.array([next((ord(c) for c in word if c.isalpha()), 0) for word in words], np.int64)
    at = np.maximum(np.searchsorted(low, codes, "right") - 1, 0)
    return np.where((low[at] <= codes) & (codes <= high[at]), number[at], 0)


def _measure(texts: pa.Array, model) -> dict[str, pa.Array]:
    found = w.split(texts)
    size, doc = len(texts), np.repeat(np.arange(len(texts)), found.count)
    parts = _parts(found)

    def total(kind: np.ndarray) -> np.ndarray:
        """Bytes of a kind that only words have, by text."""
        up_to = np.concatenate([[0], np.cumsum(kind[found.data])])
        return np.bincount(doc, up_to[found.end] - up_to[found.start], size).astype(np.int64)

    out = {"n_words": found.count, "word_chars": total(_LEADS), "n_symbols": total(_SYMBOLS)}

    lines = w.split(texts, _LINES)
    up_to = np.concatenate([[0], np.cumsum(w.SPACED[lines.data])])
    filled = up_to[lines.end] > up_to[lines.start]
    line_doc = np.repeat(np.arange(size), lines.count)[filled]
    keys = w.join_hashes(_span_hashes(_parts(lines), len(lines.start))[filled], line_doc.astype(np.uint64))
    out["n_dup_lines"] = np.bincount(line_doc, minlength=size) - np.bincount(line_doc[np.unique(keys, return_index=True)[1]], minlength=size)

    threes = w.gram_hashes(_span_hashes(parts, len(doc)), 3)
    at = np.flatnonzero(w.room(found)[: len(threes)] >= 3)
    _, same, times = np.unique(w.join_hashes(threes[at], doc[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(doc), bool)
    for shift in range(3):
        repeated[at[times[same] > 1] + shift] = True
    out["n_repeat_words"] = np.bincount(doc[repeated], minlength=size)

    # Each distinct word is encoded once, then its tokens are dealt to the texts.
    _, first, same = np.unique(parts.hashes, return_index=True, return_inverse=True)
    raw = found.data.tobytes()
    tokens, counts, scripts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(first), ENCODED_AT_ONCE):
        lot = first[i : i + ENCODED_AT_ONCE]
        spelled = [raw[a:b].decode() for a, b in zip(parts.start[lot].tolist(), parts.end[lot].tolist())]
        encoded = model.encode(spelled, num_threads=1)
        counts.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        tokens.append(np.fromiter(chain.from_iterable(encoded), np.int64, counts[-1].sum()))
        scripts.append(_script_of(spelled))
    tokens, counts, scripts = np.concatenate(tokens), np.concatenate(counts), np.concatenate(scripts)
    begin, many, owner = (np.cumsum(counts) - counts)[same], counts[same], doc[parts.span]
    spot = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - begin, many)
    pairs = np.repeat(owner, many) * model.vocab_size() + tokens[spot]
    pairs.sort()
    edges = np.flatnonzero(np.diff(pairs, prepend=-1))
    times, of, token = np.diff(edges, append=len(pairs)), pairs[edges] // model.vocab_size(), pairs[edges] % model.vocab_size()
    spelled_out = np.fromiter(map(model.is_byte, range(model.vocab_size())), bool, model.vocab_size())

    all_tokens = np.bincount(of, times, size)
    some = np.maximum(all_tokens, 1)
    out["n_tokens"] = all_tokens.astype(np.int64)
    out["chars_per_token"] = out["word_chars"] / some
    out["byte_share"] = np.bincount(of, times * spelled_out[token], size) / some
    out["entropy"] = np.log2(some) - np.bincount(of, times * np.log2(times), size) / some
    known = len(SCRIPTS) + 1
    most = np.bincount(owner * known + scripts[same], minlength=size * known).reshape(size, known)[:, 1:]
    names = np.array([*SCRIPTS, "other"])
    out["script"] = names[np.where(most.any(axis=1), most.argmax(axis=1), known - 1)]
    return {name: pa.array(values) for name, values in out.items()}


def measure(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts and token statistics of every whole text: ``id``, ``lang`` and ``MEASURES``."""
    picked = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            for row, texts in w.slices(batch.column(2)):
                mine = {name: batch.column(i).slice(row, len(texts)) for i, name in enumerate(("id", "lang"))}
                yield pa.RecordBatch.from_pydict(mine | _measure(texts, model))

    return picked.mapInArrow(run, f"id {picked.schema[0].dataType.simpleString()}, lang string, {MEASURES}")


def _base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _bands(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each statistic by kind of text.

    Copies of a text count once, so that one text copied many times does not
    set the bands.  Values are rounded before Spark counts them, so the quartiles
    are exact and need little memory.
    """
    names = ["chars_per_token", "byte_share", "entropy"]
    values = measured.where(~_base_failed()).select("kind", "length", *names).distinct()
    at = values.groupBy("kind", "length").agg(*[F.percentile(F.round(n, 3), [0.25, 0.5, 0.75]).alias(n) for n in names])

    def band(name: str) -> list[Column]:
        low, middle, high = (F.col(name)[i] for i in range(3))
        beyond = REACH * (high - low)
        return [
            F.least(low - beyond, (1 - LEAST_WIDTH) * middle).alias(f"{name}_low"),
            F.greatest(high + beyond, (1 + LEAST_WIDTH) * middle).alias(f"{name}_high"),
        ]

    return at.select("kind", "length", *[edge for name in names for edge in band(name)])


def default_model() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def judge(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Token statistics of every text and whether it is kept.

    A text fails at once (``base_failed``) with fewer than 50 words, or if over
    half of them stand in runs of three words that recur in it.  Of the others,
    those are ``kept`` whose characters for each token, share of spelled-out bytes
    and token entropy lie within the bands of their language and length class
    (number of words, by powers of two).  A byte share may always be as high as 0.1.

    One row a row of ``docs``, repeated rows and ids included; a null or empty
    text has no words and fails.  Without a language the script of most words
    takes its place.  Other columns are ignored.  A word of over 256 bytes is
    encoded in parts.
    """
    measured = measure(docs, model_file, id_col, text_col, lang_col)
    kind = F.coalesce(F.concat(F.lit("language "), "lang"), F.concat(F.lit("script "), "script"))
    length = F.floor(F.log2(F.greatest("n_words", F.lit(1)))).cast("int")
    measured = stored(measured.withColumn("kind", kind).withColumn("length", length), "token-statistics")
    inside = (
        F.col("chars_per_token").between(F.col("chars_per_token_low"), F.col("chars_per_token_high"))
        & (F.col("byte_share") <= F.greatest("byte_share_high", F.lit(0.1)))
        & F.col("entropy").between(F.col("entropy_low"), F.col("entropy_high"))
    )
    bands = stored(_bands(measured), "token-bands")  # its size is known now, so Spark broadcasts it while it is small
    return (
        measured.join(bands, ["kind", "length"], "left")
        .withColumn("base_failed", _base_failed())
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .select(
            F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "n_tokens", "chars_per_token", "byte_share", "entropy", "kind",
        )
    )
