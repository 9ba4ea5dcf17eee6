"""Score texts with an interpolated modified Kneser-Ney model of word pairs.

Counts are made in Spark.  The model is stored as sorted hash arrays on shared
storage, which the scoring workers memory-map.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxflows.llm import words as w
from fxflows.llm.sorted_arrays import SortedArrays, write
from fxflows.llm.storage import new_folder, stored

#: Hash that stands for the end of a text among the words' hashes.
END = np.uint64(0x5E5E5E5E5E5E5E5E)
#: Word numbers and the begin mark fit below 32 bits.
_LOW = (1 << 32) - 1


class Model(NamedTuple):
    """``total`` and ``distinct`` training tokens, and the stored arrays of
    words, of what each word does as context and continuation, and of pairs."""

    total: int
    distinct: int
    words: dict
    roles: dict
    pairs: dict
    unseen: float


@lru_cache(maxsize=4)
def _opened(folder: str, columns: tuple, sizes: tuple) -> SortedArrays:
    return SortedArrays(folder, dict(columns), list(sizes))


def _open(table: dict) -> SortedArrays:
    """The table's arrays, mapped once per worker process."""
    return _opened(table["folder"], tuple(table["columns"].items()), tuple(table["sizes"]))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text's words, and where texts begin."""
    words = w.split(texts, lower=True)
    return np.insert(w.word_hashes(words), words.first[1:], END), words.first + np.arange(len(words.first))


def _counted(texts: DataFrame, name: str, keys) -> DataFrame:
    """Sum over all texts of how often ``keys(hashes, first)`` gives each key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in w.slices(batch.column(0)):
                key, n = np.unique(keys(*_tokens(part)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

    counts = texts.mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    return stored(counts, name)


def _ids(vocabulary: SortedArrays, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each word, the vocabulary's size where it is unknown, and its count."""
    distinct, back = np.unique(hashes, return_inverse=True)
    place, n = vocabulary.find(distinct, "n")
    return np.where(place < 0, vocabulary.first[-1], place).astype(np.uint64)[back], n[back]


def _pairs(ids: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Each token packed behind the one before it; a text's first behind a begin mark."""
    before = np.concatenate([[0], ids[:-1]]).astype(np.uint64)
    before[first[:-1]] = size + 1
    return (before << np.uint64(32)) | ids


def _discounts(counts: DataFrame, n: str) -> list[float]:
    """Discounts for counts of 1, 2, and 3 or more, from how many keys have
    counts 1 to 4; fixed ones where a small corpus has none of these."""
    have = {r[n]: r["count"] for r in counts.where(F.col(n) <= 4).groupBy(n).count().collect()}
    one, two, three, four = (have.get(i, 0) for i in range(1, 5))
    if not (one and two and three):
        return [0.5, 1.0, 1.5]
    y = one / (one + 2 * two)
    steps = (1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three)
    return [min(max(d, 0.0), float(i)) for i, d in enumerate(steps, 1)]


def _less(n: str, discounts: list[float]) -> Column:
    """The count ``n`` less its discount."""
    one, two, more = discounts
    return F.col(n) - F.when(F.col(n) == 1, one).when(F.col(n) == 2, two).otherwise(more)


def train(docs: DataFrame, text_col: str = "text", keep_from: int = 1) -> Model:
    """Count all texts of ``docs`` and store their model.

    All pairs are stored by default.  With a higher ``keep_from``, rarer pairs
    take part in the statistics alone: their share goes to the shorter context,
    so probabilities still add up to 1 over the known words and one unseen.
    """
    spark, texts = docs.sparkSession, docs.select(text_col)
    counts = _counted(texts, "words", lambda hashes, first: hashes)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    if distinct >= _LOW:
        raise ValueError("over 4 billion distinct words: split the corpus or normalise its words first")
    vocabulary = write(counts, new_folder(spark, "words"), distinct)

    def follow(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        return _pairs(_ids(_open(vocabulary), hashes)[0], first, distinct)

    pairs = _counted(texts, "pairs", follow)
    discounts = _discounts(pairs, "n")
    held = F.when(F.col("n") >= keep_from, _less("n", discounts)).otherwise(0.0)
    context, word = F.shiftrightunsigned("key", 32), F.col("key").bitwiseAND(F.lit(_LOW))
    as_context = F.struct(context.alias("key"), held.alias("held"), F.col("n"), F.lit(0).alias("before"))
    as_word = F.struct(word.alias("key"), F.lit(0.0).alias("held"), F.lit(0).cast("bigint").alias("n"), F.lit(1).alias("before"))
    roles = stored(
        pairs.select(F.explode(F.array(as_context, as_word)).alias("r"))
        .groupBy("r.key")
        .agg(F.sum("r.held").alias("held"), F.sum("r.n").alias("n"), F.sum("r.before").alias("before")),
        "roles",
    )
    followed = roles.where("before > 0")
    lower = _discounts(followed, "before")
    types, left = followed.agg(F.coalesce(F.sum("before"), F.lit(0)), F.coalesce(F.sum(_less("before", lower)), F.lit(0.0))).first()
    unseen = (1 - left / types if types else 1.0) / (distinct + 1)
    alone = F.when(F.col("before") > 0, _less("before", lower) / (types or 1)).otherwise(0.0) + unseen
    table = roles.select("key", alone.alias("alone"), F.when(F.col("n") > 0, 1 - F.col("held") / F.col("n")).otherwise(1.0).alias("back"), "n")
    kept = pairs.where(F.col("n") >= keep_from)
    share = kept.select("key", _less("n", discounts).cast("float").alias("more"))
    return Model(
        total,
        distinct,
        vocabulary,
        write(table, new_folder(spark, "roles"), distinct),
        write(share, new_folder(spark, "pairs"), kept.count()),
        unseen,
    )


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text.

    Tokens are what ASCII white space separates, A-Z lowered, and one end.
    Returns, with one row per row of ``docs``: ``id_col``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``base_score`` (single tokens, one
    added to each count) and ``score`` (the model).  A null text is an empty
    one: its end is scored.  An unseen word has the probability of all unseen
    words together.  Perplexity is ``10 ** (-score / n_tokens)``.  Other
    columns are ignored, whatever their names.
    """
    total, distinct, _, _, _, unseen = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, roles, pairs = _open(model.words), _open(model.roles), _open(model.pairs)
        for batch in batches:
            for row, part in w.slices(batch.column(1)):
                hashes, first = _tokens(part)
                ids, n = _ids(vocabulary, hashes)
                both, back = np.unique(_pairs(ids, first, distinct), return_inverse=True)
                _, more = pairs.find(both, "more")
                last, at = np.unique(both & np.uint64(_LOW), return_inverse=True)
                known, alone = roles.find(last, "alone")
                alone = np.where(known < 0, unseen, alone)[at]
                context, at = np.unique(both >> np.uint64(32), return_inverse=True)
                known, rest, seen = roles.find(context, "back", "n")
                rest, seen = np.where(seen > 0, rest, 1.0)[at], np.maximum(seen, 1)[at]
                chance = np.log10(more / seen + rest * alone)[back]
                base = np.log10((n + 1) / (total + distinct + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(part)),
                        pa.array(np.diff(first)),
                        *(pa.array(np.add.reduceat(x, first[:-1])) for x in ((n > 0).astype(np.int64), base, chance)),
                    ],
                    ["id", "n_tokens", "n_known", "base_score", "score"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
    return out.withColumnRenamed("id", id_col)
