"""Find benchmark passages in training documents by winnowing.

Both sides keep the smallest hash of word k-grams in every sliding window, so
any run of words as long as a window shares a fingerprint.  The fingerprints
are joined, each hit is extended to the windows around it, and a window counts
only if its words equal a benchmark window's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxflows.llm import words as w
from fxflows.llm.storage import row_key, stored

WINDOW = 10


def _prints(table: DataFrame, lengths: list[int]) -> DataFrame:
    """``key``, ``length``, ``at`` and ``print`` of each fingerprint, for runs of each length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column(0))
            for row, texts in w.slices(batch.column(1)):
                words = w.split(texts, w.ALNUM, lower=True)
                hashes = w.word_hashes(words)
                owner = np.repeat(np.arange(len(texts)), words.count)
                for length in lengths:
                    found = w.winnow(words, hashes, length)
                    text = owner[found.at]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys[row + text]),
                            pa.array(np.full(len(text), length, np.int32)),
                            pa.array((found.at - words.first[text]).astype(np.int32)),
                            pa.array(found.print.view(np.int64)),
                        ],
                        ["key", "length", "at", "print"],
                    )

    return table.mapInArrow(run, "key bigint, length int, at int, print bigint")


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """Every run of ``window`` words of each item, or all its words if it has fewer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in w.slices(batch.column(1)):
                words = w.split(texts, w.ALNUM, lower=True)
                out = []
                for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                    own, size = [words.text(j, j + 1).decode() for j in range(a, b)], min(window, b - a)
                    name = batch.column(0)[row + i].as_py()
                    out += [(name, size, " ".join(own[j : j + size])) for j in range(len(own) - size + 1) if own]
                names, sizes, runs = zip(*out) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), pa.array(sizes, pa.int32()), pa.array(runs, pa.string())], ["item", "length", "run"]
                )

    return items.mapInArrow(run, "item string, length int, run string").distinct()


def _runs_at_hits(docs: DataFrame) -> DataFrame:
    """``key``, ``n_words`` and the ``runs`` of words around each row's ``hits``."""

    def extended(words: w.Words, first: int, last: int, hits: list[dict]) -> list[dict]:
        starts = set()
        for hit in hits:
            length, at = hit["length"], first + hit["at"]
            reach = length - w.gram_size(length)
            starts.update((s, length) for s in range(max(first, at - reach), min(at, last - length) + 1))
        text = {s: words.text(s, s + 1).decode() for s in {s + i for s, length in starts for i in range(length)}}
        return [{"at": s - first, "length": n, "run": " ".join(text[i] for i in range(s, s + n))} for s, n in sorted(starts)]

    kind = pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("run", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in w.slices(batch.column(1)):
                words = w.split(texts, w.ALNUM, lower=True)
                hits = batch.column(2).slice(row, len(texts)).to_pylist()
                runs = [extended(words, int(a), int(b), h) if h else [] for a, b, h in zip(words.first[:-1], words.first[1:], hits)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(words.count), pa.array(runs, kind)], ["key", "n_words", "runs"]
                )

    return docs.mapInArrow(run, "key bigint, n_words bigint, runs array<struct<at int, length int, run string>>")


def _covered(spans: Column) -> Column:
    """Words under at least one of the (at, length) spans."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda acc, s: F.struct(
            (acc.n + F.greatest(F.lit(0), s["at"] + s["length"] - F.greatest(acc.reach, s["at"]))).alias("n"),
            F.greatest(acc.reach, s["at"] + s["length"]).alias("reach"),
        ),
        lambda acc: acc.n,
    )


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Words of each document that lie in a passage of some benchmark item.

    A passage is ``window`` words of an item in a row, or the whole item if it
    is shorter; words are lower-cased runs of letters, digits and non-ASCII
    characters.  Returns, with one row per row of ``docs``: ``id_col``,
    ``row_key``, ``n_words``, ``n_hit`` and ``items``, the sorted ids (as
    strings) of the items found.  Null and empty texts have no words and no
    hits; items without words are never found, items without an id are found
    but not named.  Other columns are ignored, whatever their names.
    """
    known = stored(_item_windows(items.select(F.col(item_id_col).cast("string"), item_text_col), window), "item-windows")
    lengths = [r.length for r in known.select("length").distinct().collect()]  # at most ``window`` values
    wanted = stored(
        _prints(known.select(F.lit(0).cast("bigint"), "run", "length"), lengths).select("length", "print").distinct(), "item-prints"
    )
    texts = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    hits = (
        _prints(texts, lengths)
        .join(wanted, ["length", "print"], "left_semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("length", "at")).alias("hits"))
    )
    runs = stored(_runs_at_hits(texts.join(stored(hits, "hits"), "key", "left").select("key", "text", "hits")), "runs")
    found = runs.select("key", F.explode("runs").alias("r")).select("key", "r.*").join(known, ["length", "run"])
    found = found.groupBy("key").agg(
        F.collect_set(F.struct("at", "length")).alias("spans"), F.array_sort(F.collect_set("item")).alias("items")
    )
    sizes = runs.groupBy("key").agg(F.first("n_words").alias("n_words"))
    return (
        docs.select(id_col, row_key(id_col, text_col).alias("row_key"))
        .join(sizes, F.col("row_key") == sizes.key)
        .drop("key")
        .join(found, F.col("row_key") == found.key, "left")
        .select(
            id_col,
            "row_key",
            "n_words",
            F.coalesce(_covered(F.col("spans")), F.lit(0).cast("bigint")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
