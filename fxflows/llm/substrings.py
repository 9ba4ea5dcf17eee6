"""Remove passages that occur more than once in a corpus.

Every window of words becomes two numbers, the hashes of its first words and of
the others.  Spark sorts them by range, so equal windows come to stand next to
each other, and windows in a row make up a maximal repeat.

Two steps keep the sort small.  Texts that occur more than once are put in it
once.  And only windows are put in that may recur: equal windows share
their smallest k-gram hash, so a window whose smallest hash occurs nowhere else
is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxflows.llm import words as w
from fxflows.llm.storage import row_key, stored

WINDOW = 35


def _anchors(texts: DataFrame, window: int) -> DataFrame:
    """The k-grams that stand for the windows of each text, once a text (``key``,
    ``print``) with how often it has them (``n``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column(0))
            for row, part in w.slices(batch.column(1)):
                words = w.split(part)
                found = w.winnow(words, w.word_hashes(words), window)
                text = np.searchsorted(words.first, found.at, "right") - 1
                order = np.lexsort((found.print, text))
                text, prints = text[order], found.print[order]
                new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | np.append(True, prints[1:] != prints[:-1])[: len(text)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[row + text[new]]), pa.array(prints[new].view(np.int64)), pa.array(np.diff(new, append=len(text)))],
                    ["key", "print", "n"],
                )

    return texts.select("key", "text").mapInArrow(run, "key bigint, print bigint, n bigint")


def _suffixes(texts: DataFrame, window: int) -> DataFrame:
    """Suffixes whose window may recur: hashes of the window's first words
    (``head``) and of the others (``tail``), and where it starts."""
    head = max(1, window * 4 // 7)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column(0))
            for row, part in w.slices(batch.column(1)):
                words = w.split(part)
                hashes = w.word_hashes(words)
                if len(hashes) < window:
                    continue
                wanted = batch.column(2).slice(row, len(part)).flatten()
                least = w.winnow(words, hashes, window).least[: len(hashes) - window + 1]
                at = np.flatnonzero(np.isin(least, np.asarray(wanted).view(np.uint64)) & (least < np.uint64(2**64 - 1)))
                text = np.searchsorted(words.first, at, "right") - 1
                heads = w.gram_hashes(hashes, head)[at]
                tails = w.gram_hashes(hashes, window - head)[at + head] if window > head else np.zeros(len(at), np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(heads.view(np.int64)),
                        pa.array(tails.view(np.int64)),
                        pa.array(keys[row + text]),
                        pa.array((at - words.first[text]).astype(np.int32)),
                    ],
                    ["head", "tail", "key", "at"],
                )

    return texts.select("key", "text", "prints").mapInArrow(run, "head bigint, tail bigint, key bigint, at int")


def _deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes below an inner node at full depth: those that share the whole
    window with a neighbour in sorted order.  Holds one batch and one row."""
    last, last_out = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        if last is not None:
            batch = pa.concat_batches([last, batch])
        head, tail = (np.asarray(batch.column(i)) for i in (0, 1))
        same = (head[1:] == head[:-1]) & (tail[1:] == tail[:-1])
        deep = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        if last is not None and last_out:
            deep[0] = False
        last, last_out = batch.slice(batch.num_rows - 1), bool(deep[-1])
        yield batch.filter(pa.array(deep)).select(["key", "at"])


def _without(texts: DataFrame, window: int) -> DataFrame:
    """Drop the words under the windows at ``starts``, or under any if ``copied``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in w.slices(batch.column(1)):
                words = w.split(part)
                n = len(words.start)
                starts = batch.column(2).slice(row, len(part))
                copied = np.asarray(batch.column(3).slice(row, len(part)).fill_null(False).cast(pa.uint8())).astype(bool)
                size = np.asarray(starts.value_lengths().fill_null(0))
                at = np.asarray(starts.flatten()).astype(np.int64) + np.repeat(words.first[:-1], size)
                change = np.bincount(at, minlength=n + 1) - np.bincount(at + window, minlength=n + 1)[: n + 1]
                gone = np.cumsum(change[:n]) > 0
                gone |= np.repeat(copied & (words.count >= window), words.count)
                removed = np.add.reduceat(np.append(gone, False), words.first[:-1], dtype=np.int64) * (words.count > 0)
                kept = []
                for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                    if not removed[i]:
                        kept.append(b" ".join(words.text(a, b).split()) if b > a else b"")
                        continue
                    edge = np.flatnonzero(np.diff(np.concatenate([[True], gone[a:b], [True]]).astype(np.int8))) + a
                    kept.append(b" ".join(x for s, e in zip(edge[::2], edge[1::2]) for x in words.text(s, e).split()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(part)), pa.array(words.count), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["id", "n_words", "n_removed", "kept"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text", "starts", "copied").mapInArrow(run, f"id {kind}, n_words bigint, n_removed bigint, kept string")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove each word that lies in a window of ``window`` words which also
    starts anywhere else in the corpus, the same text included.

    Words are what ASCII white space separates.  Returns, with one row per row
    of ``docs``: ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the words
    left, joined by one space.  Every occurrence goes, the first as well.
    Null texts have no words and an empty ``kept``; texts shorter than a
    window are only rewritten with single spaces.  Rows repeated in full are
    two documents, whose windows recur in each other.  Other columns are
    ignored, whatever their names.  Windows are compared by 128 bits of hash.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("key"))
    groups = (
        texts.where("text is not null")
        .select("key", F.xxhash64("text").alias("a"), F.xxhash64(F.lit("again"), "text").alias("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("n"), F.min("key").alias("first"))
        .where("n > 1")
    )
    copies = stored(
        texts.select("key", F.xxhash64("text").alias("a"), F.xxhash64(F.lit("again"), "text").alias("b"))
        .join(groups, ["a", "b"])
        .select("key", (F.col("key") == F.col("first")).alias("stands"))
        .distinct(),
        "copies",
    )
    anchors = _anchors(texts, window)
    again = anchors.groupBy("print").agg(F.sum("n").alias("n")).where("n > 1").select("print")
    prints = stored(
        anchors.join(again, "print", "left_semi")
        .groupBy("key")
        .agg(F.collect_set("print").alias("prints"))
        .join(copies.where("not stands"), "key", "left_anti"),
        "anchors",
    )
    order = ["head", "tail"]
    suffixes = _suffixes(texts.join(prints, "key"), window)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = suffixes.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_deep_nodes, "key bigint, at int")
    starts = nodes.groupBy("key").agg(F.collect_set("at").alias("starts"))
    return (
        _without(texts.join(starts, "key", "left").join(copies.select("key", F.lit(True).alias("copied")), "key", "left"), window)
        .withColumnRenamed("id", id_col)
    )
