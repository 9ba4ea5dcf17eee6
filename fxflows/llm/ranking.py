"""Rank all documents for each query text by the words they share.

Every task indexes its own documents, a memory-sized lot at a time.  The posting
list of a word is cut into blocks of similar documents, and each block keeps the
largest value of every word among its documents.  A block's summary bounds the
score of all its documents from above, so a block is passed over only if none of
them can reach the best documents found so far; the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxflows.llm import words as w
from fxflows.llm.storage import stored

#: Query texts that are answered in one pass over the documents.
QUERIES_AT_ONCE = 2000
#: Documents times query words that one index holds.
INDEX_CELLS = 12_000_000
#: Documents for each block of a posting list.
BLOCK_ROWS = 64
#: Stands for a missing document id, so that it comes last among equals.
NO_ID = np.iinfo(np.int64).max


class Postings:
    """Index of one lot of documents: ``impacts`` has a row a document and a
    column a query word.  A posting list is cut when a query first opens it."""

    def __init__(self, impacts: np.ndarray):
        self.impacts, self.most, self._lists = impacts, impacts.max(axis=0), {}

    def candidates(self, term: int, terms: np.ndarray, weights: np.ndarray, floor: int) -> np.ndarray:
        """Documents of ``term`` in blocks that may hold a score of ``floor`` for a
        query; a list no longer than a block has no summary and is taken whole."""
        if term not in self._lists:
            self._lists[term] = self._cut(np.flatnonzero(self.impacts[:, term]))
        docs, size, most = self._lists[term]
        if most is None:
            return docs
        return docs[np.repeat(most[:, terms].astype(np.int64) @ weights >= floor, size)]

    def _cut(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
        """Documents in block order, the size of each block, and each block's
        largest impact of every word."""
        if len(docs) <= BLOCK_ROWS:
            return docs, None, None
        rows = self.impacts[docs]
        leaders = rows[::BLOCK_ROWS]
        nearest = np.argmax(rows @ (leaders / np.linalg.norm(leaders, axis=1, keepdims=True)).T, axis=1)
        blocks = [np.flatnonzero(nearest == i) for i in np.unique(nearest)]
        most = np.stack([rows[block].max(axis=0) for block in blocks])
        return docs[np.concatenate(blocks)], np.array([len(block) for block in blocks]), most


class Best:
    """The ``top`` best documents of one query so far; of equals the smaller id."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def floor(self) -> int:
        """The least score that can still enter."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.floor
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort((ids, -scores))[: self.top]
            self.scores, self.ids = scores[order], ids[order]


def search(index: Postings, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Put the documents of ``index`` that belong among the best into ``best``."""
    gains = weights * index.most[terms].astype(np.int64)
    order = np.argsort(gains, kind="stable")
    reach = np.cumsum(gains[order])
    new = np.ones(len(ids), bool)
    # A document outside the lists opened so far can reach no more than the
    # words left over add up to.
    for at in range(len(order) - 1, -1, -1):
        if reach[at] < best.floor:
            break
        docs = index.candidates(int(terms[order[at]]), terms, weights, best.floor)
        docs = docs[new[docs]]
        new[docs] = False
        best.add(index.impacts[np.ix_(docs, terms)].astype(np.int64) @ weights, ids[docs])


def _term_counts(docs: DataFrame, keys: np.ndarray) -> DataFrame:
    """Per document its id, its number of words, and how often it holds each query word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in w.slices(batch.column(1)):
                found = w.split(texts, w.ALNUM, lower=True)
                hashes = w.word_hashes(found)
                spot = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                hit = np.flatnonzero(keys[spot] == hashes)
                doc = np.repeat(np.arange(len(texts)), found.count)[hit]
                pairs, times = np.unique(doc * len(keys) + spot[hit], return_counts=True)
                edges = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(keys)), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column(0).slice(row, len(texts)),
                    "n": pa.array(found.count, pa.int64()),
                    "terms": pa.ListArray.from_arrays(edges, pa.array(pairs % len(keys), pa.int32())),
                    "times": pa.ListArray.from_arrays(edges, pa.array(times, pa.int32())),
                })

    return docs.mapInArrow(count, "id bigint, n bigint, terms array<int>, times array<int>")


def _rank_lot(docs: DataFrame, texts: list[str | None], top: int) -> DataFrame | None:
    """Best documents (``query``, ``id``, ``score``) of some query texts by their place in the list."""
    found = w.split(pa.array(texts, pa.large_string()), w.ALNUM, lower=True)
    keys, term = np.unique(w.word_hashes(found), return_inverse=True)
    if not len(keys):
        return None
    queries = [np.unique(term[a:b], return_counts=True) for a, b in zip(found.first, found.first[1:])]
    counted = stored(_term_counts(docs, keys), "term-counts").where("n > 0")
    whole = counted.agg(F.count("*"), F.sum("n")).first()
    rows, length = whole[0], whole[1] or 0
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # a row a query word
    weight = np.zeros(len(keys), np.int64)
    for term, n in holding:
        weight[term] = math.floor(1000 * math.log((2 * rows + 2) / (2 * n + 1)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, lot = [Best(top) for _ in queries], max(1, INDEX_CELLS // len(keys))
        for batch in batches:
            for at in range(0, batch.num_rows, lot):
                part = batch.slice(at, lot)
                ids = part.column(0).fill_null(NO_ID).to_numpy()
                size = np.array([75 + 25 * n * rows // length for n in part.column(1).to_pylist()], np.int64)
                terms, times = part.column(2), part.column(3).flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
                # Impacts are whole numbers of at most a million, which float32 holds exactly.
                impacts = np.zeros((len(ids), len(keys)), np.float32)
                impacts[doc, terms.flatten().to_numpy()] = 1_000_000_000 * times // (1000 * times + 12 * size[doc])
                index = Postings(impacts)
                for (own, repeats), mine in zip(queries, best):
                    search(index, ids, own, weight[own] * repeats, mine)
        yield pa.RecordBatch.from_pydict({
            "query": pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best]), pa.int64()),
            "id": pa.array(np.concatenate([b.ids for b in best]), pa.int64()),
            "score": pa.array(np.concatenate([b.scores for b in best]), pa.int64()),
        })

    return counted.mapInArrow(rank, "query bigint, id bigint, score bigint")


def best_documents(
    docs: DataFrame, items: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``top`` documents with the highest scores for each item's text.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  The score is BM25 (k1 1.2, b 0.25) in whole numbers, so it does not
    depend on the order of additions.  Returns the item's id, ``rank`` from 1,
    the document's id and ``score``; equal scores rank by document id.  Documents
    that share no telling word with the item are left out.

    Document ids are whole numbers.  A null or empty text matches nothing;
    documents without an id rank last among equals; rows with the same id are
    ranked as documents of their own.  Items repeated in full count once, items
    that share only an id are ranked apart.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint"), F.col(text_col))
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
    lots = max(1, math.ceil(asked.count() / QUERIES_AT_ONCE))
    names = asked.select("item").schema.add("query", "long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    out = spark.createDataFrame([], names).select("item", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("score"))
    for lot in range(lots):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(lots)) == lot).collect()  # about QUERIES_AT_ONCE
        found = _rank_lot(docs, [r.text for r in rows], top) if rows else None
        if found is not None:
            found = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
            number = spark.createDataFrame([(r.item, i) for i, r in enumerate(rows)], names)
            out = out.unionByName(found.join(number, "query").select("item", "rank", "id", "score"))
    return out.select(F.col("item").alias(item_col), "rank", F.when(F.col("id") != int(NO_ID), F.col("id")).alias(id_col), "score")
