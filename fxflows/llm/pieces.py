"""Encode texts as SentencePiece ids, with the n best ways to cut each text.

A forward Viterbi pass over the lattice of pieces gives the best score up to
each place.  These scores are exact estimates of what a path still needs, so an
A-star search from the end back to the start meets the n best paths in order.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fxflows.llm import words as w

SPACE = "▁"
#: Words whose best pieces a worker remembers, also from one stage to the next.
REMEMBERED = 500_000
#: Bytes of text cut at once; a single longer text is handled whole.
SLICE_BYTES = 1 << 20
#: Scores are whole numbers of this part of a unit of log-probability.  Their sums
#: are exact, so equal paths tie and the search goes straight through them.
STEP = 2.0**-20
#: How much less likely a spelled-out byte is than the rarest piece.
BYTE_COST = 10.0


def default_model() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Lattice:
    """The pieces of a model file and the search over them.

    The file ranks its pieces by frequency; by Zipf's law the piece of rank r
    gets the log-probability ``-log(r + 2)``.  Characters without a piece are
    spelled out in bytes.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.names = [model.id_to_piece(i).replace(SPACE, " ") for i in range(model.vocab_size())]
        if any(re.search("[^ ] ", self.names[i]) for i in plain):
            raise ValueError("the model has pieces that reach over the end of a word")
        self.pieces = {self.names[i]: (i, round(-math.log(rank + 2) / STEP)) for rank, i in enumerate(plain)}
        # A tree of characters; a piece that ends at a node is kept under "".
        self.tree: dict = {}
        self.longest = max(map(len, self.pieces))
        for name, piece in self.pieces.items():
            node = self.tree
            for char in name:
                node = node.setdefault(char, {})
            node[""] = piece
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.bytes)}
        self.rare = round((-math.log(len(plain) + 2) - BYTE_COST) / STEP)

    def edges(self, word: str) -> list[tuple[int, int, float, tuple[int, ...]]]:
        """The pieces that fit somewhere in ``word``, by place: start, end, score, ids."""
        edges = []
        for start, first in enumerate(word):
            node, end = self.tree, start
            for char in word[start : start + self.longest]:
                node = node.get(char)
                if node is None:
                    break
                end += 1
                if "" in node:
                    piece, score = node[""]
                    edges.append((start, end, score, (piece,)))
            if first not in self.pieces:
                ids = tuple(self.bytes[b] for b in first.encode("utf-8"))
                edges.append((start, start + 1, self.rare * len(ids), ids))
        return edges

    @staticmethod
    def forward(edges: list, size: int) -> tuple[list[float], list]:
        """Best score up to each place, and the piece that it ends with."""
        ahead, back = [0] + [-math.inf] * size, [None] * (size + 1)
        for edge in edges:
            score = ahead[edge[0]] + edge[2]
            if score > ahead[edge[1]]:
                ahead[edge[1]], back[edge[1]] = score, edge
        return ahead, back

    def best(self, word: str) -> tuple[tuple[int, ...], float, float]:
        """Ids and score of the best path, and how much worse the second best is."""
        edges, size = self.edges(word), len(word)
        ahead, back = self.forward(edges, size)
        path, taken, at = [], {}, size
        while at:
            path.append(back[at])
            taken[at] = at = back[at][0]
        # The second best path has a piece that the best has not; behind[i] is
        # the best score from i to the end.
        behind, second = [-math.inf] * size + [0], -math.inf
        for edge in reversed(edges):
            start, end, score, _ = edge
            score += behind[end]
            if score > behind[start]:
                behind[start] = score
            if ahead[start] + score > second and taken.get(end) != start:
                second = ahead[start] + score
        return tuple([i for edge in reversed(path) for i in edge[3]]), ahead[-1], ahead[-1] - second

    def n_best(self, word: str, n: int) -> list[tuple[int, tuple[int, ...]]]:
        """Up to ``n`` best paths as (score, ids), best first."""
        edges, tick, out = self.edges(word), count(), []
        ahead, _ = self.forward(edges, len(word))
        ends: dict[int, list] = {}
        for edge in edges:
            ends.setdefault(edge[1], []).append(edge)
        # Of equal scores, the path that is nearest to the start goes first.
        agenda = [(-ahead[-1], len(word), next(tick), 0, None)]
        while agenda and len(out) < n:
            _, at, _, done, path = heapq.heappop(agenda)
            if not at:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                out.append((done, tuple(chain.from_iterable(ids))))
                continue
            for start, _, score, ids in ends[at]:
                heapq.heappush(agenda, (-(ahead[start] + score + done), start, next(tick), score + done, (ids, path)))
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for."""
        out = b"".join(bytes([self.byte_of[i]]) if i in self.byte_of else self.names[i].encode("utf-8") for i in ids)
        return out.decode("utf-8")[1:]


def _words(texts: pa.Array) -> w.Words:
    """Each run of spaces with the word behind it, a space put before each text
    that is not empty.  No piece reaches from a word into the next space, so
    these can be cut one by one."""
    led = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type)))
    led = led.fill_null("")
    offsets = np.frombuffer(led.buffers()[1], dtype=np.int64)[led.offset :][: len(led) + 1]
    data = np.frombuffer(led.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    starts = data == 32
    starts[1:] &= data[:-1] != 32
    starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    start = np.flatnonzero(starts)
    return w.Words(data, start, np.append(start[1:], len(data)), np.searchsorted(start, offsets, "left"))


class Encoder:
    """Cuts batches of texts, remembering how words were cut.

    Words are known by a 64-bit hash, so a million of them take some 40 MB.
    """

    def __init__(self, lattice: Lattice):
        self.lattice = lattice
        self.forget()

    def forget(self) -> None:
        self.keys, self.row = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.score, self.cost = np.zeros(0), np.zeros(0, np.float32)
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def rows(self, words: w.Words) -> np.ndarray:
        """Row of each word in the arrays above; new words are cut first."""
        keys, sample, back = np.unique(w.word_hashes(words), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            cuts = [self.lattice.best(words.text(i, i + 1).decode("utf-8")) for i in sample[new].tolist()]
            known = len(self.score)
            self.score = np.concatenate([self.score, [c[1] for c in cuts]])
            self.cost = np.concatenate([self.cost, np.array([c[2] for c in cuts], np.float32)])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(c[0]) for c in cuts])])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(c[0] for c in cuts), np.int32)])
            self.keys, self.row = np.insert(self.keys, at[new], keys[new]), np.insert(self.row, at[new], known + np.arange(len(new)))
        return self.row[np.searchsorted(self.keys, keys)][back]

    def encode(self, texts: pa.Array, n: int) -> tuple[pa.ListArray, np.ndarray, list[list[dict]]]:
        """Ids and score of each text's best path, and the next ``n - 1`` paths
        as changes to it; a null text counts as empty."""
        words = _words(texts.cast(pa.large_string()))
        rows = self.rows(words)
        size = np.diff(self.first)[rows]
        ends = np.concatenate([[0], np.cumsum(size)])
        flat = np.arange(ends[-1]) + np.repeat(self.first[rows] - ends[:-1], size)
        ids = pa.ListArray.from_arrays(pa.array(ends[words.first].astype(np.int32)), pa.array(self.ids[flat]))
        scores = np.add.reduceat(np.append(self.score[rows], 0.0), words.first[:-1]) * (words.count > 0) * STEP
        others = [
            self._others(words, a, b, self.cost[rows[a:b]], size, ends, score, n)
            for a, b, score in zip(words.first[:-1].tolist(), words.first[1:].tolist(), scores.tolist())
        ]
        return ids, scores, others

    def _others(self, words: w.Words, a: int, b: int, cost: np.ndarray, size: np.ndarray, ends: np.ndarray, score: float, n: int) -> list[dict]:
        """Words are cut independently, so a path among the ``n`` best can only
        differ from the best at the n - 1 words whose second cut costs least."""
        near = np.argpartition(cost, n - 2)[: n - 1] if 2 <= n <= len(cost) else np.arange(len(cost) if n > 1 else 0)
        paths: list[tuple[int, tuple]] = [(0, ())]
        for i in sorted(near.tolist()):
            ways = self.lattice.n_best(words.text(a + i, a + i + 1).decode("utf-8"), n)
            mixed = [(loss + ways[0][0] - s, (*changes, (a + i, cut)) if k else changes) for loss, changes in paths for k, (s, cut) in enumerate(ways)]
            paths = heapq.nsmallest(n, mixed, key=lambda p: p[0])
        return [
            {"score": score - loss * STEP, "changes": [{"at": int(ends[i] - ends[a]), "size": int(size[i]), "ids": cut} for i, cut in changes]}
            for loss, changes in paths[1:]
        ]


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> Encoder:
    """Made once by each worker process."""
    return Encoder(Lattice(model_file))


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", n_best: int = 4) -> DataFrame:
    """Ids of every text, with its ``n_best`` best segmentations.

    ``model_file`` is a path that all workers can read.  Returns, with one row
    per row of ``docs``: ``id_col``; ``ids``, the best path; ``score``, its
    log-probability; and ``others``, the next best paths in order, each as a
    score and the runs of ``ids`` (``at``, ``size``) that other ids replace.
    Texts with few ways to be cut have fewer others.  A null text has null
    ``ids`` and ``score``, an empty one no ids and score 0.  Ties between paths
    are broken the same way each time.  Other columns are ignored.
    """
    change = pa.struct([("at", pa.int32()), ("size", pa.int32()), ("ids", pa.list_(pa.int32()))])
    others = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for batch in batches:
            for row, part in w.slices(batch.column(1), SLICE_BYTES):
                ids, scores, more = encoder.encode(part, n_best)
                there = part.is_valid()
                null = pa.scalar(None, ids.type)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(part)),
                        pc.if_else(there, ids, null) if part.null_count else ids,
                        pa.array(scores, mask=~np.asarray(there)),
                        pa.array([m if ok else None for m, ok in zip(more, there.to_pylist())], others),
                    ],
                    ["id", "ids", "score", "others"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, ids array<int>, score double, others array<struct<score: double, changes: array<struct<at: int, size: int, ids: array<int>>>>>"
    return docs.select(id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col`` and the exact ``text`` of each row of ids; null ids give null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _encoder(model_file).lattice
        for batch in batches:
            texts = [None if ids is None else lattice.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, ids_col).mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col)
