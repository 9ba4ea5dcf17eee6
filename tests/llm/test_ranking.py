"""Ranked search against a plain score of every document; all texts are made up for the test."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from fxflows.llm import ranking

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts(n: int) -> list[str]:
    rng = np.random.default_rng(7)
    common = 1 / np.arange(1, 301)
    return [" ".join(f"w{i}" for i in rng.choice(300, rng.integers(1, 60), p=common / common.sum())) for _ in range(n)]


DOCS = [(i, t, "x") for i, t in enumerate(_texts(400))] + [
    (1000, None, "x"), (1001, "", "x"), (1002, "..., !", "x"), (1003, "W1 w2,w3 É", "x"), (1003, "W1 w2,w3 É", "x"),
    (None, "w1 w2 w3 É", "x"), (1004, "w5 " * 50_000 + "w250", "x"), *[(2000 + i, "w7 w8 w9 w200", "x") for i in range(150)],
]
ITEMS = [(1, "w1 w2 W2 w3"), (2, "w250 w7 w8"), (3, None), (4, ""), (5, "absent"), (6, "É w200"), (6, "É w200"), (7, " ".join(f"w{i}" for i in range(300)))]


def _expected(docs, items, top):
    counts = [(i, Counter(WORD.findall((t or "").translate(LOWER)))) for i, t, _ in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    rows, length = len(counts), sum(n for _, _, n in counts)
    held = Counter(word for _, c, _ in counts for word in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c, n in counts:
            m = 100 - 25 + 25 * n * rows // length
            score = sum(
                math.floor(1000 * math.log((2 * rows + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                for t in WORD.findall((text or "").translate(LOWER)) if t in c
            )
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out |= {(item, r, i, -s) for r, (s, _, _, i) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like those of the result do not disturb it.
    return spark.createDataFrame(DOCS, "doc_id bigint, text string, score string").repartition(3)


@pytest.mark.parametrize("cells", [ranking.INDEX_CELLS, 30_000])
def test_every_item_gets_its_best_documents(spark, docs, monkeypatch, cells):
    monkeypatch.setattr(ranking, "INDEX_CELLS", cells)
    found = ranking.best_documents(docs, spark.createDataFrame(ITEMS, "item_id int, text string"), top=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == _expected(DOCS, ITEMS, 20)


def test_items_are_answered_in_lots(spark, docs, monkeypatch):
    monkeypatch.setattr(ranking, "QUERIES_AT_ONCE", 2)
    found = ranking.best_documents(docs, spark.createDataFrame(ITEMS, "item_id int, text string"), top=5)
    assert {tuple(r) for r in found.collect()} == _expected(DOCS, ITEMS, 5)


def test_empty_tables_have_no_ranks(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert ranking.best_documents(docs.limit(0), items).count() == 0
    assert ranking.best_documents(docs, items.limit(0)).count() == 0


def test_blocks_are_skipped_only_by_their_bound(spark):
    rng = np.random.default_rng(3)
    impacts = np.zeros((3000, 40), np.float32)
    for topic in range(10):  # documents of a topic share its four words
        impacts[topic::10, 4 * topic : 4 * topic + 4] = rng.integers(1, 1000, (300, 4))
    impacts[:, 0] = np.maximum(impacts[:, 0], 1)  # one word that all documents hold
    index, best = ranking.Postings(impacts), ranking.Best(5)
    terms, weights = np.array([0, 1, 2, 3]), np.array([5, 3, 2, 4])
    ranking.search(index, np.arange(3000), terms, weights, best)
    scores = impacts[:, terms].astype(np.int64) @ weights
    assert best.scores.tolist() == sorted(scores.tolist(), reverse=True)[:5]
    assert len(index.candidates(0, terms, weights, best.floor)) < 1000
