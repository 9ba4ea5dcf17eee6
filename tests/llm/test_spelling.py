"""Spelling variants against a comparison of all words; the words are made up for the test."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from fxflows.llm import spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(texts: list[str | None]) -> set[tuple]:
    n = Counter(x.translate(LOWER) for t in texts for x in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {x: c for x, c in n.items() if len(x) >= 6 and c >= 5}
    near = {x: [y for y in n if _near(x, y)] for x in n}
    form = {}
    for x, others in near.items():
        best = min(others, key=lambda y: (-n[y], y), default=None)
        form[x] = best if best and n[best] >= 5 * n[x] else None

    def root(x: str) -> str:
        return root(form[x]) if form[x] else x

    return {(x, form[x], root(x), n[x], len(near[x]), n.get(form[x])) for x in n}


def _texts() -> list[str | None]:
    rng = np.random.default_rng(5)
    stems = ["".join(rng.choice(list("abcdeé"), rng.integers(6, 9))) for _ in range(60)]
    words = []
    for stem in stems:
        words += [stem] * int(rng.integers(5, 400))
        for _ in range(4):
            at = rng.integers(len(stem))
            edited = stem[:at] + rng.choice(["", "a", "ç", stem[at] + "b"]) + stem[at + 1 :]
            words += [edited] * int(rng.integers(1, 30))
    rng.shuffle(words)
    chain = ["chained"] * 5 + ["chainer"] * 25 + ["chainer s".replace(" ", "")] * 125 + ["chainerss"] * 625
    long = ["x" * 3000] * 5 + ["x" * 2999] * 30
    odd = [None, "", "1234 ... \n", "ÉCOLES Écoles écoles÷ ×écoles " * 6, "東京abcdef東京 " * 5, "short a b c", "same text"]
    return [" ".join(words[i::7]) for i in range(7)] + [", ".join(chain), "\n".join(long), *odd, odd[3]]


@pytest.mark.parametrize("tile", [spelling.TILE, 3])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    docs = spark.createDataFrame([(t, 1) for t in _texts()], "text string, n int").repartition(3)
    got = [tuple(r) for r in spelling.variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected(_texts())
    assert ("chained", "chainer", "chainerss", 5, 1, 25) in got


def test_no_words_give_no_rows(spark):
    assert spelling.variants(spark.createDataFrame([(None,), ("few",)], "text string")).count() == 0
    assert spelling.variants(spark.createDataFrame([], "text string")).count() == 0
