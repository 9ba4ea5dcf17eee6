"""Rare word pairs in the language model, on texts made up for the tests."""

from __future__ import annotations

import pytest

from fxflows.llm import language_model


def test_pairs_seen_once_count(spark):
    train = spark.createDataFrame([(1, "a b"), (2, "c d"), (3, "a b a b")], "doc_id int, text string")
    tests = spark.createDataFrame([(1, "c d"), (2, "c b")], "doc_id int, text string")
    model = language_model.train(train)
    got = {r.doc_id: r.score for r in language_model.score(tests, model).collect()}
    # Counts of pairs: a-b 3, begin-a 2, b-end 2, and once each b-a, begin-c, c-d and d-end;
    # so the discounts are 0.5, 1.25 and 3.  Single words take the fixed ones, 0.5 and 1.
    unseen = 0.5 / 6
    once, twice = 0.5 / 7 + unseen, 1 / 7 + unseen
    begin = 0.5 / 3 + (1 - (0.75 + 0.5) / 3) * once
    expected = begin * (0.5 + 0.5 * once) * (0.5 + 0.5 * twice)
    assert 10 ** got[1] == pytest.approx(expected, rel=1e-5)
    assert got[1] > got[2]
