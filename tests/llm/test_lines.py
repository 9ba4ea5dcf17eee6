"""Runs of lines shared by documents, on texts made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from fxflows.llm import lines


def _own(name: str, n: int) -> list[str]:
    return [f"{name} own {i}" for i in range(n)]


def _kept(spark, texts: list[tuple[int, str]]) -> dict[int, str]:
    return {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}


def test_shared_runs_of_any_length_go_whole(spark):
    first, later, expected = [], [], {}
    for n in range(2, 11):
        for turn in range(5):
            name, run = f"{n}.{turn}", [f"shared {n}.{turn} {i}" for i in range(n)]
            first.append((len(first), "\n".join([*_own(f"a{name}", turn + 1), *run, *_own(f"b{name}", 3)])))
            above, below = _own(f"c{name}", 4), _own(f"d{name}", turn + 1)
            later.append((1000 + len(later), "\n".join([*above, *run, *below])))
            expected[later[-1][0]] = "\n".join([*above, *below])
    assert _kept(spark, first + later) == dict(first) | expected


def test_blank_lines_make_no_run(spark):
    texts = [(1, "a\n\nshared\n\nb\n\n\nc"), (2, "d\n\nshared\n\ne\n\n\nf"), (3, "g\nb\n\n\nc\nh"), (4, "same\nsame\nsame"), (5, "\n\n")]
    assert _kept(spark, texts) == dict(texts) | {3: "g\nh", 4: "same\nsame"}


def _pairs(text: str) -> set[tuple[str, str]]:
    full = [x for x in text.split("\n") if x.strip()]
    return set(zip(full, full[1:]))


@pytest.mark.parametrize("copies", [lines.COPIES_AT_ONCE, 2])
def test_no_repeated_pair_of_lines_is_lost(spark, monkeypatch, copies):
    monkeypatch.setattr(lines, "COPIES_AT_ONCE", copies)
    assert _kept(spark, [(1, "a\nb"), (2, "a\nb\nc"), (3, "x\nb\nc\ny")]) == {1: "a\nb", 2: "b\nc", 3: "x\ny"}
    rng = np.random.default_rng(8)
    texts = [(i, "\n".join(rng.choice(list("abcdefgh") + [""], rng.integers(1, 12)))) for i in range(150)]
    kept = _kept(spark, texts)
    seen, repeated = set(), set()
    for _, text in texts:
        repeated |= _pairs(text) & seen
        seen |= _pairs(text)
    assert repeated <= set().union(*map(_pairs, kept.values()))
    assert sum(map(len, kept.values())) < sum(len(t) for _, t in texts) / 2


def test_long_texts_and_clashing_columns(spark):
    long = "\n".join(f"line {i}" for i in range(20_000))
    docs = spark.createDataFrame([(1, long, 5, "k"), (2, f"top\n{long}\nend", 6, "l"), (3, None, 7, None)], "doc_id int, text string, first int, gone string")
    kept = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    assert (kept[1].text, kept[2].text, kept[3].text) == (long, "top\nend", None)
    assert (kept[2].first, kept[2].gone) == (6, "l")
