"""Token statistics against plain counts; all texts are made up for the test."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from fxflows.llm import fertility

WORD = re.compile("[^\x20\x09-\x0d]+")


def _prose(seed: int, n: int) -> str:
    common = "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which one you were her all".split()
    rng = np.random.default_rng(seed)
    return " ".join(np.where(rng.random(n) < 0.6, rng.choice(common, n), rng.choice("river market window teacher morning garden letter doctor summer".split(), n)))


ODD = [
    (900, None, "en"), (901, "", "en"), (902, " \n\t ", None), (903, "one two three", None),
    (904, "same old line\nsame old line\n\n\nsame old line \nother | # %", "en"), (905, "a b c " * 40, "en"),
    (906, "é" * 5000 + " 東京 " + "x" * 700, None), (907, "Привет мир " + _prose(1, 20), None), (None, _prose(2, 80), None),
    (908, _prose(3, 60_000), "en"), (908, _prose(3, 60_000), "en"),
]
PLAIN = [(i, _prose(i, 150), "en") for i in range(60)]
NOISY = [(100 + i, _prose(i, 150).replace(" ", "&&& "), "en") for i in range(3)]
SHOUTED = [(200 + i, _prose(i, 150).upper(), "en") for i in range(3)]
SCHEMA = "doc_id bigint, text string, lang string"


def _base(text: str | None) -> tuple:
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    threes = Counter(zip(words, words[1:], words[2:]))
    hit = {i + k for i in range(len(words) - 2) if threes[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit)


@pytest.fixture(scope="module")
def judged(spark):
    docs = spark.createDataFrame([(*r, 1.5) for r in PLAIN + NOISY + SHOUTED + ODD], SCHEMA + ", entropy double").repartition(2)
    return fertility.judge(docs, fertility.default_model()).collect()


def test_counts_are_those_of_the_whole_text(judged):
    want = sorted(((i or 0, *_base(t)) for i, t, _ in PLAIN + NOISY + SHOUTED + ODD))
    got = sorted((r.doc_id or 0, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judged)
    assert got == want


def test_tokens_are_those_of_the_model(judged):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=fertility.default_model())
    rows = {r.doc_id: r for r in judged}
    for i, text, _ in PLAIN[:5] + NOISY[:1] + [ODD[7]]:
        tokens = Counter(t for word in WORD.findall(text) for t in model.encode(word))
        n = tokens.total()
        assert rows[i].n_tokens == n
        assert rows[i].entropy == pytest.approx(-sum(c / n * math.log2(c / n) for c in tokens.values()))
        assert rows[i].byte_share == pytest.approx(sum(c for t, c in tokens.items() if model.is_byte(t)) / n)


def test_prose_is_kept_and_noise_is_not(judged):
    kept = {r.doc_id for r in judged if r.kept}
    assert {i for i, _, _ in PLAIN} <= kept
    assert not kept & {i for i, _, _ in NOISY + SHOUTED}
    assert not kept & {900, 901, 902, 903, 904, 905}


def test_kinds_follow_language_then_script(judged):
    kind = {r.doc_id: r.kind for r in judged}
    assert kind[0] == "language en" and kind[None] == "script latin" and kind[902] == "script other"


def test_one_text_copied_often_does_not_set_the_bands(spark):
    docs = PLAIN + [(1000 + i, PLAIN[0][1], "en") for i in range(300)]
    rows = fertility.judge(spark.createDataFrame(docs, SCHEMA), fertility.default_model())
    assert rows.where("NOT kept").count() == 0


def test_an_empty_table_gives_no_rows(spark):
    assert fertility.judge(spark.createDataFrame([], SCHEMA), fertility.default_model()).count() == 0
