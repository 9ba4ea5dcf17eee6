"""What each stage of the corpus pipeline keeps and drops, on documents made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"
WORDS = "river market window teacher morning garden letter doctor summer bread winter table light paper house street music water".split()


def _prose(seed: int, n: int = 80) -> str:
    return " ".join(f"{word}{i % 7}" if i % 3 == 0 else word for i, word in enumerate(np.random.default_rng(seed).choice(WORDS, n)))


@pytest.fixture(scope="module")
def table(spark):
    def make(texts: list[tuple[int | None, str | None]]):
        return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], SCHEMA)

    return make


def _kept(df) -> list[tuple]:
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted((r.doc_id, r.text) for r in df.collect())


def test_language_stage_drops_texts_without_letters(spark, table):
    prose = [(1, _prose(1)), (2, _prose(2)), (2, _prose(2)), (3, _prose(2))]
    docs = table([*prose, (4, None), (5, ""), (6, "12 + 3 = 15")])
    assert _kept(pipeline.keep_languages(spark, docs, "")) == sorted(prose)


def test_line_stage_changes_texts_and_their_length(spark, table):
    docs = table([(1, "one own\nshared a\nshared b"), (2, "shared a\nshared b\ntwo own"), (3, None)])
    out = {r.doc_id: (r.text, r.n_chars) for r in pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert out == {1: ("one own\nshared a\nshared b", 25), 2: ("two own", 7), 3: (None, None)}


def test_near_duplicate_stage_keeps_one_of_each_group(spark, table):
    docs = table([(7, _prose(3)), (8, _prose(3)), (8, _prose(3)), (9, _prose(4)), (9, _prose(4)), (10, _prose(5)), (11, None), (12, "")])
    kept = _kept(pipeline.drop_near_duplicates(spark, docs, ""))
    assert sorted(t or "" for _, t in kept) == sorted(["", _prose(3), _prose(4), _prose(5)])


def test_benchmark_stage_drops_documents_with_a_passage(spark, table, scratch):
    spark.createDataFrame([(1, _prose(6, 30)), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/passages/benchmark.parquet")
    clean = [(1, _prose(7)), (3, None)]
    docs = table([*clean, (2, f"{_prose(8)} {_prose(6, 30)} {_prose(9)}")])
    got = pipeline.drop_contaminated(spark, docs, f"{scratch}/passages").collect()
    assert {r.doc_id: r.text for r in got} == dict(clean)


@pytest.mark.parametrize("texts", [[(i, _prose(20 + i)) for i in range(6)] + [(90, _prose(20)), (91, None)], []])
def test_the_whole_run_encodes_what_is_left(spark, table, scratch, texts):
    folder = f"{scratch}/corpus-{len(texts)}"
    table(texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "no such passage " * 5)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = pipeline.run(spark, folder).collect()
    assert len(rows) == (6 if texts else 0)
    assert all(r.ids and len(r.others) == 3 for r in rows)
