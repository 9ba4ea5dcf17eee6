"""Language model, pieces, vectors and conversations, on rows made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from fxflows.llm import embeddings, language_model, pieces, quotations
from fxflows.llm.components import connected


def test_model_probabilities_add_up_and_beat_single_words(spark):
    rng = np.random.default_rng(3)
    chain = {i: rng.integers(0, 40, 3) for i in range(40)}

    def text() -> str:
        at, out = 0, []
        for _ in range(60):
            at = int(rng.choice(chain[at]))
            out.append(f"w{at}")
        return " ".join(out)

    train = spark.createDataFrame([(i, text()) for i in range(80)] + [(80, None), (81, "")], "doc_id int, text string")
    model = language_model.train(train)
    assert model.total == 80 * 61 + 2
    vocabulary = [f"w{i}" for i in range(40)] + ["unseen"]
    # All continuations of "w1", the end of the text included, have probability 1 together.
    tests = [(i, f"w1 {x}") for i, x in enumerate(vocabulary)] + [(90, "w1"), (91, None), (92, text()), (93, "W1")]
    got = {r.doc_id: r for r in language_model.score(spark.createDataFrame(tests, "doc_id int, text string"), model).collect()}
    n_known = sum(f"w{i}" in {w for r in train.collect() for w in (r.text or "").split()} for i in range(40))
    assert n_known == model.distinct - 1
    assert got[92].score > got[92].base_score and got[93].score == got[90].score
    assert (got[91].n_tokens, got[91].n_known) == (1, 1) and got[40].n_known == 2
    assert all(math.isfinite(r.score) for r in got.values())


def test_model_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    model = language_model.train(none)
    row = language_model.score(spark.createDataFrame([(1, "a b")], "doc_id int, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)


@pytest.fixture(scope="module")
def lattice():
    return pieces.Lattice(pieces.default_model())


def _all_paths(lattice: pieces.Lattice, word: str) -> list[float]:
    edges, out = lattice.edges(word), []

    def go(at: int, score: float) -> None:
        if at == len(word):
            out.append(score)
        for start, end, more, _ in edges:
            if start == at:
                go(end, score + more)

    go(0, 0.0)
    return sorted(out, reverse=True)


@pytest.mark.parametrize("text", ["hello world", "aaaaaa", "é☃ x  ", "", " ", "a▁b \n", "the tion the"])
def test_n_best_paths_match_all_paths(lattice, text):
    ids, scores, others = pieces.Encoder(lattice).encode(pa.array(["other", text]), 5)
    words = re.findall(r" *[^ ]+| +", " " + text) if text else []
    best = sorted((sum(p) for p in product(*[_all_paths(lattice, x)[:6] for x in words])), reverse=True)[:5]
    best = [b * pieces.STEP for b in best]
    assert np.allclose([scores[1], *(o["score"] for o in others[1])], best)
    for changes in [[], *(o["changes"] for o in others[1])]:
        path = ids[1].as_py()
        for c in reversed(changes):
            path[c["at"] : c["at"] + c["size"]] = c["ids"]
        assert lattice.decode(path) == text


def test_encoding_round_trip(spark):
    texts = [(1, None), (2, ""), (3, "a\x00b▁ c"), (4, "x" * 20_000), (5, "Ünï ☃ 漢字 🙂\r\n"), (5, "again"), (None, "no id")]
    df = spark.createDataFrame(texts, "doc_id int, text string")
    encoded = pieces.encode(df, pieces.default_model())
    assert Counter(map(tuple, pieces.decode(encoded, pieces.default_model()).collect())) == Counter(texts)


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + 0.12 * rng.standard_normal(16)).tolist()) for i in range(700)]
    rows += [(700 + i, rng.standard_normal(16).tolist()) for i in range(100)] + [(800, rows[0][1]), (801, rows[0][1])]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None]), (904, []), (905, [1.0, 0.0]), (906, [float("inf")] * 16)]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    found = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")).collect()}
    assert [found[i].n_links for i, _ in rows] == (near.sum(axis=1) - 1).tolist()
    group = np.arange(len(rows))
    for _ in range(20):
        group = np.where(near, group, len(rows)).min(axis=1)
    assert [found[i].component_id for i, _ in rows] == [rows[g][0] for g in group]
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    found = connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    roots = {r.node: r.root for r in found}
    assert len(roots) == 61 + 60 and len({roots[i] for i in range(61)}) == 1 and len({roots[i] for i in range(100, 160)}) == 1


def test_conversations_from_quotations(spark):
    # A made-up mail thread: b answers a, c answers b and quotes both, d answers a.
    mails = [
        ("a", 1, "Shall we meet?\n\nBring the plans."), ("b", 2, "Yes, at noon.\n\nOn Monday a wrote:\n> Shall we  meet?\n>\n> Bring the plans."),
        ("c", 3, "> Yes, at NOON.\n>\n> > Shall we meet?\n> >\n> > Bring the plans.\n\nGood."), ("d", 4, "> Shall we meet?\n>\n> Bring the plans.\nNo."),
        ("e", 5, None), ("f", 6, "> nobody wrote this\nHm."), ("a", 7, "later copy"), (None, 8, "no id"), ("g", 0, "> Good.\nToo early."),
    ]
    found = quotations.conversations(spark.createDataFrame(mails, "message_id string, sent int, text string")).collect()
    assert [(r.conversation_id, r.message_id, r.parent_id, r.depth, r.text) for r in found] == [
        ("a", "a", None, 0, "Shall we meet?\n\nBring the plans."), ("a", "b", "a", 1, "Yes, at noon."), ("a", "d", "a", 1, "No."), ("a", "c", "b", 2, "Good."),
        ("e", "e", None, 0, ""), ("f", "f", None, 0, "Hm."), ("g", "g", None, 0, "Too early."),
    ]
