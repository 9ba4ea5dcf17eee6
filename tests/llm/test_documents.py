"""Document operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fxflows.llm import decontamination, languages, licenses, lines, simhash, substrings

SPACED = re.compile("[^\x20\x09-\x0d]+")
ALNUM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, key string, id string"


def _prose(seed: int, n: int, vocabulary: int = 60) -> list[str]:
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, vocabulary, n)]


SHARED = _prose(1, 60, 10_000)
TEXTS = [
    (1, " ".join(_prose(2, 80) + SHARED + _prose(3, 50))),
    (2, "\n".join(SHARED[5:55]) + " tail"),
    (3, " ".join(_prose(4, 300))),
    (4, " ".join(_prose(4, 300))),
    (5, None),
    (6, ""),
    (7, " \t\n "),
    (8, "Same words. " * 60),
    (9, "É" * 3000 + " end\r\nof\x0bline"),
    (9, "É" * 3000 + " end\r\nof\x0bline"),
    (10, " ".join(_prose(5, 5000, 3000))),
    (None, " ".join(SHARED)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """With columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in TEXTS], SCHEMA).repartition(3)


def _rows(df) -> Counter:
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_repeated_windows_go_and_nothing_else(docs):
    texts = [SPACED.findall(t or "") for _, t in TEXTS]
    seen = Counter(tuple(x[i : i + 35]) for x in texts for i in range(len(x) - 34))
    expected = Counter()
    for (doc_id, _), x in zip(TEXTS, texts):
        gone = {j for i in range(len(x) - 34) if seen[tuple(x[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[(doc_id, len(x), len(gone), " ".join(v for i, v in enumerate(x) if i not in gone))] += 1
    assert _rows(substrings.remove_repeats(docs)) == expected


@pytest.mark.parametrize("window", [1, 2, 5])
def test_short_windows(docs, window):
    texts = [SPACED.findall(t or "") for _, t in TEXTS]
    seen = Counter(tuple(x[i : i + window]) for x in texts for i in range(len(x) - window + 1))
    expected = Counter()
    for (doc_id, _), x in zip(TEXTS, texts):
        gone = {j for i in range(len(x) - window + 1) if seen[tuple(x[i : i + window])] > 1 for j in range(i, i + window)}
        expected[(doc_id, len(x), len(gone))] += 1
    assert _rows(substrings.remove_repeats(docs, window=window).drop("kept")) == expected


def test_benchmark_words_are_found_exactly(spark, docs):
    items = [("a", " ".join(SHARED[10:30])), ("b", "SAME words"), ("c", None), ("d", "..."), (None, "end of"), ("e", " ".join(SHARED[12:25])), ("b", "same")]
    windows = defaultdict(set)
    for name, text in items:
        x = ALNUM.findall((text or "").translate(LOWER))
        n = min(10, len(x))
        for i in range(len(x) - n + 1 if x else 0):
            windows[tuple(x[i : i + n])].add(name)
    expected = Counter()
    for doc_id, text in TEXTS:
        x, hit, names = ALNUM.findall((text or "").translate(LOWER)), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(x) - n + 1):
                if found := windows.get(tuple(x[i : i + n])):
                    hit.update(range(i, i + n))
                    names |= found
        expected[(doc_id, len(x), len(hit), tuple(sorted(names - {None})))] += 1
    found = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert _rows(found.drop("row_key")) == expected


def _fingerprint(text: str | None) -> int:
    x = SPACED.findall((text or "").translate(LOWER))
    runs = [" ".join(x[i : i + 4]) for i in range(max(1, len(x) - 3))] if x else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_match_all_pairs(spark):
    base = _prose(7, 400, 5000)
    near = [(20 + i, " ".join(base[:i] + ["changed"] + base[i + 1 :])) for i in range(0, 30, 3)]
    texts = TEXTS[:-1] + near
    prints = [_fingerprint(t) for _, t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    first = {g: min(texts[i][0] for i in range(len(texts)) if group[i] == g) for g in set(group)}
    expected = Counter((texts[i][0], f"{prints[i]:016x}", first[group[i]]) for i in range(len(texts)))
    assert _rows(simhash.near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string"))) == expected


@pytest.mark.parametrize("bits", range(8))
def test_index_keys_miss_no_pair(bits):
    from itertools import combinations

    keys = [set(k) for k in simhash.index_keys(bits)]
    assert all(any(k <= set(same) for k in keys) for same in combinations(range(8), 8 - bits))


def test_first_copy_of_repeated_lines_stays(spark):
    block = [f"shared line {i}" for i in range(30)]
    texts = [
        (1, "\n".join(["one", *block, "1"])), (2, "\n".join(["two", "more", *block])), (3, "\n".join(block[:1] * 2)),
        (4, None), (5, ""), (6, "shared line 3"), (7, "\n".join(f"own {i}" for i in range(9))), (7, "\n".join(f"own {i}" for i in range(9))),
    ]
    df = spark.createDataFrame([(i, t, "k", "g") for i, t in texts], "doc_id bigint, text string, key string, gone string")
    kept = lines.drop_repeated_lines(df)
    assert kept.columns == df.columns and kept.count() == len(texts)
    out = {r.doc_id: r.text for r in kept.collect()}
    assert all(out[i] == t for i, t in texts if i != 2)
    assert out[2] == "two\nmore"


def test_languages_and_mixed_spans(spark):
    words = {"aa": "kala mana taka lama saka", "bb": "vere mele tere kese nere", "ru": "мама рама дома вода нога"}
    rng = np.random.default_rng(0)
    train = [(i, " ".join(rng.choice(words[lang].split(), 30)), lang) for i, lang in enumerate(list(words) * 20)]
    model = languages.train(spark.createDataFrame([*train, (98, None, "aa"), (99, "mana", None)], "doc_id int, text string, lang string"))
    mixed = f"{words['aa']} {words['aa']} {words['bb']} {words['bb']} {words['bb']}"
    tests = [(1, words["aa"]), (2, words["ru"].upper()), (3, mixed), (4, None), (5, "12 - !"), (6, ""), (7, words["bb"] * 3000)]
    found = {r.doc_id: r for r in languages.identify(spark.createDataFrame(tests, "doc_id int, text string"), model).collect()}
    assert [found[i].lang_pred for i in range(1, 8)] == ["aa", "ru", "bb", "und", "und", "und", "bb"]
    assert [(s.lang, s.first_word, s.n_words) for s in found[3].spans] == [("aa", 0, 10), ("bb", 10, 15)]
    assert found[3].score == pytest.approx(0.6, abs=0.01) and found[5].score == 0.0 and found[4].spans == []


def test_license_wording(spark):
    long = licenses.TEMPLATES["MIT"][1]
    texts = [
        (1, "Intro.\nReleased under the MIT License.\nEnd."), (2, "x " * 500 + long.replace("sublicense, and/or", "sublicense or")),
        (3, "Our driving license office is open."), (4, None), (5, ""), (6, "licensed under CC BY-NC 4.0. Licensed under CC BY 4.0."),
    ]
    found = licenses.license_notices(spark.createDataFrame(texts, "doc_id int, text string")).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "MIT"), (2, "MIT"), (6, "CC-BY-NC-4.0"), (6, "CC-BY-4.0")]
    assert texts[0][1][found[0].start : found[0].end] == "Released under the MIT License"
    assert found[1].added == [] and found[1].missing == ["and"]


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    for found in (
        substrings.remove_repeats(none), decontamination.benchmark_hits(none, items), simhash.near_duplicates(none), lines.drop_repeated_lines(none),
        licenses.license_notices(none), languages.identify(none, languages.train(none.withColumn("lang", F.lit("en")))),
    ):
        assert found.count() == 0
    assert decontamination.benchmark_hits(docs, items.limit(0)).where("n_hit > 0").count() == 0
