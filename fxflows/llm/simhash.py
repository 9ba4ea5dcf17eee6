"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other must agree in several of their
eight bytes.  An inverted index from bytes at their positions to fingerprints
finds the pairs that share enough of them; the shared bytes of each pair are
counted, pairs below the guaranteed minimum are dropped, and the bit distance
decides about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxflows.llm.components import connected
from fxflows.llm.storage import stored

SEED = 42
_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one text's word shingles; 0 without words.

    Letters A-Z are lowered, words are what ASCII white space separates, and a
    text of fewer words than a shingle counts as one shingle.  A bit is set if
    it is set in over half of the shingles' XXH64 values.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1].tolist()
    ends = (ends[size - 1 :] - 1).tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _AT_ONCE):
        part = zip(starts[at : at + _AT_ONCE], ends[at : at + _AT_ONCE])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in part], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id_col`` and ``print`` (the 64 bits as a bigint), one row per row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, print bigint").withColumnRenamed("id", id_col)


def index_keys(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that two fingerprints at most ``max_bits``
    bits apart agree in every byte of at least one set.

    Up to ``max_bits`` bytes differ, so at least ``8 - max_bits`` agree.  The
    sets hold up to three positions and are picked greedily until every choice
    of that many agreeing positions contains one.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be 0 to 7: beyond that no byte need agree")
    agree = 8 - max_bits
    left, keys = set(combinations(range(8), agree)), []
    choices = list(combinations(range(8), min(3, agree)))
    while left:
        best = max(choices, key=lambda c: sum(set(c) <= set(x) for x in left))
        keys.append(best)
        left = {x for x in left if not set(best) <= set(x)}
    return keys


def linked(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints at most ``max_bits`` bits apart.

    ``prints`` holds each fingerprint once, as ``print``.
    """
    def byte(column: str, i: int):
        return F.shiftrightunsigned(F.col(column), 8 * i).bitwiseAND(F.lit(255))

    def key(n: int, at: tuple[int, ...]):
        value = F.lit(n).cast("bigint")
        for i in at:
            value = value * 256 + byte("print", i)
        return value

    index = prints.select(F.explode(F.array(*[key(n, at) for n, at in enumerate(index_keys(max_bits))])).alias("key"), "print")
    a, b = index.select("key", F.col("print").alias("a")), index.select("key", F.col("print").alias("b"))
    shared = sum((F.when(byte("a", i) == byte("b", i), 1).otherwise(0) for i in range(1, 8)), F.when(byte("a", 0) == byte("b", 0), 1).otherwise(0))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return a.join(b, "key").where((F.col("a") < F.col("b")) & (shared >= 8 - max_bits) & (apart <= max_bits)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in a chain.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id of the group, with one row per row of ``docs``.  Texts
    that are null or have no words get fingerprint zero, which is compared
    like any other.  Equal fingerprints are compared once, however many
    documents share them.  A null id is never a group's smallest unless all
    its ids are null.  Other columns are ignored, whatever their names.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    groups = stored(marked.groupBy("print").agg(F.min(id_col).alias("first")), "distinct-prints")
    member = connected(linked(groups.select("print"), max_bits))
    rooted = groups.join(member, groups.print == member.node, "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("print", "component_id")
    return marked.join(named, "print").select(id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
