"""Near-duplicate vectors by sorted projection passes.

Each pass hashes every vector to the signs of random projections, puts the
vectors in order of the concatenated signs and compares those that come to
stand near each other.  There are more passes the more vectors there are, so
that a pair is as likely to meet in a large table as in a small one.  Pairs that
pass the exact test are united over all passes.  Members of a united group are then compared with each other in tiles,
so large groups lose no link to the bounded neighbourhoods.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxflows.llm.components import connected
from fxflows.llm.storage import stored

#: Fewest passes, and the highest chance that a pair at the threshold meets in none.
PASSES = 12
MISSED = 0.01
BITS = 62
#: Vectors compared at once; neighbourhoods overlap by half of it.
BLOCK = 512


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of equal length, scaled to length 1."""
    rows = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def passes_for(n: int, least: float) -> int:
    """Passes after which a pair of cosine ``least`` among ``n`` evenly spread
    vectors has met but for a chance of ``MISSED``.

    Two vectors meet if they agree in so many leading signs that no more than
    half a block shares these; each sign agrees with the chance 1 - angle / pi.
    """
    signs = math.ceil(math.log2(max(1.0, n / (BLOCK // 2))))
    meet = (1 - math.acos(min(1.0, max(-1.0, least))) / math.pi) ** signs
    return PASSES if meet >= 1 else max(PASSES, math.ceil(math.log(MISSED) / math.log1p(-max(meet, 1e-9))))


def _signs(passes: int):
    """One row for each vector and pass, with the signs of its projections as a number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            size = np.asarray(batch.column(1).value_lengths())
            for dim in np.unique(size).tolist():
                mine = batch.filter(pa.array(size == dim))
                unit = _unit(mine.column(1))
                for turn in range(passes):
                    planes = np.random.default_rng([turn, dim]).standard_normal((dim, BITS))
                    key = ((unit @ planes) > 0) @ weights
                    part = [pa.array(np.full(len(key), x, np.int32)) for x in (turn, dim)]
                    yield pa.RecordBatch.from_arrays([*part, pa.array(key), mine.column(0), mine.column(1)], ["turn", "dim", "sign", "node", "vec"])

    return run


def _neighbours(least: float):
    """Links within sorted neighbourhoods: each vector to one of its group there."""

    def linked(block: pa.Table) -> pa.RecordBatch:
        block = block.combine_chunks()
        same = _unit(block["vec"].chunk(0))
        near = same @ same.T >= least
        near |= np.eye(len(near), dtype=bool)
        label = np.arange(len(near))
        while True:
            lower = np.where(near, label, len(label)).min(axis=1)
            if (lower == label).all():
                break
            label = lower
        node = block["node"].to_numpy()
        far = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(node[far]), pa.array(node[label[far]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, group = [], None
        for batch in batches:
            marks = np.stack([np.asarray(batch.column(i)) for i in (0, 1)], axis=1)
            edges = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1).tolist(), len(marks)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                if group != tuple(marks[a]) and held:
                    yield linked(pa.Table.from_batches(held))
                    held = []
                group = tuple(marks[a])
                held.append(batch.slice(a, b - a))
                table = pa.Table.from_batches(held)
                while table.num_rows > BLOCK:
                    yield linked(table.slice(0, BLOCK))
                    table = table.slice(BLOCK // 2)
                held = table.to_batches()
        if held:
            yield linked(pa.Table.from_batches(held))

    return run


def _tile_links(least: float):
    """Summed copies of the vectors that each vector of a tile pair is linked to."""

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        unit, n = _unit(group["vec"].chunk(0)), group["n"].to_numpy()
        near = unit @ unit.T >= least
        np.fill_diagonal(near, False)
        if group["low"][0].as_py() != group["high"][0].as_py():
            tile = group["tile"].to_numpy()
            near &= tile[:, None] != tile[None, :]
        return pa.table({"node": group["node"], "links": pa.array(near @ n)})

    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``least``.

    Returns, with one row per row of ``vectors``: ``id_col``, ``n_links``
    (other rows linked directly), ``component_id`` (smallest id reachable by
    links) and ``kept`` (whether the row is that one).  Cosines are taken in
    double precision.  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, as do vectors of different
    lengths.  Equal vectors are compared once.  Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.coalesce(
        (F.size(vector) > 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0),
        F.lit(False),
    )
    rows = vectors.select(F.col(id_col).alias("id"), F.when(sound, F.col(vector_col)).alias("vec"))
    rows = rows.withColumn("node", F.when(F.col("vec").isNotNull(), F.xxhash64("vec")))
    nodes = stored(
        rows.where("node is not null").groupBy("node").agg(F.first("vec").alias("vec"), F.count("*").alias("n"), F.min("id").alias("first")), "vectors"
    )
    kind = dict(nodes.dtypes)["vec"]
    order, parts = ["turn", "dim", "sign", "node"], int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(nodes.select("node", "vec").mapInArrow(_signs(passes_for(nodes.count(), least)), f"turn int, dim int, sign bigint, node bigint, vec {kind}"), "projections")
    dealt = dealt.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    member = stored(connected(dealt.mapInArrow(_neighbours(least), "a bigint, b bigint")), "groups")
    tiles = member.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("tiles"))
    tiled = (
        member.join(tiles, "root")
        .join(nodes, "node")
        .withColumn("tile", F.pmod(F.xxhash64(F.lit("tile"), "node"), F.col("tiles")).cast("int"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .select("root", "node", "vec", "n", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    )
    links = tiled.groupBy("root", "low", "high").applyInArrow(_tile_links(least), "node bigint, links bigint")
    links = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(member, "node", "left").select("node", "n", "first", F.coalesce("root", "node").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    known = named.join(smallest, "root").join(links, "node", "left").select("node", "component_id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    out = rows.drop("vec").join(known, "node", "left")
    component = F.coalesce("component_id", "id")
    return out.select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
