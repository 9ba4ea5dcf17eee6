"""Lookup tables as sorted key arrays on shared storage, memory-mapped by workers.

Spark deals the rows over shards by a hash of the key and each task writes its
shards as plain arrays.  Workers map the files instead of loading them, so the
memory a worker needs does not grow with the table.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 4_000_000


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return (((keys >> np.uint64(32)) + keys) & np.uint64(shards - 1)).astype(np.int64)


def write(table: DataFrame, folder: str, rows: int) -> dict:
    """Write ``table`` (a bigint ``key``, each once, and numeric columns) below
    ``folder`` and return what ``SortedArrays`` needs to open it.

    A task that is run again replaces its files by equal ones.
    """
    shards = 1 << max(0, (rows // SHARD_ROWS)).bit_length()
    columns = {f.name: {"bigint": "<i8", "int": "<i4", "double": "<f8", "float": "<f4"}[f.dataType.simpleString()] for f in table.schema if f.name != "key"}

    def save(store: fs.FileSystem, path: str, values: np.ndarray) -> None:
        part = f"{path}.{uuid.uuid4().hex}"
        with store.open_output_stream(part) as out:
            out.write(np.ascontiguousarray(values).tobytes())
        store.move(part, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        store, path = fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")
        store.create_dir(path, recursive=True)
        keys, at = rows["key"].to_numpy().view(np.uint64), rows["shard"].to_numpy()
        order = np.lexsort((keys, at))
        found, first = np.unique(at[order], return_index=True)
        for shard, mine in zip(found.tolist(), np.split(order, first[1:])):
            save(store, f"{path}/{shard}.key", keys[mine])
            for name, kind in columns.items():
                save(store, f"{path}/{shard}.{name}", rows[name].to_numpy()[mine].astype(kind))
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int64()), "rows": pa.array([len(mine)], pa.int64())})

    mixed = (F.shiftrightunsigned("key", 32) + F.col("key")).bitwiseAND(F.lit(shards - 1))
    dealt = table.withColumn("shard", mixed).repartition(shards, "shard")
    schema = pa.schema([(f.name, {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "float": pa.float32()}[f.dataType.simpleString()]) for f in dealt.schema])
    sizes = {r.shard: r.rows for r in dealt.mapInArrow(run, "shard bigint, rows bigint").collect()}  # a row per shard
    return {"folder": folder, "columns": columns, "sizes": [sizes.get(i, 0) for i in range(shards)]}


class SortedArrays:
    """Read side of ``write``.  A row's ``place`` is its number over all shards."""

    def __init__(self, folder: str, columns: dict[str, str], sizes: list[int]):
        self.sizes, self.first = sizes, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        store, path = fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")
        self._local = None
        if not isinstance(store, fs.LocalFileSystem):
            self._local = tempfile.TemporaryDirectory()  # goes with this object
            fs.copy_files(path, self._local.name, source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
            path = self._local.name

        def opened(name: str, kind: str) -> list[np.ndarray]:
            return [np.memmap(os.path.join(path, f"{i}.{name}"), kind, "r") if n else np.zeros(0, kind) for i, n in enumerate(sizes)]

        self.keys = opened("key", "<u8")
        self.columns = {name: opened(name, kind) for name, kind in columns.items()}

    def find(self, keys: np.ndarray, *names: str) -> tuple[np.ndarray, ...]:
        """Places of ``keys`` (uint64), -1 where missing, then the named
        columns' values, 0 where missing."""
        place, values = np.full(len(keys), -1, np.int64), [np.zeros(len(keys), self.columns[n][0].dtype) for n in names]
        at = _shard(keys, len(self.sizes))
        order = np.lexsort((keys, at))
        edges = np.searchsorted(at[order], np.arange(len(self.sizes) + 1))
        for i, size in enumerate(self.sizes):
            mine = order[edges[i] : edges[i + 1]]
            if not size or not len(mine):
                continue
            spot = np.minimum(np.searchsorted(self.keys[i], keys[mine]), size - 1)
            hit = self.keys[i][spot] == keys[mine]
            mine, spot = mine[hit], spot[hit]
            place[mine] = self.first[i] + spot
            for out, name in zip(values, names):
                out[mine] = self.columns[name][i][spot]
        return place, *values
