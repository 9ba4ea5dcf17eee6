"""Session settings and shared storage locations.

Stream checkpoints and tables written by the jobs live under one shared
folder.  It is read from the session (``spark.checkpoint.dir``, the folder the
cluster names for checkpoints); only when the session names none is a folder
under the warehouse directory used, which is where managed tables go anyway.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "fxflows",
    master: str | None = None,
    shuffle_partitions: int = 2000,
    max_partition_bytes: str = "256m",
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution
    with skew-join handling, and no web UI.

    ``shuffle_partitions`` is the initial count for the few large shuffles
    (duplicate-id checks, deduplication of landed lines); adaptive execution
    coalesces the small post-aggregation shuffles of the marts.  Scan splits
    of ``max_partition_bytes`` keep tasks well inside executor memory.  Times are
    stored in the form that has statistics, so loads can skip old arrivals.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: int | str) -> Iterator[None]:
    """Change a setting of the session for a while, then put the old one back."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def state_root(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints and job-written tables.

    On a cluster a folder of the driver's machine would be out of the
    executors' sight, so there one must be named.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        refuse_local_folder(warehouse, spark.sparkContext.master)
        root = f"{warehouse.rstrip('/')}/_fxflows_state"
        spark.sparkContext.setCheckpointDir(f"{root}/_rdd")
    return root.rstrip("/")


def refuse_local_folder(path: str, master: str) -> None:
    """Fail if ``path`` lies on one machine and Spark runs on several."""
    on_one_machine = path.startswith("file:") or "://" not in path
    if on_one_machine and not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(f"{path} is a local folder: name a shared one in spark.checkpoint.dir")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one job over one source, stable across reruns so that a
    restarted stream resumes from its checkpoint instead of starting over."""
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{state_root(spark)}/{job}/{key}"
