"""Intermediate tables in the cluster's shared folder.

Writing a step and reading it back cuts its lineage, gives Spark the true size
for its choice of join, and lets a job go on after an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxflows.session import state_root


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder of its own for this run, below ``spark.checkpoint.dir``."""
    return f"{state_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return a scan of it."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """64-bit key of a document row from its id and text.

    Rows repeated in full share a key and are treated alike; rows that share
    only an id, or have none, stay apart.
    """
    return F.xxhash64(F.col(id_col), F.col(text_col))
