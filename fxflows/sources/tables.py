"""Scans of the raw tables and published marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxflows import schemas

# Fixed schema of each raw table, by table name.
RAW_SCHEMAS = {
    "raw_transfers": schemas.RAW_TRANSFERS,
    "raw_rates": schemas.RAW_RATES,
    "transfer_landing": schemas.TRANSFER_LANDING,
    "rate_payloads": schemas.RATE_PAYLOADS,
    "indicator_payloads": schemas.INDICATOR_PAYLOADS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a raw table under its fixed schema (never inferred)."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_published(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Scan a published mart by name."""
    return spark.table(f"{namespace}.{name}")


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder exists yet (a load may not have written)."""
    try:
        spark.read.parquet(path).schema
    except Exception as err:  # the folder has not been written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
    return True


def newest_part(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The part with the highest number of a table whose parts each hold a
    complete state; no rows if there is none yet."""
    if not folder_exists(spark, path):
        return spark.createDataFrame([], ddl)
    parts = {f.rsplit("/", 2)[-2] for f in spark.read.parquet(path).inputFiles()}
    newest = max(parts, key=lambda part: int(part.split("=")[1]))
    return spark.read.schema(ddl).parquet(f"{path}/{newest}")


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose intermediate results to SQL as temporary views, by name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` finished: the output committer leaves a
    ``_SUCCESS`` marker once the job's files are in place."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
    except Exception as err:  # no marker: the write never finished
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
    return True
