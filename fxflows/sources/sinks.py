"""Table writers and the checks that guard them.

A replacing write goes to a new folder, and readers are pointed to it once it is
complete.  Results read from an earlier version stay readable, and jobs that run
at the same time do not disturb each other.  Old versions are not removed here;
that is for whoever knows that nothing reads them any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fxflows.operators.dims import literal_table
from fxflows.sources.tables import committed

#: Partition column that numbers the parts of an appended table.
EPOCH_COLUMN = "ingest_epoch"


class EmptyBatchError(ValueError):
    """Raised instead of writing an empty batch (an empty overwrite would
    wipe the table)."""


class RequiredFieldError(ValueError):
    """Raised when a required field holds NULL before a raw write."""


class BadRecordError(ValueError):
    """Raised when a load that must be complete holds an unusable record."""


def require_rows(df: DataFrame, what: str = "batch") -> None:
    """Refuse an empty DataFrame."""
    if df.isEmpty():
        raise EmptyBatchError(f"refusing to write an empty {what}")


def null_counts(df: DataFrame, columns: Iterable[str]) -> dict[str, int]:
    """NULL count of each column, in one aggregate pass."""
    cols = list(columns)
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def enforce_required(df: DataFrame, columns: Iterable[str]) -> None:
    """Refuse a batch holding NULL in any required field."""
    bad = {c: n for c, n in null_counts(df, columns).items() if n}
    if bad:
        raise RequiredFieldError(f"NULL in required fields: {bad}")


def append_table(df: DataFrame, path: str, epoch: int) -> None:
    """Append ``df`` to the Parquet table at ``path`` as its part ``epoch``.

    An empty part is not written, and a part that an earlier attempt completed
    is left as it is, so a load that is run again adds nothing twice.
    """
    part = f"{path}/{EPOCH_COLUMN}={epoch}"
    if not committed(df.sparkSession, part) and not df.isEmpty():
        df.write.mode("overwrite").parquet(part)


def _new_version(df: DataFrame, path: str) -> str:
    """Write ``df`` to a folder of its own below ``path``; its location."""
    version = f"{path.rstrip('/')}/version-{uuid.uuid4().hex}"
    df.write.parquet(version)
    return version


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new version of the table below ``path`` and return a scan of it."""
    return df.sparkSession.read.schema(df.schema).parquet(_new_version(df, path))


def publish(df: DataFrame, spark: SparkSession, namespace: str, name: str, counts: dict[str, int] | None = None) -> DataFrame:
    """Write a new version of ``namespace.name``, point the catalog to it and
    return a scan of this version, whatever is published later.

    With ``counts``, the rows are counted as they are written and their number is
    put there under ``name``.
    """
    seen = Observation()
    counted = df if counts is None else df.observe(seen, F.count(F.lit(1)).alias("rows"))
    version = _new_version(counted, table_folder(spark, namespace, name))
    if counts is not None:
        counts[name] = seen.get["rows"]
    return _point_to(spark, version, df.schema, namespace, name)


def publish_checked(
    df: DataFrame, spark: SparkSession, namespace: str, name: str, bad: Column, what: str = "record"
) -> tuple[DataFrame, int]:
    """Like ``publish``, but only if ``df`` has rows and ``bad`` holds for none;
    else the catalog keeps the version it had.

    Rows are counted while they are written, so they are read once.  ``bad`` may
    use columns that start with an underscore, which are not written.  Returns
    the scan and its row count.
    """
    seen = Observation()
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad"))
    rows = counted.select(*[c for c in df.columns if not c.startswith("_")])
    version = _new_version(rows, table_folder(spark, namespace, name))
    if seen.get["bad"]:
        raise BadRecordError(f"{name} keeps its rows: {seen.get['bad']} of {seen.get['rows']} new ones are no valid {what}")
    if not seen.get["rows"]:
        raise EmptyBatchError(f"{name} keeps its rows: there is no new {what}")
    return _point_to(spark, version, rows.schema, namespace, name), seen.get["rows"]


def _point_to(spark: SparkSession, version: str, schema: StructType, namespace: str, name: str) -> DataFrame:
    """Make ``version`` what readers of ``namespace.name`` get, and scan it."""
    table = f"`{namespace}`.`{name}`"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{version}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
    return spark.read.schema(schema).parquet(version)


def table_folder(spark: SparkSession, namespace: str, name: str) -> str:
    """Folder with the versions of a published table."""
    return f"{table_root(spark).rstrip('/')}/{namespace}.db/{name}"


def table_root(spark: SparkSession) -> str:
    """Folder holding published tables: the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir")


#: Rows of one exported CSV file.  Quoted fields may hold line breaks, so a file
#: is read whole by one task.
CSV_FILE_ROWS = 250_000


def export_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with one header line each, of bounded length.

    NULL is written as an empty field and an empty string as a quoted empty
    field, so the two stay distinguishable on reading back.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
        .csv(path)
    )


# On reading, an unquoted empty field is NULL and a quoted empty field ("")
# comes back under this marker, then becomes the empty string again.
_EMPTY_MARKER = "\u0000"
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "multiLine": "true",
}


def read_csv_text(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a CSV written by ``export_csv`` back as text columns, keeping
    NULL and the empty string apart."""
    df = spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARKER).schema(ddl).csv(path)
    return df.select(
        *[F.when(F.col(c) == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(F.col(c)).alias(c) for c in df.columns]
    )


def load_audit(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """Rows written to each named table (table_name, rows), as reported after a
    load or a build."""
    return literal_table(spark, list(counts.items()), "table_name string, rows bigint")


def _export_sql() -> str:
    from fxflows.operators import staging

    return (
        f"WITH {staging.STAGING_CTES} SELECT transfer_id, strftime(transfer_date, '%Y-%m-%d') AS transfer_date, "
        "transfer_time, source_country, dest_country, source_currency, dest_currency, channel, "
        "CAST(amount AS VARCHAR) AS amount, CAST(fee AS VARCHAR) AS fee, status FROM clean_transfers"
    )


# Reference SQL (DuckDB dialect) of the clean transfers as the exported text.
EXPORT_TRANSFERS_CSV_SQL = _export_sql()
