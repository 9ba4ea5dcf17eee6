"""A watch list of transfers that still wait for a final status.

Raw rows are read as a stream.  Each of its batches is folded into the list as
it stood before and written as a new version, so a batch that is run again
after a stop gives the same version again.  Besides the open transfers only those
settled lately are kept, so the list doesn't grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxflows import schemas
from fxflows.sources.sinks import EPOCH_COLUMN
from fxflows.sources.tables import newest_part

PENDING = "PENDING"
DETAILS = ["source_country", "dest_country", "channel", "amount"]
#: One row per transfer and time of loading.
WATCHED = (
    "transfer_id string, landed_at timestamp, settled boolean, source_country string, dest_country string, "
    "channel string, amount decimal(18,2)"
)
#: How much later than newer rows a row may arrive and still be judged rightly.
LATENESS_DAYS = 7


def loads_of_transfers(rows: DataFrame) -> DataFrame:
    """What each load says of each transfer: whether it is settled, and the
    greatest known value of each detail among its pending rows."""
    pending = F.col("status") == PENDING
    return rows.where("transfer_id IS NOT NULL AND status IS NOT NULL").groupBy("transfer_id", "landed_at").agg(
        F.bool_or(~pending).alias("settled"), *[F.max(F.when(pending, F.col(c))).alias(c) for c in DETAILS]
    )


def fold(watched: DataFrame, rows: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """The watch list after ``rows``.

    Loads up to the one that settled a transfer are forgotten.  That one is
    remembered for ``lateness_days``, so that older pending rows that arrive after
    it don't open the transfer again.
    """
    loads = watched.unionByName(loads_of_transfers(rows)).groupBy("transfer_id", "landed_at").agg(
        F.bool_or("settled").alias("settled"), *[F.max(c).alias(c) for c in DETAILS]
    )
    newest = rows.agg(F.max("landed_at")).first()[0]  # one value
    settled_at = F.max(F.when(F.col("settled"), F.col("landed_at"))).over(Window.partitionBy("transfer_id"))
    recent = F.col("landed_at") >= F.lit(newest).cast("timestamp") - F.make_dt_interval(F.lit(lateness_days))
    waits = F.col("settled_at").isNull() | (F.col("landed_at") > F.col("settled_at"))
    marks = F.col("settled") & (F.col("landed_at") == F.col("settled_at")) & recent
    return loads.withColumn("settled_at", settled_at).where(waits | marks).drop("settled_at")


def watch_list_stream(spark: SparkSession, raw_path: str, list_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Fold the raw transfers not read before into the watch list; ``raw_path`` is
    a file or a folder."""
    folder, name = raw_path.rstrip("/").rsplit("/", 1)
    either = f"{folder}/{{{name}}}"  # a stream reads a single file only by a pattern

    def write(batch: DataFrame, epoch: int) -> None:
        if epoch == 0:
            before = spark.createDataFrame([], WATCHED)
        else:
            before = spark.read.schema(WATCHED).parquet(f"{list_dir}/{EPOCH_COLUMN}={epoch - 1}")
        fold(before, batch).write.mode("overwrite").parquet(f"{list_dir}/{EPOCH_COLUMN}={epoch}")

    return (
        spark.readStream.schema(schemas.RAW_TRANSFERS).parquet(either)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint_dir}/watch_list")
        .trigger(availableNow=True)
        .start()
    )


def open_transfers(spark: SparkSession, list_dir: str, raw: DataFrame) -> DataFrame:
    """The transfers on the list that are open, since when, and how many hours
    that is before the latest load of ``raw``."""
    latest = raw.agg(F.max("landed_at")).first()[0]  # one value
    first = F.min_by(F.struct("landed_at", *DETAILS), "landed_at").alias("first")
    waiting = newest_part(spark, list_dir, WATCHED).where("NOT settled").groupBy("transfer_id").agg(first)
    hours = (F.unix_micros(F.lit(latest).cast("timestamp")) - F.unix_micros("first.landed_at")) / 3.6e9
    return waiting.select(
        "transfer_id", *[F.col(f"first.{c}").alias(c) for c in DETAILS],
        F.col("first.landed_at").alias("pending_since"), hours.alias("waiting_hours"),
    )


# Reference SQL (DuckDB dialect).
STREAM_OPEN_TRANSFERS_SQL = """
WITH known AS (SELECT * FROM raw_transfers WHERE transfer_id IS NOT NULL AND status IS NOT NULL),
settled AS (SELECT transfer_id, max(landed_at) AS settled_at FROM known WHERE status <> 'PENDING' GROUP BY 1),
waiting AS (
    SELECT k.* FROM known k LEFT JOIN settled s USING (transfer_id)
    WHERE status = 'PENDING' AND (settled_at IS NULL OR landed_at > settled_at)
),
since AS (SELECT transfer_id, min(landed_at) AS landed_at FROM waiting GROUP BY 1)
SELECT transfer_id, max(source_country) AS source_country, max(dest_country) AS dest_country, max(channel) AS channel,
       max(amount) AS amount, landed_at AS pending_since,
       (epoch_us((SELECT max(landed_at) FROM raw_transfers)) - epoch_us(landed_at)) / 3.6e9 AS waiting_hours
FROM waiting JOIN since USING (transfer_id, landed_at) GROUP BY transfer_id, landed_at
"""
