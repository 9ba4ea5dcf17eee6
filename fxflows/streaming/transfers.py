"""Restartable loads of landed transfer files, and running totals over them.

The landing table has one row per line of a landed NDJSON file.  Each landed
file is loaded once, judged over all its lines: a file with any bad line is
refused whole and quarantined.  Accepted rows are appended in numbered parts,
which the running totals read as a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxflows import schemas
from fxflows.config import DEFAULT, Settings
from fxflows.functions import money
from fxflows.operators import marts, staging, star
from fxflows.sources import landing
from fxflows.sources.sinks import EPOCH_COLUMN, append_table
from fxflows.sources.tables import folder_exists
from fxflows.streaming.once import load_once

@dataclass(frozen=True)
class TransferIngest:
    """Locations of one transfer load: the landing table (a file or a folder),
    the appended raw rows, the quarantine and the ledger of loaded files."""

    landing_dir: str
    raw_dir: str
    quarantine_dir: str
    checkpoint_dir: str


def load_landed_batch(batch: DataFrame, epoch: int, raw_dir: str, quarantine_dir: str) -> None:
    """Judge whole landed files and append the outcome as part ``epoch``."""
    lines = batch.dropDuplicates(["file_name", "line_no"])
    parsed = landing.parse_lines(lines).persist()
    try:
        loaded, refused = landing.split_by_verdict(parsed, landing.file_verdicts(parsed))
        append_table(refused, quarantine_dir, epoch)
        append_table(loaded, raw_dir, epoch)
    finally:
        parsed.unpersist()


def ingest_transfer_batches(spark: SparkSession, plan: TransferIngest) -> None:
    """Load the landed files that were not loaded before.

    A file is judged over the lines that have landed when it is first seen, in
    whatever parts of the table they lie; lines that are added to it later are
    not loaded.
    """
    landed = spark.read.schema(schemas.TRANSFER_LANDING).parquet(plan.landing_dir)
    load_once(
        spark, landed, "file_name", "landed_at", f"{plan.checkpoint_dir}/ingest",
        lambda rows, epoch: load_landed_batch(rows, epoch, plan.raw_dir, plan.quarantine_dir),
    )


def read_loaded(spark: SparkSession, raw_dir: str, parts: Column | bool = True) -> DataFrame:
    """Rows appended by the load, in the raw transfer schema; ``parts`` may pick
    some by their number (``EPOCH_COLUMN``)."""
    appended_schema = f"{schemas.RAW_TRANSFERS}, {EPOCH_COLUMN} bigint"
    try:
        df = spark.read.schema(appended_schema).parquet(raw_dir)
    except Exception as err:  # nothing has been appended yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        df = spark.createDataFrame([], appended_schema)
    return df.where(F.lit(parts) if isinstance(parts, bool) else parts).select(*landing.LANDED_ROW_COLUMNS)


TOTALS_SCHEMA = "source_country string, dest_country string, transfers bigint, volume decimal(28,2)"


def corridor_totals_stream(
    spark: SparkSession, raw_dir: str, totals_dir: str, checkpoint_dir: str
) -> StreamingQuery | None:
    """Running successful transfers and volume per (source, destination)
    over the appended rows, kept in the stream's state store across restarts.

    Each trigger writes the complete current totals as a new part of the totals
    table; ``newest_part`` reads the latest.  Before anything has been loaded no
    stream is started and None is returned.
    """
    if not folder_exists(spark, raw_dir):
        return None
    rows = spark.readStream.schema(f"{schemas.RAW_TRANSFERS}, {EPOCH_COLUMN} bigint").parquet(raw_dir)
    totals = (
        rows.where(F.col("status") == "SUCCESS")
        .groupBy("source_country", "dest_country")
        .agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("volume"))
    )

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{totals_dir}/{EPOCH_COLUMN}={epoch}")

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint_dir}/corridor_totals")
        .trigger(availableNow=True)
        .start()
    )


CHANNEL_KEYS = ["channel", "channel_label", "corridor_type", "dest_zone"]
CHANNEL_COSTS_SCHEMA = (
    "channel string, channel_label string, corridor_type string, dest_zone string, transfers bigint, "
    "volume decimal(28,2), avg_fee_pct double, avg_fee double, avg_margin double"
)


def channel_costs_stream(
    spark: SparkSession, raw_dir: str, costs_dir: str, checkpoint_dir: str, settings: Settings = DEFAULT
) -> StreamingQuery | None:
    """Running channel costs over the appended rows: successful transfers,
    volume and exact mean fee rate, fee and margin per channel, corridor type
    and destination zone.

    Rows are staged and joined to the (static, broadcast) dimensions as they
    arrive; the state store keeps per-group counts and exact decimal sums, and
    the means are computed from them at each trigger, which writes a new part of
    the table.  Before anything has been loaded no stream is started and None is
    returned.
    """
    if not folder_exists(spark, raw_dir):
        return None
    rows = spark.readStream.schema(f"{schemas.RAW_TRANSFERS}, {EPOCH_COLUMN} bigint").parquet(raw_dir)
    # Channel costs do not use the rate, so no rate lookup is joined.
    unrated = staging.clean_transfers(rows).withColumn("market_rate", F.lit(None).cast("decimal(18,9)"))
    wide = star.wide_transfers(star.fact_transfers(unrated, settings), spark, settings)
    sums = marts.transfer_rollup(marts.successful(wide), CHANNEL_KEYS)

    def mean(total: str, count: str, cast: str, digits: int) -> Column:
        return money.rounded(money.mean_of(F.col(total).cast(cast), F.col(count)), digits)

    costs = sums.select(
        *CHANNEL_KEYS,
        F.col("rows").alias("transfers"),
        F.col("amount_sum").alias("volume"),
        mean("fee_pct_sum", "fee_pct_n", "decimal(38,16)", 2).alias("avg_fee_pct"),
        mean("fee_sum", "fee_n", "decimal(24,2)", 0).alias("avg_fee"),
        mean("margin_sum", "margin_n", "decimal(28,4)", 0).alias("avg_margin"),
    )

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{costs_dir}/{EPOCH_COLUMN}={epoch}")

    return (
        costs.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint_dir}/channel_costs")
        .trigger(availableNow=True)
        .start()
    )
