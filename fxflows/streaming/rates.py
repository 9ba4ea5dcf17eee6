"""Restartable loads of landed rate responses, and the current rate table.

Responses land as rows (payload_id, fetched_at, request, body).  Each response
is loaded once, known by its id: its records are flattened, the exact peg rows
added, the required fields checked and the rows appended in numbered parts.
Responses that give no rows, or that asked for period means, are refused and
kept aside.

A second stream keeps one current rate per day and currency in Spark's state
store: the maximum of (fetched_at, rate) per key is exactly "newest fetch
wins, ties to the larger rate", and a late response with an older fetch time
cannot displace a newer one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxflows import schemas
from fxflows.config import DEFAULT, Settings
from fxflows.sources import rate_feed
from fxflows.sources.sinks import EPOCH_COLUMN, append_table, enforce_required
from fxflows.sources.tables import folder_exists
from fxflows.streaming.once import load_once

RATE_COLUMNS = ["rate_date", "base_currency", "quote_currency", "rate", "fetched_at"]


@dataclass(frozen=True)
class RateIngest:
    """Locations of one rate load."""

    landing_dir: str
    raw_dir: str
    refused_dir: str
    checkpoint_dir: str


def response_rows(responses: DataFrame, settings: Settings = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Rows to append for a set of responses (parsed records plus peg rows,
    without payload_id) and the refused responses."""
    daily = responses.where(~rate_feed.is_grouped(F.col("request")))
    parsed = rate_feed.parse_rate_payloads(daily)
    pegs = rate_feed.inject_peg_rows(parsed, settings.pegged_currency, settings.peg, settings.base_currency)
    rows = parsed.select(*RATE_COLUMNS).unionByName(pegs.select(*RATE_COLUMNS))
    answered = parsed.select(F.col("payload_id").alias("_pid")).distinct()
    refused = responses.join(answered, responses["payload_id"] == answered["_pid"], "left_anti")
    return rows, refused


def load_response_batch(batch: DataFrame, epoch: int, raw_dir: str, refused_dir: str,
                        settings: Settings = DEFAULT) -> None:
    """Append the rows of some responses as part ``epoch``, and keep the refused ones aside."""
    batch = batch.persist()
    rows, refused = response_rows(batch, settings)
    rows = rows.persist()
    try:
        append_table(refused, refused_dir, epoch)
        enforce_required(rows, schemas.REQUIRED_RATE_FIELDS)
        append_table(rows, raw_dir, epoch)
    finally:
        rows.unpersist()
        batch.unpersist()


def ingest_rate_feed(spark: SparkSession, plan: RateIngest, settings: Settings = DEFAULT) -> None:
    """Load the landed responses that were not loaded before."""
    landed = spark.read.schema(schemas.RATE_PAYLOADS).parquet(plan.landing_dir)
    load_once(
        spark, landed, "payload_id", "fetched_at", f"{plan.checkpoint_dir}/ingest",
        lambda rows, epoch: load_response_batch(rows, epoch, plan.raw_dir, plan.refused_dir, settings),
    )


def read_appended(spark: SparkSession, raw_dir: str, parts: Column | bool = True) -> DataFrame:
    """Rate rows appended by the load, in the raw rate schema; ``parts`` may pick
    some by their number (``EPOCH_COLUMN``)."""
    appended_schema = f"{schemas.RAW_RATES}, {EPOCH_COLUMN} bigint"
    try:
        df = spark.read.schema(appended_schema).parquet(raw_dir)
    except Exception as err:  # nothing has been appended yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        df = spark.createDataFrame([], appended_schema)
    return df.where(F.lit(parts) if isinstance(parts, bool) else parts).select(*RATE_COLUMNS)


CURRENT_SCHEMA = (
    "rate_date date, quote_currency string, base_currency string, rate decimal(18,9), fetched_at timestamp"
)


def current_rates_stream(spark: SparkSession, raw_dir: str, current_dir: str, checkpoint_dir: str,
                         settings: Settings = DEFAULT) -> StreamingQuery | None:
    """Keep the latest rate per (rate_date, quote_currency) as rows arrive.

    Codes are upper-cased, only the base currency is kept and NULL rates are
    dropped before the choice.  Each trigger writes the whole current-rate table as a
    new part; ``newest_part`` reads the latest.  Before anything has been loaded
    no stream is started and None is returned.
    """
    if not folder_exists(spark, raw_dir):
        return None
    rows = spark.readStream.schema(f"{schemas.RAW_RATES}, {EPOCH_COLUMN} bigint").parquet(raw_dir)
    clean = rows.where(F.col("rate").isNotNull()).select(
        "rate_date",
        F.upper("base_currency").alias("base_currency"),
        F.upper("quote_currency").alias("quote_currency"),
        "rate",
        "fetched_at",
    ).where(F.col("base_currency") == settings.base_currency)
    current = clean.groupBy("rate_date", "quote_currency").agg(
        F.max(F.struct("fetched_at", "rate", "base_currency")).alias("_newest")
    ).select(
        "rate_date",
        "quote_currency",
        F.col("_newest.base_currency").alias("base_currency"),
        F.col("_newest.rate").alias("rate"),
        F.col("_newest.fetched_at").alias("fetched_at"),
    )

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{current_dir}/{EPOCH_COLUMN}={epoch}")

    return (
        current.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint_dir}/current_rates")
        .trigger(availableNow=True)
        .start()
    )


# Reference SQL (DuckDB dialect): what the streams end with once every landed
# response has been processed.
FEED_ROWS_CTE = (
    "feed_rows AS (SELECT rate_date, base_currency, quote_currency, rate, fetched_at FROM ("
    "SELECT * FROM parsed_rates UNION ALL SELECT * FROM peg_rows) "
    "WHERE NOT regexp_matches(request, '(^|&)group='))"
)


INGEST_RATE_FEED_SQL = f"WITH {rate_feed.PARSED_RATES_CTE}, {FEED_ROWS_CTE} SELECT * FROM feed_rows"
STREAM_LATEST_RATES_SQL = f"""
WITH {rate_feed.PARSED_RATES_CTE}, {FEED_ROWS_CTE},
clean AS (
    SELECT rate_date, upper(base_currency) AS base_currency, upper(quote_currency) AS quote_currency, rate, fetched_at
    FROM feed_rows WHERE rate IS NOT NULL
)
SELECT rate_date, quote_currency, base_currency, rate, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY rate_date, quote_currency ORDER BY fetched_at DESC, rate DESC) AS rn
    FROM clean WHERE base_currency = 'EUR'
) WHERE rn = 1
"""
