"""Fact table and the flattened wide table, one row per transfer.

The dimensions are literal or generated tables of fixed size, so they are
broadcast; the transfers are never shuffled on the way to the wide table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxflows.config import DEFAULT, FX_EXPOSED, FX_FREE, Settings
from fxflows.functions import money
from fxflows.operators import dims, staging

FACT_COLUMNS = (
    "transfer_id string, date_id date, source_country string, dest_country string, "
    "source_currency string, dest_currency string, channel string, "
    "amount decimal(18,2), fee decimal(18,2), market_rate decimal(18,9), "
    "status string, margin decimal(23,4)"
)

WIDE_COLUMNS = (
    "transfer_id string, date_id date, year int, quarter int, month int, "
    "day_of_week int, source_country string, dest_country string, "
    "dest_zone string, dest_currency string, currency_name string, "
    "is_pegged boolean, corridor_type string, channel string, "
    "channel_label string, status string, amount decimal(18,2), "
    "fee decimal(18,2), margin decimal(23,4), net_amount decimal(19,2), "
    "fee_pct double, market_rate decimal(18,9), received_amount double"
)


def fact_transfers(rated: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Twelve fact columns per rated transfer, with the estimated margin.

    margin = fee - amount x benchmark, exact and possibly negative.
    """
    return rated.select(
        "transfer_id",
        F.col("transfer_date").alias("date_id"),
        "source_country",
        "dest_country",
        "source_currency",
        "dest_currency",
        "channel",
        "amount",
        "fee",
        "market_rate",
        "status",
        money.margin(F.col("fee"), F.col("amount"), settings.benchmark_fee).alias("margin"),
    )


def with_corridor_type(df: DataFrame) -> DataFrame:
    """A pegged destination currency carries no exchange risk; anything else,
    an unknown currency included, is exposed."""
    return df.withColumn(
        "corridor_type",
        F.when(F.col("is_pegged"), F.lit(FX_FREE)).otherwise(F.lit(FX_EXPOSED)),
    )


def wide_transfers(
    fact: DataFrame,
    spark: SparkSession,
    settings: Settings = DEFAULT,
    currency: DataFrame | None = None,
    country: DataFrame | None = None,
    channel: DataFrame | None = None,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Flatten the star: exact, case-sensitive left lookups of the destination
    currency, destination country, channel and day, then the money measures.

    Dimensions default to the built-in ones; callers may pass their own.
    """
    currency = currency if currency is not None else dims.dim_currency(spark)
    country = country if country is not None else dims.dim_country(spark)
    channel = channel if channel is not None else dims.dim_channel(spark)
    calendar = (
        calendar
        if calendar is not None
        else dims.dim_date(spark, settings.calendar_start, settings.calendar_end)
    )
    cur = F.broadcast(currency.select(F.col("currency").alias("_cur"), "currency_name", "is_pegged"))
    ctry = F.broadcast(country.select(F.col("country").alias("_ctry"), F.col("zone").alias("dest_zone")))
    chan = F.broadcast(channel.select(F.col("channel").alias("_chan"), "channel_label"))
    cal = F.broadcast(
        calendar.select(F.col("date_id").alias("_day"), "year", "quarter", "month", "day_of_week")
    )
    joined = (
        fact.join(cur, fact["dest_currency"] == cur["_cur"], "left")
        .join(ctry, fact["dest_country"] == ctry["_ctry"], "left")
        .join(chan, fact["channel"] == chan["_chan"], "left")
        .join(cal, fact["date_id"] == cal["_day"], "left")
    )
    joined = with_corridor_type(joined)
    net = money.net_amount(F.col("amount"), F.col("fee"))
    return joined.select(
        "transfer_id", "date_id", "year", "quarter", "month", "day_of_week",
        "source_country", "dest_country", "dest_zone", "dest_currency",
        "currency_name", "is_pegged", "corridor_type", "channel", "channel_label",
        "status", "amount", "fee", "margin",
        net.alias("net_amount"),
        money.fee_pct(F.col("fee"), F.col("amount")).cast("double").alias("fee_pct"),
        "market_rate",
        money.received_amount(net, F.col("market_rate"), settings.peg)
        .cast("double")
        .alias("received_amount"),
    )


# Reference SQL of the fact and wide tables (DuckDB dialect).  Conversions use
# doubles, which agree with the exact decimals to well within a cent.
_STAR_TABLES = f""",
dim_currency AS ({dims.DIM_CURRENCY_SQL}),
dim_country AS ({dims.DIM_COUNTRY_SQL}),
dim_channel AS ({dims.DIM_CHANNEL_SQL}),
dim_date AS ({dims.DIM_DATE_SQL}),
fact_transfers AS (
    SELECT transfer_id, transfer_date AS date_id, source_country, dest_country, source_currency,
           dest_currency, channel, amount, fee, market_rate, status,
           fee - amount * 0.02 AS margin
    FROM rated_transfers
),
wide_transfers AS (
    SELECT f.transfer_id, f.date_id, d.year, d.quarter, d.month, d.day_of_week,
           f.source_country, f.dest_country, c.zone AS dest_zone, f.dest_currency,
           cur.currency_name, cur.is_pegged,
           CASE WHEN cur.is_pegged THEN '{FX_FREE}' ELSE '{FX_EXPOSED}' END AS corridor_type,
           f.channel, ch.channel_label, f.status, f.amount, f.fee, f.margin,
           f.amount - f.fee AS net_amount,
           CASE WHEN f.amount = 0 THEN NULL ELSE CAST(f.fee AS DOUBLE) / CAST(f.amount AS DOUBLE) * 100 END
               AS fee_pct,
           f.market_rate,
           CAST(f.amount - f.fee AS DOUBLE) * CAST(f.market_rate AS DOUBLE) / 655.957 AS received_amount
    FROM fact_transfers f
    LEFT JOIN dim_currency cur ON f.dest_currency = cur.currency
    LEFT JOIN dim_country c ON f.dest_country = c.country
    LEFT JOIN dim_channel ch ON f.channel = ch.channel
    LEFT JOIN dim_date d ON f.date_id = d.date_id
)
"""



def star_ctes(transfers: str = "raw_transfers", rates: str = "raw_rates") -> str:
    """Staging, dimensions, fact and wide table over the named raw tables."""
    return staging.staging_ctes(transfers, rates) + _STAR_TABLES


STAR_CTES = star_ctes()
FACT_TRANSFERS_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_transfers"
WIDE_TRANSFERS_SQL = f"WITH {STAR_CTES} SELECT * FROM wide_transfers"
