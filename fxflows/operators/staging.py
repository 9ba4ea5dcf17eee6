"""Staging: typed, cleaned views of the raw tables, and the rate lookup.

Nothing here shuffles the transfers.  The rate side is deduplicated before the
join (one row per day and currency) so a retried rate load can never multiply
transfers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxflows.config import DEFAULT, Settings

TRANSFER_COLUMNS = [
    "transfer_id", "transfer_date", "transfer_time", "source_country",
    "dest_country", "source_currency", "dest_currency", "channel", "amount",
    "fee", "status",
]


def clean_transfers(raw: DataFrame) -> DataFrame:
    """Drop rows without an id and upper-case both currency codes.

    Codes are not trimmed and nothing is deduplicated: repeated rows and
    status updates of one id are all kept.
    """
    return raw.where(F.col("transfer_id").isNotNull()).select(
        "transfer_id",
        "transfer_date",
        "transfer_time",
        "source_country",
        "dest_country",
        F.upper("source_currency").alias("source_currency"),
        F.upper("dest_currency").alias("dest_currency"),
        "channel",
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        F.col("fee").cast("decimal(18,2)").alias("fee"),
        "status",
    )


def clean_rates(raw: DataFrame) -> DataFrame:
    """Drop NULL rates and upper-case both codes; repeats are kept.

    NULL rates go first, so a newer NULL never hides an older value.
    """
    return raw.where(F.col("rate").isNotNull()).select(
        "rate_date",
        F.upper("base_currency").alias("base_currency"),
        F.upper("quote_currency").alias("quote_currency"),
        F.col("rate").cast("decimal(18,9)").alias("rate"),
        "fetched_at",
    )


def latest_rates(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One rate per (rate_date, quote_currency) against the base currency.

    The newest fetch wins; among rows of one fetch time the larger rate wins,
    so the choice is deterministic and loading any fetch again changes nothing.
    The rank filter plans as a per-partition group limit before the shuffle.
    """
    rates = clean_rates(raw).where(F.col("base_currency") == settings.base_currency)
    newest_first = Window.partitionBy("rate_date", "quote_currency").orderBy(
        F.col("fetched_at").desc(), F.col("rate").desc()
    )
    return (
        rates.withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") == 1)
        .select("rate_date", "quote_currency", "base_currency", "rate", "fetched_at")
    )


def rated_transfers(transfers: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach the rate of the destination currency on the exact day of sending.

    Left join on (dest_currency, transfer_date): a weekend, a gap or an unknown
    code gives a NULL rate; there is no nearest-day fallback.  The rate side is
    one row per day and currency, which Spark broadcasts while it is below
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    lookup = rates.select(
        F.col("quote_currency").alias("_quote"),
        F.col("rate_date").alias("_day"),
        F.col("rate").alias("market_rate"),
    )
    joined = transfers.join(
        lookup,
        (transfers["dest_currency"] == lookup["_quote"])
        & (transfers["transfer_date"] == lookup["_day"]),
        "left",
    )
    return joined.select(*TRANSFER_COLUMNS, "market_rate")


# Reference SQL of the staging views, as common table expressions over the
# raw tables (DuckDB dialect).
def staging_ctes(transfers: str = "raw_transfers", rates: str = "raw_rates") -> str:
    """The staging views over the named raw tables."""
    return f"""
clean_transfers AS (
    SELECT transfer_id, transfer_date, transfer_time, source_country, dest_country,
           upper(source_currency) AS source_currency, upper(dest_currency) AS dest_currency,
           channel, amount, fee, status
    FROM {transfers} WHERE transfer_id IS NOT NULL
),
clean_rates AS (
    SELECT rate_date, upper(base_currency) AS base_currency, upper(quote_currency) AS quote_currency,
           rate, timezone('UTC', fetched_at) AS fetched_at
    FROM {rates} WHERE rate IS NOT NULL
),
latest_rates AS (
    SELECT rate_date, quote_currency, base_currency, rate, fetched_at FROM (
        SELECT *, row_number() OVER (PARTITION BY rate_date, quote_currency
                                     ORDER BY fetched_at DESC, rate DESC) AS rn
        FROM clean_rates WHERE base_currency = 'EUR'
    ) WHERE rn = 1
),
rated_transfers AS (
    SELECT t.*, r.rate AS market_rate
    FROM clean_transfers t
    LEFT JOIN latest_rates r ON r.quote_currency = t.dest_currency AND r.rate_date = t.transfer_date
)
"""


STAGING_CTES = staging_ctes()
CLEAN_TRANSFERS_SQL = f"WITH {STAGING_CTES} SELECT * FROM clean_transfers"
CLEAN_RATES_SQL = f"WITH {STAGING_CTES} SELECT * FROM clean_rates"
LATEST_RATES_SQL = f"WITH {STAGING_CTES} SELECT * FROM latest_rates"
RATED_TRANSFERS_SQL = f"WITH {STAGING_CTES} SELECT * FROM rated_transfers"
