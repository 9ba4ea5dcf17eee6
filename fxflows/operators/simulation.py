"""Made-up transfers of any number, with realistic destinations and costs.

Every value is a hash of the seed, the name of its column and the number of its
row.  A rerun, a retried task or another partitioning draws the same rows, and
rows are made where they are needed without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxflows.config import DEFAULT, Settings
from fxflows.functions.hashing import uniform
from fxflows.operators import dims
from fxflows.sources.sinks import require_rows

# Shares of the sending countries, channels and statuses.
SOURCE_SHARES = [
    ("Senegal", 0.28), ("Cote d'Ivoire", 0.32), ("Mali", 0.14), ("Burkina Faso", 0.12), ("Benin", 0.09), ("Togo", 0.05),
]
CHANNEL_SHARES = [("mobile_money", 0.55), ("virement_bancaire", 0.20), ("cash_pickup", 0.20), ("carte", 0.05)]
STATUS_SHARES = [("SUCCESS", 0.90), ("FAILED", 0.07), ("PENDING", 0.03)]

# Mean and standard deviation of the natural logarithm of the amounts.
LOG_AMOUNT = (10.5, 0.8)
# Range of fee rates where the cost of sending is unknown.
UNKNOWN_COST = (0.01, 0.045)


def pick(draw: Column, shares: list[tuple[str, float]]) -> Column:
    """The label in whose share of [0, 1) ``draw`` lies."""
    total, reached = math.fsum(share for _, share in shares), 0.0
    choice = F.when(F.lit(False), F.lit(None))
    for label, share in shares[:-1]:
        reached += share / total
        choice = choice.when(draw < reached, F.lit(label))
    return choice.otherwise(F.lit(shares[-1][0]))


def uuid_text(seed: int, number: Column) -> Column:
    """A version 4 UUID that belongs to ``number``."""
    digits = F.md5(F.concat_ws(":", F.lit(seed), number))
    return F.regexp_replace(digits, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-4$3-a$4-$5")


def simulate_transfers(
    spark: SparkSession, rows: int, days: DataFrame, weights: DataFrame, costs: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """``rows`` transfers, sent on the ``days`` (``rate_date``) with equal chance.

    Destinations follow the calibration ``weights``; fees are the amount times
    the destination's calibrated cost.  Both tables have a row per country.
    """
    require_rows(days, "calendar")
    require_rows(weights, "set of destinations")
    numbered = days.select(
        F.col("rate_date").alias("transfer_date"),
        (F.row_number().over(Window.orderBy("rate_date")) - 1).alias("day_no"),
    )
    destinations = sorted((r.country, r.weight) for r in weights.collect())
    priced = F.broadcast(dims.country_currency(spark).join(costs.select("country", "cost"), "country", "left").select(
        F.col("country").alias("dest_country"), F.col("currency").alias("dest_currency"), "cost"
    ))

    def draw(column: str) -> Column:
        return uniform(settings.seed, column, F.col("id"))

    # Box and Muller: two even draws make a normal one.
    normal = F.sqrt(-2 * F.log(1 - draw("amount size"))) * F.cos(2 * math.pi * draw("amount angle"))
    mean, deviation = LOG_AMOUNT
    low, high = UNKNOWN_COST
    second = F.floor(draw("time") * 86400)
    clock = F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    drawn = spark.range(rows).select(
        uuid_text(settings.seed, F.col("id")).alias("transfer_id"),
        F.floor(draw("day") * days.count()).cast("int").alias("day_no"),
        clock.alias("transfer_time"),
        pick(draw("source"), SOURCE_SHARES).alias("source_country"),
        pick(draw("destination"), destinations).alias("dest_country"),
        F.lit(settings.pegged_currency).alias("source_currency"),
        pick(draw("channel"), CHANNEL_SHARES).alias("channel"),
        F.round(F.exp(mean + deviation * normal)).alias("amount"),
        (low + (high - low) * draw("cost")).alias("any_cost"),
        pick(draw("status"), STATUS_SHARES).alias("status"),
    )
    fee = F.round(F.col("amount") * F.coalesce("cost", "any_cost"))
    return drawn.join(numbered, "day_no").join(priced, "dest_country").select(
        "transfer_id", "transfer_date", "transfer_time", "source_country", "dest_country", "source_currency",
        "dest_currency", "channel", "amount", fee.alias("fee"), "status",
    )
