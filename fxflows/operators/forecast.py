"""Forecast of the daily volume of each corridor.

A corridor's level is its mean daily volume of the last weeks.  Many corridors see
only a few transfers a day, too few to show their own pattern of the week, so all
share the weekdays' pattern of the whole network.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxflows.operators.marts import successful

CORRIDOR = ["source_country", "dest_country"]


def daily_volume(transfers: DataFrame) -> DataFrame:
    """Successful volume per corridor and day of sending."""
    return successful(transfers).groupBy(*CORRIDOR, "transfer_date").agg(F.sum("amount").cast("double").alias("volume"))


def forecast_volume(daily: DataFrame, last_day: date, days_ahead: int = 28, weeks: int = 8) -> DataFrame:
    """Expected volume of each corridor on each of the ``days_ahead`` days after
    ``last_day``, from the ``weeks`` up to it; days without transfers count as 0.

    ``high_volume`` is the daily volume that was enough on 19 of 20 days.  Corridors
    without a transfer in these weeks are left out.
    """
    first_day = last_day - timedelta(days=7 * weeks - 1)
    recent = daily.where(F.col("transfer_date").between(F.lit(first_day), F.lit(last_day)))
    calendar = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("transfer_date")
    every_day = recent.select(*CORRIDOR).distinct().select(*CORRIDOR, calendar)
    filled = every_day.join(recent, [*CORRIDOR, "transfer_date"], "left").fillna(0.0, ["volume"])
    levels = filled.groupBy(*CORRIDOR).agg(
        F.avg("volume").alias("level"), F.percentile("volume", F.lit(0.95)).alias("high_volume")
    )
    # Seven rows: each weekday's volume against that of a mean day.
    weekdays = recent.groupBy(F.weekday("transfer_date").alias("weekday")).agg(F.sum("volume").alias("sum"))
    pattern = weekdays.select("weekday", (7 * F.col("sum") / F.sum("sum").over(Window.partitionBy())).alias("factor"))
    ahead = F.sequence(F.lit(last_day + timedelta(days=1)), F.lit(last_day + timedelta(days=days_ahead)))
    future = levels.select("*", F.explode(ahead).alias("day")).withColumn("weekday", F.weekday("day"))
    return future.join(F.broadcast(pattern), "weekday", "left").select(
        *CORRIDOR, "day", (F.col("level") * F.coalesce("factor", F.lit(0.0))).alias("expected_volume"), "high_volume"
    )


def forecast_with_past_error(daily: DataFrame, last_day: date, days_ahead: int = 28, weeks: int = 8) -> DataFrame:
    """The forecast, and by how many percent of the true volume the same forecast
    made ``days_ahead`` days earlier missed each corridor's total since then: above
    0 if it was too high, NULL if it had nothing to go by or nothing was sent."""
    earlier = last_day - timedelta(days=days_ahead)
    said = forecast_volume(daily, earlier, days_ahead, weeks).groupBy(*CORRIDOR).agg(F.sum("expected_volume").alias("said"))
    since = daily.where((F.col("transfer_date") > F.lit(earlier)) & (F.col("transfer_date") <= F.lit(last_day)))
    true = since.groupBy(*CORRIDOR).agg(F.sum("volume").alias("true"))
    missed = said.join(true, CORRIDOR).select(*CORRIDOR, (F.try_divide("said", "true") * 100 - 100).alias("past_error_pct"))
    return forecast_volume(daily, last_day, days_ahead, weeks).join(missed, CORRIDOR, "left")
