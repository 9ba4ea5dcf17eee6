"""Valuation of transfers at rates of other days than their own.

Rates are spread over the calendar first: a lookup with one row per day and
currency says which rate counts on that day.  The transfers then join on
equality, so they are read once and never sorted, even though three quarters
of them may share one currency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxflows.config import DEFAULT, Settings
from fxflows.functions import money
from fxflows.operators import star
from fxflows.operators.marts import rated_successes

CORRIDOR = ["source_country", "dest_country", "dest_currency"]


def last_known_rates(latest_rates: DataFrame, until: Column) -> DataFrame:
    """For each currency and ``day`` the last rate quoted before that day, from
    the day after its first quote to the day ``until``, which is after all quotes."""
    by_day = Window.partitionBy("quote_currency").orderBy("rate_date")
    next_quote = F.coalesce(F.lead("rate_date").over(by_day), until)
    spans = latest_rates.select("quote_currency", "rate_date", "rate", next_quote.alias("next_quote"))
    days = F.sequence(F.date_add("rate_date", 1), F.col("next_quote"))
    return spans.select("quote_currency", "rate_date", "rate", F.explode(days).alias("day"))


def value_unrated_transfers(wide: DataFrame, latest_rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Value the transfers without a rate of their own day at the last earlier
    rate of their currency, however old.

    After the last quote of all, every day has the same last rate, so later
    transfers look up the day after it.  Without an earlier rate, a known
    currency or a day, the rate and the amount received are NULL.
    """
    newest = latest_rates.agg(F.max("rate_date")).first()[0]  # one value
    end = F.date_add(F.lit(newest).cast("date"), 1)
    known = last_known_rates(latest_rates, end)
    unrated = wide.where(F.col("market_rate").isNull()).select("transfer_id", "date_id", "dest_currency", "net_amount")
    unrated = unrated.withColumn("day", F.when(F.col("date_id") > end, end).otherwise(F.col("date_id")))
    joined = unrated.join(
        known, (unrated["dest_currency"] == known["quote_currency"]) & (unrated["day"] == known["day"]), "left"
    )
    return joined.select(
        "transfer_id", "date_id", "dest_currency", "net_amount", "rate_date", "rate",
        F.date_diff("date_id", "rate_date").alias("age_days"),
        money.received_amount(F.col("net_amount"), F.col("rate"), settings.peg).cast("double").alias("received_amount"),
    )


def sending_day_cost(wide: DataFrame, latest_rates: DataFrame, days: int = 7, settings: Settings = DEFAULT) -> DataFrame:
    """What each corridor would have received had every successful transfer
    gone on the best day from its own to ``days`` days later.

    The best rates ahead are found on the rate table alone.  Transfers are added
    up per corridor and day before they meet them, and both totals are added up
    as decimals in the same way, so a rate that never moves forgoes exactly nothing.
    """
    ahead = Window.partitionBy("quote_currency").orderBy(F.unix_date("rate_date")).rangeBetween(0, days)
    best = latest_rates.select("quote_currency", "rate_date", F.max("rate").over(ahead).alias("best_rate"))
    daily = rated_successes(wide).groupBy(*CORRIDOR, "date_id", "market_rate").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("net_amount").alias("net")
    )
    joined = daily.join(best, (daily["dest_currency"] == best["quote_currency"]) & (daily["date_id"] == best["rate_date"]))

    sums = joined.groupBy(*CORRIDOR).agg(
        F.sum("rows").alias("transfers"),
        F.sum(F.when(F.col("best_rate") > F.col("market_rate"), F.col("rows")).otherwise(0)).alias("better_later"),
        F.sum(F.col("net") * F.col("market_rate")).alias("received"),
        F.sum(F.col("net") * F.col("best_rate")).alias("best"),
    )
    peg = F.lit(float(settings.peg))
    return sums.select(
        *CORRIDOR, "transfers", "better_later",
        (F.col("received").cast("double") / peg).alias("received"),
        (F.col("best").cast("double") / peg).alias("best_received"),
        F.try_divide((F.col("best") - F.col("received")).cast("double") * 100, F.col("received").cast("double")).alias("forgone_pct"),
    )


# Reference SQL (DuckDB dialect).
VALUE_UNRATED_TRANSFERS_SQL = f"""
WITH {star.STAR_CTES}
SELECT w.transfer_id, w.date_id, w.dest_currency, w.net_amount, r.rate_date, r.rate,
       date_diff('day', r.rate_date, w.date_id) AS age_days,
       CAST(w.net_amount AS DOUBLE) * CAST(r.rate AS DOUBLE) / 655.957 AS received_amount
FROM (SELECT * FROM wide_transfers WHERE market_rate IS NULL) w
ASOF LEFT JOIN latest_rates r ON w.dest_currency = r.quote_currency AND w.date_id > r.rate_date
"""

SENDING_DAY_COST_SQL = f"""
WITH {star.STAR_CTES},
best AS (
    SELECT a.quote_currency, a.rate_date, max(b.rate) AS best_rate
    FROM latest_rates a
    JOIN latest_rates b ON a.quote_currency = b.quote_currency
                       AND b.rate_date BETWEEN a.rate_date AND a.rate_date + 7
    GROUP BY ALL
),
priced AS (
    SELECT w.*, CAST(net_amount AS DOUBLE) * CAST(best_rate AS DOUBLE) / 655.957 AS best_amount, best_rate
    FROM wide_transfers w
    JOIN best ON w.dest_currency = best.quote_currency AND w.date_id = best.rate_date
    WHERE status = 'SUCCESS' AND market_rate IS NOT NULL AND net_amount > 0
)
SELECT source_country, dest_country, dest_currency, count(*) AS transfers,
       count(*) FILTER (best_rate > market_rate) AS better_later,
       sum(received_amount) AS received, sum(best_amount) AS best_received,
       (sum(best_amount) - sum(received_amount)) / sum(received_amount) * 100 AS forgone_pct
FROM priced GROUP BY source_country, dest_country, dest_currency
"""
