"""Rate analytics over the deduplicated daily rates.

The rate table grows with days x currencies, not with transfers, so these
operators shuffle little; windows partition by currency only on this table,
never on the transfers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxflows.config import DEFAULT, Settings
from fxflows.functions import money
from fxflows.operators import dims, staging
from fxflows.operators.staging import clean_rates


def first_quotes(latest: DataFrame) -> DataFrame:
    """Earliest rate of each quote currency: the baseline of the index."""
    return latest.groupBy("quote_currency").agg(
        F.min("rate_date").alias("first_date"),
        F.min_by("rate", "rate_date").alias("first_rate"),
    )


def rate_index(
    latest: DataFrame, spark: SparkSession, settings: Settings = DEFAULT,
    currency: DataFrame | None = None,
) -> DataFrame:
    """Base-100 index of each tracked currency against its own first quote.

    index_100 = rate / first rate x 100, exact, rounded to 2 decimals.
    """
    currency = currency if currency is not None else dims.dim_currency(spark)
    tracked = latest.where(F.col("quote_currency").isin(*settings.tracked_quotes))
    by_day = Window.partitionBy("quote_currency").orderBy("rate_date")
    first_rate = F.first("rate").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    indexed = tracked.select(
        F.col("rate_date").alias("date_id"),
        "quote_currency",
        "rate",
        money.rounded(
            F.try_divide(F.col("rate") * money.dec(100), first_rate), 2
        ).alias("index_100"),
    )
    names = F.broadcast(currency.select(F.col("currency").alias("_cur"), "currency_name", "is_pegged"))
    return indexed.join(names, indexed["quote_currency"] == names["_cur"], "left").select(
        "date_id", "quote_currency", "currency_name", "is_pegged", "rate", "index_100"
    )


def rate_volatility(latest: DataFrame, settings: Settings = DEFAULT, days: int = 30) -> DataFrame:
    """How strongly each tracked currency fluctuates, in percent.

    Each rate is compared with that of the previous quoted day, and
    ``volatility_pct`` is the sample standard deviation of these changes over the
    ``days`` calendar days that end on the row's own.  NULL where there is no
    previous rate or it is 0, and with fewer than two changes.
    """
    by_day = Window.partitionBy("quote_currency").orderBy("rate_date")
    recent = Window.partitionBy("quote_currency").orderBy(F.unix_date("rate_date")).rangeBetween(1 - days, 0)
    rate = F.col("rate").cast("double")
    changes = latest.where(F.col("quote_currency").isin(*settings.tracked_quotes)).select(
        F.col("rate_date"), "quote_currency", ((F.try_divide(rate, F.lag(rate).over(by_day)) - 1) * 100).alias("change_pct")
    )
    return changes.select(
        F.col("rate_date").alias("date_id"), "quote_currency", "change_pct",
        F.stddev_samp("change_pct").over(recent).alias("volatility_pct"),
    )


def observed_rate_days(raw: DataFrame, pegged_currency: str = DEFAULT.pegged_currency) -> DataFrame:
    """Days with at least one market quote (the peg is not one), and how many
    distinct currencies were quoted that day."""
    return (
        clean_rates(raw)
        .where(F.col("quote_currency") != F.lit(pegged_currency))
        .groupBy("rate_date")
        .agg(F.count_distinct("quote_currency").alias("quotes"))
    )


def rate_gaps(latest: DataFrame) -> DataFrame:
    """Calendar days between each currency's first and last quote that have no
    rate: the days on which transfers find no rate."""
    spans = latest.groupBy("quote_currency").agg(
        F.min("rate_date").alias("_first"), F.max("rate_date").alias("_last")
    )
    days = spans.select(
        "quote_currency",
        F.explode(F.sequence("_first", "_last")).alias("missing_date"),
    )
    quoted = latest.select(
        F.col("quote_currency").alias("_quote"), F.col("rate_date").alias("_day")
    )
    missing = days.join(
        quoted,
        (days["quote_currency"] == quoted["_quote"]) & (days["missing_date"] == quoted["_day"]),
        "left_anti",
    )
    return missing.select(
        "quote_currency",
        "missing_date",
        F.dayofweek("missing_date").isin(1, 7).alias("is_weekend"),
    )


def rate_revisions(raw: DataFrame, latest: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Days and currencies whose fetches disagree on the rate: how many fetches
    and distinct rates, their range, and the rate kept by deduplication."""
    rates = clean_rates(raw).where(F.col("base_currency") == settings.base_currency)
    revised = (
        rates.groupBy("rate_date", "quote_currency")
        .agg(
            F.count_distinct("fetched_at").alias("fetches"),
            F.count_distinct("rate").alias("rates"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
        .where(F.col("rates") > 1)
    )
    kept = latest.select(
        F.col("rate_date").alias("_day"),
        F.col("quote_currency").alias("_quote"),
        F.col("rate").alias("kept_rate"),
    )
    return revised.join(
        kept,
        (revised["rate_date"] == kept["_day"]) & (revised["quote_currency"] == kept["_quote"]),
        "left",
    ).select("rate_date", "quote_currency", "fetches", "rates", "min_rate", "max_rate", "kept_rate")


def select_rates(
    latest: DataFrame,
    base: str = DEFAULT.base_currency,
    quotes: tuple[str, ...] = DEFAULT.feed_quotes,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Rates for a base, a list of quote currencies and an inclusive day range,
    as a feed request would return them."""
    cond = (F.col("base_currency") == base) & F.col("quote_currency").isin(*quotes)
    if start is not None:
        cond = cond & (F.col("rate_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("rate_date") <= F.lit(end))
    return latest.where(cond).select("rate_date", "quote_currency", "rate")


def latest_quotes(
    latest: DataFrame,
    base: str = DEFAULT.base_currency,
    quotes: tuple[str, ...] = DEFAULT.feed_quotes,
) -> DataFrame:
    """The most recent rate of each requested currency (a request with no
    dates); currencies may have different latest days."""
    return (
        latest.where((F.col("base_currency") == base) & F.col("quote_currency").isin(*quotes))
        .groupBy("quote_currency")
        .agg(F.max("rate_date").alias("rate_date"), F.max_by("rate", "rate_date").alias("rate"))
    )


def resample_rates(latest: DataFrame, period: str = "month") -> DataFrame:
    """One mean rate per period and currency, each day counted once."""
    return (
        latest.groupBy(F.trunc("rate_date", period).alias("month_start"), "quote_currency")
        .agg(
            money.exact_mean(F.col("rate")).cast("double").alias("mean_rate"),
            F.count(F.lit(1)).alias("days"),
        )
    )


# Reference SQL of the rate analytics (DuckDB dialect).
RATE_INDEX_SQL = f"""
WITH {staging.STAGING_CTES},
dim_currency AS ({dims.DIM_CURRENCY_SQL}),
tracked AS (SELECT * FROM latest_rates WHERE quote_currency IN ('NGN', 'GHS', 'XOF')),
firsts AS (SELECT quote_currency, min_by(rate, rate_date) AS first_rate FROM tracked GROUP BY 1)
SELECT t.rate_date AS date_id, t.quote_currency, c.currency_name, c.is_pegged, t.rate,
       round(CAST(t.rate * 100 AS DECIMAL(38, 9)) / f.first_rate, 2) AS index_100
FROM tracked t JOIN firsts f USING (quote_currency)
LEFT JOIN dim_currency c ON t.quote_currency = c.currency
"""

FIRST_QUOTES_SQL = f"""
WITH {staging.STAGING_CTES}
SELECT quote_currency, min(rate_date) AS first_date, min_by(rate, rate_date) AS first_rate
FROM latest_rates GROUP BY 1
"""

OBSERVED_RATE_DAYS_SQL = f"""
WITH {staging.STAGING_CTES}
SELECT rate_date, count(DISTINCT quote_currency) AS quotes
FROM clean_rates WHERE quote_currency <> 'XOF' GROUP BY 1
"""

RATE_GAPS_SQL = f"""
WITH {staging.STAGING_CTES},
spans AS (SELECT quote_currency, min(rate_date) AS lo, max(rate_date) AS hi FROM latest_rates GROUP BY 1),
days AS (
    SELECT quote_currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date
    FROM spans
)
SELECT d.quote_currency, d.missing_date, dayofweek(d.missing_date) IN (0, 6) AS is_weekend
FROM days d ANTI JOIN latest_rates r
    ON r.quote_currency = d.quote_currency AND r.rate_date = d.missing_date
"""

RATE_REVISIONS_SQL = f"""
WITH {staging.STAGING_CTES},
revised AS (
    SELECT rate_date, quote_currency, count(DISTINCT fetched_at) AS fetches, count(DISTINCT rate) AS rates,
           min(rate) AS min_rate, max(rate) AS max_rate
    FROM clean_rates WHERE base_currency = 'EUR' GROUP BY 1, 2 HAVING count(DISTINCT rate) > 1
)
SELECT v.*, l.rate AS kept_rate
FROM revised v LEFT JOIN latest_rates l USING (rate_date, quote_currency)
"""

SELECT_RATES_SQL = f"""
WITH {staging.STAGING_CTES}
SELECT rate_date, quote_currency, rate FROM latest_rates
WHERE base_currency = 'EUR' AND quote_currency IN ('NGN', 'GHS', 'USD')
  AND rate_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
"""

LATEST_QUOTES_SQL = f"""
WITH {staging.STAGING_CTES}
SELECT quote_currency, max(rate_date) AS rate_date, max_by(rate, rate_date) AS rate
FROM latest_rates WHERE base_currency = 'EUR' AND quote_currency IN ('NGN', 'GHS', 'USD')
GROUP BY 1
"""

RESAMPLE_RATES_SQL = f"""
WITH {staging.STAGING_CTES}
SELECT CAST(date_trunc('month', rate_date) AS DATE) AS month_start, quote_currency,
       avg(CAST(rate AS DOUBLE)) AS mean_rate, count(*) AS days
FROM latest_rates GROUP BY 1, 2
"""

RATE_VOLATILITY_SQL = f"""
WITH {staging.STAGING_CTES},
changes AS (
    SELECT rate_date, quote_currency,
           (CAST(rate AS DOUBLE) / nullif(lag(CAST(rate AS DOUBLE)) OVER (PARTITION BY quote_currency ORDER BY rate_date), 0) - 1)
               * 100 AS change_pct
    FROM latest_rates WHERE quote_currency IN ('NGN', 'GHS', 'XOF')
)
SELECT a.rate_date AS date_id, a.quote_currency, a.change_pct, stddev_samp(b.change_pct) AS volatility_pct
FROM changes a JOIN changes b
    ON a.quote_currency = b.quote_currency AND b.rate_date BETWEEN a.rate_date - 29 AND a.rate_date
GROUP BY ALL
"""
