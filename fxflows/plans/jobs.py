"""One job per published result, each a function of (spark, data_dir).

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.  Each
job returns a DataFrame with a fixed schema; jobs that own a mart first
replace the published table, then return a scan of it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxflows.config import DEFAULT
from fxflows.operators import amounts, channel_effects, dims, forecast, marts, rates, repair, star
from fxflows.plans.pipeline import Pipeline
from fxflows.schemas import conform
from fxflows.session import job_folder
from fxflows.sources.sinks import publish, replace_table

CLEAN_TRANSFERS = (
    "transfer_id string, transfer_date date, transfer_time string, "
    "source_country string, dest_country string, source_currency string, "
    "dest_currency string, channel string, amount decimal(18,2), "
    "fee decimal(18,2), status string"
)
CLEAN_RATES = (
    "rate_date date, base_currency string, quote_currency string, "
    "rate decimal(18,9), fetched_at timestamp"
)
LATEST_RATES = (
    "rate_date date, quote_currency string, base_currency string, "
    "rate decimal(18,9), fetched_at timestamp"
)
RATED_TRANSFERS = CLEAN_TRANSFERS + ", market_rate decimal(18,9)"
CORRIDOR_SUMMARY = (
    "source_country string, dest_country string, dest_zone string, "
    "corridor_type string, dest_currency string, transfers bigint, "
    "volume decimal(28,2), net_volume decimal(29,2), fees decimal(28,2), "
    "avg_amount double, avg_fee_pct double"
)
CHANNEL_COSTS = (
    "channel string, channel_label string, corridor_type string, dest_zone string, "
    "transfers bigint, volume decimal(28,2), avg_fee_pct double, avg_fee double, "
    "avg_margin double"
)
RECEIVED_PER_UNIT = (
    "transfer_id string, date_id date, dest_currency string, corridor_type string, "
    "per_unit double"
)
FX_IMPACT = (
    "corridor_type string, dest_currency string, currency_name string, "
    "is_pegged boolean, transfers bigint, received_worst double, "
    "received_mean double, received_best double, spread_pct double"
)
FX_IMPACT_BY_WEEKDAY = (
    "dest_currency string, day_of_week int, transfers bigint, received_worst double, "
    "received_mean double, received_best double"
)
FX_IMPACT_BY_MONTH = (
    "dest_currency string, year int, month int, transfers bigint, "
    "received_worst double, received_mean double, received_best double, "
    "spread_pct double"
)
GLOBAL_KPIS = (
    "total_transfers bigint, successful_transfers bigint, success_pct double, "
    "volume decimal(28,2), fees decimal(28,2), avg_fee_pct double, "
    "corridors bigint, exposed_volume_pct double"
)
MONTHLY_KPIS = (
    "year int, month int, total_transfers bigint, successful_transfers bigint, "
    "success_pct double, volume decimal(28,2), fees decimal(28,2), "
    "avg_fee_pct double, exposed_volume_pct double"
)
CORRIDOR_COUNT = "corridors bigint"
CORRIDOR_SUCCESS_RATES = (
    "source_country string, dest_country string, transfers bigint, "
    "successful bigint, failed bigint, pending bigint, other bigint, "
    "success_pct double"
)
DAILY_CORRIDOR_VOLUME = (
    "date_id date, source_country string, dest_country string, "
    "corridor_type string, transfers bigint, volume decimal(28,2), fees decimal(28,2)"
)
DAILY_FX_EXPOSURE = (
    "date_id date, transfers bigint, volume decimal(28,2), exposed_volume decimal(28,2), exposed_pct double"
)
TRANSFERS_WITHOUT_RATE = (
    "dest_currency string, transfers bigint, unrated bigint, weekend_unrated bigint"
)
RATE_INDEX = (
    "date_id date, quote_currency string, currency_name string, is_pegged boolean, "
    "rate decimal(18,9), index_100 double"
)
RATE_VOLATILITY = "date_id date, quote_currency string, change_pct double, volatility_pct double"
ADJUSTED_CHANNEL_COSTS = "channel string, transfers bigint, extra_pct double, adjusted_extra_pct double"
CORRIDOR_FORECAST = (
    "source_country string, dest_country string, day date, expected_volume double, high_volume double, past_error_pct double"
)
FIRST_QUOTES = "quote_currency string, first_date date, first_rate decimal(18,9)"
OBSERVED_RATE_DAYS = "rate_date date, quotes bigint"
RATE_GAPS = "quote_currency string, missing_date date, is_weekend boolean"
RATE_REVISIONS = (
    "rate_date date, quote_currency string, fetches bigint, rates bigint, "
    "min_rate decimal(18,9), max_rate decimal(18,9), kept_rate decimal(18,9)"
)
SELECT_RATES = "rate_date date, quote_currency string, rate decimal(18,9)"
LATEST_QUOTES = "quote_currency string, rate_date date, rate decimal(18,9)"
RESAMPLE_RATES = "month_start date, quote_currency string, mean_rate double, days bigint"
DIM_CURRENCY = "currency string, currency_name string, is_pegged boolean"
DIM_COUNTRY = "country string, zone string"
DIM_CHANNEL = "channel string, channel_label string"
DIM_DATE = "date_id date, day_of_week int, month int, quarter int, year int"
USAGE = ", transfers bigint"


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return publish(df, spark, DEFAULT.namespace, name)


# Staging views -------------------------------------------------------------


def clean_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers without a NULL id, currency codes upper-cased, no dedup."""
    return conform(Pipeline(spark, data_dir).clean_transfers, CLEAN_TRANSFERS)


def clean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates without NULL rates, codes upper-cased, before deduplication."""
    return conform(Pipeline(spark, data_dir).clean_rates, CLEAN_RATES)


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rate per day and currency, the newest fetch winning."""
    return conform(Pipeline(spark, data_dir).latest_rates, LATEST_RATES)


def rated_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean transfer with the rate of its exact day of sending."""
    return conform(Pipeline(spark, data_dir).rated_transfers, RATED_TRANSFERS)


# Dimensions ----------------------------------------------------------------


def _dim_with_usage(spark: SparkSession, data_dir: str, dim: DataFrame, key: str, column: str) -> DataFrame:
    transfers = Pipeline(spark, data_dir).clean_transfers
    return dims.with_usage(dim, key, transfers, column)


def dim_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency dimension, with the staged transfers sent in each currency."""
    dim = conform(dims.dim_currency(spark), DIM_CURRENCY)
    return conform(_dim_with_usage(spark, data_dir, dim, "currency", "dest_currency"), DIM_CURRENCY + USAGE)


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country dimension, with the staged transfers sent to each country."""
    dim = conform(dims.dim_country(spark), DIM_COUNTRY)
    return conform(_dim_with_usage(spark, data_dir, dim, "country", "dest_country"), DIM_COUNTRY + USAGE)


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel dimension, with the staged transfers paid through each channel."""
    dim = conform(dims.dim_channel(spark), DIM_CHANNEL)
    return conform(_dim_with_usage(spark, data_dir, dim, "channel", "channel"), DIM_CHANNEL + USAGE)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension, with the staged transfers sent on each day."""
    dim = conform(dims.dim_date(spark), DIM_DATE)
    return conform(_dim_with_usage(spark, data_dir, dim, "date_id", "transfer_date"), DIM_DATE + USAGE)


# Star schema ---------------------------------------------------------------


def fact_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transfer fact table and return it."""
    df = conform(Pipeline(spark, data_dir).fact_transfers, star.FACT_COLUMNS)
    return _publish(spark, df, "fact_transfers")


def wide_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide transfer table and return it."""
    df = conform(Pipeline(spark, data_dir).wide_transfers, star.WIDE_COLUMNS)
    return _publish(spark, df, "wide_transfers")


# Marts ---------------------------------------------------------------------


def corridor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corridor mart and return it."""
    df = conform(marts.corridor_summary(Pipeline(spark, data_dir).wide_transfers), CORRIDOR_SUMMARY)
    return _publish(spark, df, "corridor_summary")


def channel_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the channel cost mart and return it."""
    df = conform(marts.channel_costs(Pipeline(spark, data_dir).wide_transfers), CHANNEL_COSTS)
    return _publish(spark, df, "channel_costs")


def fx_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the FX impact mart and return it."""
    df = conform(marts.fx_impact(Pipeline(spark, data_dir).wide_transfers), FX_IMPACT)
    return _publish(spark, df, "fx_impact")


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPI mart and return it."""
    df = conform(marts.global_kpis(Pipeline(spark, data_dir).wide_transfers), GLOBAL_KPIS)
    return _publish(spark, df, "global_kpis")


def rate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily rate mart and return it."""
    p = Pipeline(spark, data_dir)
    df = conform(rates.rate_index(p.latest_rates, spark, p.settings, p.dim_currency), RATE_INDEX)
    return _publish(spark, df, "rate_index")


def received_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What 100,000 francs net would deliver, per successful rated transfer."""
    return conform(marts.received_per_unit(Pipeline(spark, data_dir).wide_transfers), RECEIVED_PER_UNIT)


def fx_impact_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """FX impact by receiving currency and weekday of sending."""
    return conform(marts.fx_impact_by_weekday(Pipeline(spark, data_dir).wide_transfers), FX_IMPACT_BY_WEEKDAY)


def fx_impact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """FX impact by receiving currency and month of sending."""
    return conform(marts.fx_impact_by_month(Pipeline(spark, data_dir).wide_transfers), FX_IMPACT_BY_MONTH)


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per calendar month of sending."""
    return conform(marts.monthly_kpis(Pipeline(spark, data_dir).wide_transfers), MONTHLY_KPIS)


def corridor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed country pairs with a successful transfer."""
    return conform(marts.corridor_count(Pipeline(spark, data_dir).clean_transfers), CORRIDOR_COUNT)


def corridor_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts and success rate per corridor."""
    return conform(marts.corridor_success_rates(Pipeline(spark, data_dir).wide_transfers), CORRIDOR_SUCCESS_RATES)


def daily_corridor_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful transfers and volume per day and corridor."""
    return conform(marts.daily_corridor_volume(Pipeline(spark, data_dir).wide_transfers), DAILY_CORRIDOR_VOLUME)


def daily_fx_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful volume per day and the share sent to floating currencies."""
    return conform(marts.daily_fx_exposure(Pipeline(spark, data_dir).wide_transfers), DAILY_FX_EXPOSURE)


def transfers_without_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers that found no rate for their day, per receiving currency."""
    return conform(marts.transfers_without_rate(Pipeline(spark, data_dir).rated_transfers), TRANSFERS_WITHOUT_RATE)


# Rates ---------------------------------------------------------------------


def rate_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each tracked currency fluctuates from day to day."""
    p = Pipeline(spark, data_dir)
    return conform(rates.rate_volatility(p.latest_rates, p.settings), RATE_VOLATILITY)


def adjusted_channel_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee rates of the channels with the corridors' differences taken out."""
    wide = Pipeline(spark, data_dir).wide_transfers
    return conform(channel_effects.adjusted_channel_costs(wide, spark), ADJUSTED_CHANNEL_COSTS)


def forecast_corridor_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume to expect on each corridor in the four weeks after the last full
    day of loading.  Transfers are repaired first, so that replays don't count
    twice, and amounts of over 100 times the median are taken for mistakes."""
    p = Pipeline(spark, data_dir)
    loaded = p.raw_transfers.agg(F.max(F.to_date("landed_at"))).first()[0]  # one value
    if loaded is None:
        return spark.createDataFrame([], CORRIDOR_FORECAST)
    limit = (amounts.median_amount(p.raw_transfers) or 0) * 100
    sent = forecast.daily_volume(repair.usable(repair.judged_transfers(p.raw_transfers)).where(F.col("amount") <= F.lit(limit)))
    daily = replace_table(sent, job_folder(spark, "forecast_corridor_volume", data_dir))
    return conform(forecast.forecast_with_past_error(daily, loaded - timedelta(days=1)), CORRIDOR_FORECAST)


def first_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest deduplicated rate of each currency."""
    return conform(rates.first_quotes(Pipeline(spark, data_dir).latest_rates), FIRST_QUOTES)


def observed_rate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with at least one market quote."""
    return conform(rates.observed_rate_days(Pipeline(spark, data_dir).raw_rates), OBSERVED_RATE_DAYS)


def rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without a rate inside each currency's quoted span."""
    return conform(rates.rate_gaps(Pipeline(spark, data_dir).latest_rates), RATE_GAPS)


def rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and currencies whose fetches disagree on the rate."""
    p = Pipeline(spark, data_dir)
    return conform(rates.rate_revisions(p.raw_rates, p.latest_rates, p.settings), RATE_REVISIONS)


def select_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """EUR rates of NGN, GHS and USD for the first quarter of 2025."""
    from datetime import date

    latest = Pipeline(spark, data_dir).latest_rates
    return conform(rates.select_rates(latest, start=date(2025, 1, 1), end=date(2025, 3, 31)), SELECT_RATES)


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent EUR rate of NGN, GHS and USD."""
    return conform(rates.latest_quotes(Pipeline(spark, data_dir).latest_rates), LATEST_QUOTES)


def resample_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean rate per currency."""
    return conform(rates.resample_rates(Pipeline(spark, data_dir).latest_rates), RESAMPLE_RATES)
