"""Aggregate marts over the wide transfer table.

All marts except the per-transfer view derive from one day-level rollup of
the wide table: one row per (day, corridor, currency, channel, status) with
additive measures (row counts, exact decimal sums, non-NULL counts, rate
minimum and maximum).  Means are sums over counts, so every mart equals its
direct aggregate over the transfers, exactly; yet the transfers are scanned
once for all marts, and the scan is combined per task before its shuffle, so
a corridor holding a third of all transfers costs one partial row per task.
Means and ratios are exact decimals, rounded half away from zero at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxflows.config import DEFAULT, FX_EXPOSED, Settings
from fxflows.functions import money
from fxflows.operators import staging, star

SUCCESS = "SUCCESS"

ROLLUP_KEYS = [
    "date_id", "year", "month", "day_of_week", "source_country", "dest_country",
    "dest_zone", "corridor_type", "dest_currency", "currency_name", "is_pegged",
    "channel", "channel_label", "status",
]


# Keys of the rollup behind the published marts (corridor summary, channel
# costs, FX impact, KPIs): every key those marts group by, and no day, so the
# rollup stays small whatever the history.
MART_KEYS = [
    "source_country", "dest_country", "dest_zone", "corridor_type", "dest_currency",
    "currency_name", "is_pegged", "channel", "channel_label", "status",
]


def _success() -> Column:
    return F.col("status") == F.lit(SUCCESS)


def successful(df: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'SUCCESS' (case-sensitive)."""
    return df.where(_success())


def transfer_rollup(wide: DataFrame, keys: list[str] = ROLLUP_KEYS) -> DataFrame:
    """Additive measures of the wide table per ``keys`` (by default day,
    corridor, currency, channel and status; NULL is a group value).

    A single mart rolls up on just the keys it reports (plus status), and
    Catalyst drops the measures it does not read, so it costs one pass and one
    small aggregate.  ``fx_*`` measures cover the rows an FX figure counts: a
    rate is known and the net amount is positive.
    """
    fx_row = F.col("market_rate").isNotNull() & (F.col("net_amount") > 0)
    fx_rate = F.when(fx_row, F.col("market_rate"))
    ratio = money.fee_pct(F.col("fee"), F.col("amount"))
    return wide.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_n"),
        F.sum("net_amount").alias("net_sum"),
        F.sum("fee").alias("fee_sum"),
        F.count("fee").alias("fee_n"),
        F.sum("margin").alias("margin_sum"),
        F.count("margin").alias("margin_n"),
        F.sum(ratio).alias("fee_pct_sum"),
        F.count(ratio).alias("fee_pct_n"),
        F.count_if(fx_row).alias("fx_rows"),
        F.min(fx_rate).alias("fx_rate_min"),
        F.max(fx_rate).alias("fx_rate_max"),
        F.sum(fx_rate).alias("fx_rate_sum"),
    )


def _mean(sum_col: str, n_col: str, cast: str) -> Column:
    """Exact mean of a measure from its rolled-up sums and counts."""
    return money.mean_of(F.sum(sum_col).cast(cast), F.sum(n_col))


def _avg_fee_pct() -> Column:
    return money.rounded(_mean("fee_pct_sum", "fee_pct_n", "decimal(38,16)"), 2)


def corridor_summary_from(rollup: DataFrame) -> DataFrame:
    """Corridor mart from the rollup."""
    return (
        successful(rollup)
        .groupBy("source_country", "dest_country", "dest_zone", "corridor_type", "dest_currency")
        .agg(
            F.sum("rows").alias("transfers"),
            F.sum("amount_sum").alias("volume"),
            F.sum("net_sum").alias("net_volume"),
            F.sum("fee_sum").alias("fees"),
            money.rounded(_mean("amount_sum", "amount_n", "decimal(24,2)"), 0).alias("avg_amount"),
            _avg_fee_pct().alias("avg_fee_pct"),
        )
    )


def corridor_summary(wide: DataFrame) -> DataFrame:
    """Successful transfers, volume, net volume, fees, mean amount and mean fee
    rate per (source_country, dest_country, dest_zone, corridor_type,
    dest_currency).  Rows without a rate count too."""
    keys = ["source_country", "dest_country", "dest_zone", "corridor_type", "dest_currency", "status"]
    return corridor_summary_from(transfer_rollup(successful(wide), keys))


def channel_costs_from(rollup: DataFrame) -> DataFrame:
    """Channel cost mart from the rollup."""
    return (
        successful(rollup)
        .groupBy("channel", "channel_label", "corridor_type", "dest_zone")
        .agg(
            F.sum("rows").alias("transfers"),
            F.sum("amount_sum").alias("volume"),
            _avg_fee_pct().alias("avg_fee_pct"),
            money.rounded(_mean("fee_sum", "fee_n", "decimal(24,2)"), 0).alias("avg_fee"),
            money.rounded(_mean("margin_sum", "margin_n", "decimal(28,4)"), 0).alias("avg_margin"),
        )
    )


def channel_costs(wide: DataFrame) -> DataFrame:
    """Successful transfers, volume, mean fee rate, mean fee and mean margin per
    (channel, channel_label, corridor_type, dest_zone)."""
    keys = ["channel", "channel_label", "corridor_type", "dest_zone", "status"]
    return channel_costs_from(transfer_rollup(successful(wide), keys))


def rated_successes(wide: DataFrame) -> DataFrame:
    """Successful transfers with a rate of their day and a positive net amount."""
    return wide.where(_success() & F.col("market_rate").isNotNull() & (F.col("net_amount") > 0))


def with_per_unit(wide: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Successful rated rows with a positive net amount, each with the exact
    decimal amount ``unit`` francs net would deliver on that day."""
    return rated_successes(wide).withColumn(
        "per_unit", money.per_unit(F.col("market_rate"), settings.unit, settings.peg)
    )


def received_per_unit(wide: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per successful rated transfer: what ``unit`` francs net sent
    would deliver in the destination currency on that transfer's day."""
    return with_per_unit(wide, settings).select(
        "transfer_id", "date_id", "dest_currency", "corridor_type",
        F.col("per_unit").cast("double").alias("per_unit"),
    )


def _impact_from(rollup: DataFrame, keys: list[str], settings: Settings, with_spread: bool) -> DataFrame:
    """Worst, mean and best of per_unit = rate x unit / peg per group.

    per_unit is linear and increasing in the rate, so its minimum, maximum
    and mean are those of the rate scaled once per group; the results equal
    the per-row computation exactly.
    """
    stats = (
        successful(rollup)
        .where(F.col("fx_rows") > 0)
        .groupBy(*keys)
        .agg(
            F.sum("fx_rows").alias("transfers"),
            F.min("fx_rate_min").alias("_lo"),
            F.max("fx_rate_max").alias("_hi"),
            F.sum("fx_rate_sum").alias("_sum"),
        )
    )
    def received(rates: Column, count: Column | int = 1) -> Column:
        per_franc = F.lit(count).cast("decimal(13,0)") * money.dec(settings.peg)
        return money.rounded_ratio(rates.cast("decimal(28,9)") * money.dec(settings.unit), per_franc)

    out = stats.withColumns({
        "received_worst": received(F.col("_lo")),
        "received_mean": received(F.col("_sum"), F.col("transfers")),
        "received_best": received(F.col("_hi")),
    })
    if with_spread:
        # (hi - lo) / lo on per_unit equals (rate_hi - rate_lo) / rate_lo.
        out = out.withColumn("spread_pct", money.spread_pct(F.col("_lo"), F.col("_hi"), 1))
    return out.drop("_lo", "_hi", "_sum")


IMPACT_KEYS = ["corridor_type", "dest_currency", "currency_name", "is_pegged"]


def fx_impact_from(rollup: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """FX impact mart from the rollup."""
    return _impact_from(rollup, IMPACT_KEYS, settings, with_spread=True)


def fx_impact(wide: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Worst, mean and best amount received for ``unit`` francs net, and the
    spread between worst and best, per receiving currency.

    The mean weighs each transfer once, so busy days weigh more.
    """
    return fx_impact_from(transfer_rollup(successful(wide), [*IMPACT_KEYS, "status"]), settings)


def fx_impact_by_weekday(wide: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """FX impact per receiving currency and weekday of sending (Sunday = 1)."""
    keys = ["dest_currency", "day_of_week"]
    return _impact_from(transfer_rollup(successful(wide), [*keys, "status"]), keys, settings, with_spread=False)


def fx_impact_by_month(wide: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """FX impact per receiving currency and calendar month, with its spread."""
    keys = ["dest_currency", "year", "month"]
    return _impact_from(transfer_rollup(successful(wide), [*keys, "status"]), keys, settings, with_spread=True)


def _kpi_measures() -> list[Column]:
    succ = _success()
    total = F.sum("rows")
    ok = F.sum(F.when(succ, F.col("rows")).otherwise(F.lit(0)))
    volume = F.sum(F.when(succ, F.col("amount_sum")))
    exposed = F.sum(F.when(succ & (F.col("corridor_type") == F.lit(FX_EXPOSED)), F.col("amount_sum")))
    fee_pct = money.mean_of(
        F.sum(F.when(succ, F.col("fee_pct_sum"))).cast("decimal(38,16)"),
        F.sum(F.when(succ, F.col("fee_pct_n"))),
    )
    return [
        F.coalesce(total, F.lit(0)).alias("total_transfers"),
        F.coalesce(ok, F.lit(0)).alias("successful_transfers"),
        money.ratio_pct(ok, total, 1).alias("success_pct"),
        volume.alias("volume"),
        F.sum(F.when(succ, F.col("fee_sum"))).alias("fees"),
        money.rounded(fee_pct, 2).alias("avg_fee_pct"),
        money.ratio_pct(exposed, volume, 1).alias("exposed_volume_pct"),
    ]


def global_kpis_from(rollup: DataFrame) -> DataFrame:
    """KPI mart from the rollup."""
    succ = _success()
    corridors = F.count_distinct(
        F.when(succ, F.col("source_country")), F.when(succ, F.col("dest_country"))
    ).alias("corridors")
    row = rollup.agg(*_kpi_measures(), corridors)
    return row.select(
        "total_transfers", "successful_transfers", "success_pct", "volume", "fees",
        "avg_fee_pct", "corridors", "exposed_volume_pct",
    )


def global_kpis(wide: DataFrame) -> DataFrame:
    """One row of headline figures.  Ratios with a zero divisor, or with
    nothing to sum, are NULL."""
    return global_kpis_from(transfer_rollup(wide, ["source_country", "dest_country", "corridor_type", "status"]))


def monthly_kpis(wide: DataFrame) -> DataFrame:
    """The headline figures per calendar (year, month) of sending; rows outside
    the calendar form the group with NULL year and month."""
    keys = ["year", "month", "corridor_type", "status"]
    return transfer_rollup(wide, keys).groupBy("year", "month").agg(*_kpi_measures())


def corridor_count(transfers: DataFrame) -> DataFrame:
    """Number of distinct directed (source_country, dest_country) pairs, both
    non-NULL, that carried at least one successful transfer."""
    pairs = (
        successful(transfers)
        .where(F.col("source_country").isNotNull() & F.col("dest_country").isNotNull())
        .select("source_country", "dest_country")
        .distinct()
    )
    return pairs.agg(F.count(F.lit(1)).alias("corridors"))


def corridor_success_rates(wide: DataFrame) -> DataFrame:
    """Rows per (source_country, dest_country) by outcome, and the success rate."""
    status = F.col("status")

    def rows_with(value: str) -> Column:
        return F.coalesce(F.sum(F.when(status == value, F.col("rows"))), F.lit(0))

    return (
        transfer_rollup(wide, ["source_country", "dest_country", "status"])
        .groupBy("source_country", "dest_country")
        .agg(
            F.sum("rows").alias("transfers"),
            rows_with("SUCCESS").alias("successful"),
            rows_with("FAILED").alias("failed"),
            rows_with("PENDING").alias("pending"),
            money.ratio_pct(rows_with("SUCCESS"), F.sum("rows"), 1).alias("success_pct"),
        )
        .withColumn(
            "other",
            F.col("transfers") - F.col("successful") - F.col("failed") - F.col("pending"),
        )
    )


def daily_corridor_volume(wide: DataFrame) -> DataFrame:
    """Successful transfers, volume and fees per day and corridor."""
    return (
        transfer_rollup(successful(wide), ["date_id", "source_country", "dest_country", "corridor_type", "status"])
        .groupBy("date_id", "source_country", "dest_country", "corridor_type")
        .agg(
            F.sum("rows").alias("transfers"),
            F.sum("amount_sum").alias("volume"),
            F.sum("fee_sum").alias("fees"),
        )
    )


def daily_fx_exposure(wide: DataFrame) -> DataFrame:
    """Per day of sending: successful volume, the part sent to floating
    (exposed) currencies, and its share in percent (1 decimal, NULL when the
    day's volume is 0).  The exposure behind the FX impact figures, over time."""
    succ = transfer_rollup(successful(wide), ["date_id", "corridor_type", "status"])
    exposed = F.sum(F.when(F.col("corridor_type") == F.lit(FX_EXPOSED), F.col("amount_sum")))
    volume = F.sum("amount_sum")
    return succ.groupBy("date_id").agg(
        F.sum("rows").alias("transfers"),
        volume.alias("volume"),
        F.coalesce(exposed, F.lit(0).cast("decimal(28,2)")).alias("exposed_volume"),
        money.ratio_pct(F.coalesce(exposed, F.lit(0)), volume, 1).alias("exposed_pct"),
    )


def transfers_without_rate(rated: DataFrame) -> DataFrame:
    """Per destination currency: transfers, those with no rate for their exact
    day, and how many of those fall on a Saturday or Sunday."""
    unrated = F.col("market_rate").isNull()
    weekend = F.dayofweek("transfer_date").isin(1, 7)
    return rated.groupBy("dest_currency").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_if(unrated).alias("unrated"),
        F.count_if(unrated & weekend).alias("weekend_unrated"),
    )


# Reference SQL of the marts (DuckDB dialect), over the star schema CTEs.
# Means and ratios use doubles; they agree with the exact decimal figures
# after rounding except on exact halves, which the golden tests cover.
_SUCC = "status = 'SUCCESS'"
_PER_UNIT_ROWS = f"""
per_unit_rows AS (
    SELECT *, CAST(market_rate AS DOUBLE) * 100000 / 655.957 AS per_unit
    FROM wide_transfers
    WHERE {_SUCC} AND market_rate IS NOT NULL AND net_amount > 0
)"""

CORRIDOR_SUMMARY_SQL = f"""
WITH {star.STAR_CTES}
SELECT source_country, dest_country, dest_zone, corridor_type, dest_currency,
       count(*) AS transfers, sum(amount) AS volume, sum(net_amount) AS net_volume, sum(fee) AS fees,
       round(avg(CAST(amount AS DOUBLE)), 0) AS avg_amount, round(avg(fee_pct), 2) AS avg_fee_pct
FROM wide_transfers WHERE {_SUCC}
GROUP BY ALL
"""

def channel_costs_sql(ctes: str = star.STAR_CTES) -> str:
    """Channel costs over the given star-schema CTEs."""
    return f"""
WITH {ctes}
SELECT channel, channel_label, corridor_type, dest_zone, count(*) AS transfers, sum(amount) AS volume,
       round(avg(fee_pct), 2) AS avg_fee_pct, round(avg(CAST(fee AS DOUBLE)), 0) AS avg_fee,
       round(avg(CAST(margin AS DOUBLE)), 0) AS avg_margin
FROM wide_transfers WHERE {_SUCC}
GROUP BY ALL
"""


CHANNEL_COSTS_SQL = channel_costs_sql()

RECEIVED_PER_UNIT_SQL = f"""
WITH {star.STAR_CTES}, {_PER_UNIT_ROWS}
SELECT transfer_id, date_id, dest_currency, corridor_type, per_unit FROM per_unit_rows
"""

def fx_impact_sql(ctes: str = star.STAR_CTES) -> str:
    """FX impact over the given star-schema CTEs."""
    return f"""
WITH {ctes}, {_PER_UNIT_ROWS}
SELECT corridor_type, dest_currency, currency_name, is_pegged, count(*) AS transfers,
       round(min(per_unit), 0) AS received_worst, round(avg(per_unit), 0) AS received_mean,
       round(max(per_unit), 0) AS received_best,
       round((max(per_unit) - min(per_unit)) / nullif(min(per_unit), 0) * 100, 1) AS spread_pct
FROM per_unit_rows
GROUP BY ALL
"""


FX_IMPACT_SQL = fx_impact_sql()

FX_IMPACT_BY_WEEKDAY_SQL = f"""
WITH {star.STAR_CTES}, {_PER_UNIT_ROWS}
SELECT dest_currency, day_of_week, count(*) AS transfers,
       round(min(per_unit), 0) AS received_worst, round(avg(per_unit), 0) AS received_mean,
       round(max(per_unit), 0) AS received_best
FROM per_unit_rows
GROUP BY ALL
"""

FX_IMPACT_BY_MONTH_SQL = f"""
WITH {star.STAR_CTES}, {_PER_UNIT_ROWS}
SELECT dest_currency, year, month, count(*) AS transfers,
       round(min(per_unit), 0) AS received_worst, round(avg(per_unit), 0) AS received_mean,
       round(max(per_unit), 0) AS received_best,
       round((max(per_unit) - min(per_unit)) / nullif(min(per_unit), 0) * 100, 1) AS spread_pct
FROM per_unit_rows
GROUP BY ALL
"""

_KPI_SELECT = f"""
       count(*) AS total_transfers,
       count_if({_SUCC}) AS successful_transfers,
       round(count_if({_SUCC}) * 100.0 / nullif(count(*), 0), 1) AS success_pct,
       sum(amount) FILTER (WHERE {_SUCC}) AS volume,
       sum(fee) FILTER (WHERE {_SUCC}) AS fees,
       round(avg(fee_pct) FILTER (WHERE {_SUCC}), 2) AS avg_fee_pct"""
_EXPOSED = f"""
       round(CAST(sum(amount) FILTER (WHERE {_SUCC} AND corridor_type = '{FX_EXPOSED}') AS DOUBLE)
             / nullif(CAST(sum(amount) FILTER (WHERE {_SUCC}) AS DOUBLE), 0) * 100, 1) AS exposed_volume_pct"""

GLOBAL_KPIS_SQL = f"""
WITH {star.STAR_CTES}
SELECT {_KPI_SELECT},
       count(DISTINCT {{'s': source_country, 'd': dest_country}}) FILTER (
           WHERE {_SUCC} AND source_country IS NOT NULL AND dest_country IS NOT NULL) AS corridors,
       {_EXPOSED}
FROM wide_transfers
"""

MONTHLY_KPIS_SQL = f"""
WITH {star.STAR_CTES}
SELECT year, month, {_KPI_SELECT}, {_EXPOSED}
FROM wide_transfers
GROUP BY year, month
"""

CORRIDOR_COUNT_SQL = f"""
WITH {staging.STAGING_CTES}
SELECT count(*) AS corridors FROM (
    SELECT DISTINCT source_country, dest_country FROM clean_transfers
    WHERE {_SUCC} AND source_country IS NOT NULL AND dest_country IS NOT NULL
)
"""

CORRIDOR_SUCCESS_RATES_SQL = f"""
WITH {star.STAR_CTES}
SELECT source_country, dest_country, count(*) AS transfers,
       count_if(status = 'SUCCESS') AS successful, count_if(status = 'FAILED') AS failed,
       count_if(status = 'PENDING') AS pending,
       count(*) - count_if(status = 'SUCCESS') - count_if(status = 'FAILED') - count_if(status = 'PENDING') AS other,
       round(count_if(status = 'SUCCESS') * 100.0 / count(*), 1) AS success_pct
FROM wide_transfers
GROUP BY ALL
"""

DAILY_CORRIDOR_VOLUME_SQL = f"""
WITH {star.STAR_CTES}
SELECT date_id, source_country, dest_country, corridor_type, count(*) AS transfers,
       sum(amount) AS volume, sum(fee) AS fees
FROM wide_transfers WHERE {_SUCC}
GROUP BY ALL
"""

TRANSFERS_WITHOUT_RATE_SQL = f"""
WITH {staging.STAGING_CTES}
SELECT dest_currency, count(*) AS transfers, count_if(market_rate IS NULL) AS unrated,
       count_if(market_rate IS NULL AND dayofweek(transfer_date) IN (0, 6)) AS weekend_unrated
FROM rated_transfers
GROUP BY ALL
"""

DAILY_FX_EXPOSURE_SQL = f"""
WITH {star.STAR_CTES}
SELECT date_id, count(*) AS transfers, sum(amount) AS volume,
       coalesce(sum(amount) FILTER (WHERE corridor_type = '{FX_EXPOSED}'), 0) AS exposed_volume,
       round(CAST(coalesce(sum(amount) FILTER (WHERE corridor_type = '{FX_EXPOSED}'), 0) AS DOUBLE)
             / nullif(CAST(sum(amount) AS DOUBLE), 0) * 100, 1) AS exposed_pct
FROM wide_transfers WHERE {_SUCC}
GROUP BY date_id
"""
