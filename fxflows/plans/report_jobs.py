"""Report jobs: the dashboard's tables, computed from the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxflows.operators import marts, rates, reports
from fxflows.plans.pipeline import Pipeline
from fxflows.schemas import conform

RATE_SERIES = "date_id date, quote_currency string, index_100 double, position bigint"
RANK_FX_IMPACT = (
    "corridor_type string, dest_currency string, currency_name string, "
    "is_pegged boolean, spread_pct double, spread_rank bigint"
)
FX_IMPACT_DISPLAY = (
    "devise string, nom string, corridor string, transferts bigint, pire_jour double, "
    "moyen double, meilleur_jour double, ecart_max_pct double, rang bigint"
)
DESTINATION_VOLUME = "dest_country string, corridor_type string, volume decimal(38,2), volume_rank bigint"
CHANNEL_FEE_COMPARISON = "channel_label string, corridor_type string, avg_fee_pct double"
SERIES_ENDPOINTS = "quote_currency string, last_date date, rate decimal(18,9), index_100 double"
HEADLINE_KPIS = "transfers string, success_rate string, mean_fee string, exposed_share string"


def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return rates.rate_index(p.latest_rates, spark, p.settings, p.dim_currency)


def rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily index in day order, with its position."""
    return conform(reports.rate_series(_index(spark, data_dir)), RATE_SERIES)


def rank_fx_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiving currencies ranked by spread, widest first."""
    return conform(reports.rank_fx_impact(marts.fx_impact(Pipeline(spark, data_dir).wide_transfers)), RANK_FX_IMPACT)


def fx_impact_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The FX impact table as the report shows it."""
    impact = marts.fx_impact(Pipeline(spark, data_dir).wide_transfers)
    shown = reports.fx_impact_display(impact)
    return shown.select(*[shown[c] for c in shown.columns])


def destination_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful volume per destination and corridor type, ranked."""
    corridors = marts.corridor_summary(Pipeline(spark, data_dir).wide_transfers)
    return conform(reports.destination_volume(corridors), DESTINATION_VOLUME)


def channel_fee_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fee rate per channel label and corridor type."""
    costs = marts.channel_costs(Pipeline(spark, data_dir).wide_transfers)
    return conform(reports.channel_fee_comparison(costs), CHANNEL_FEE_COMPARISON)


def series_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last day and value of each indexed currency."""
    return conform(reports.series_endpoints(_index(spark, data_dir)), SERIES_ENDPOINTS)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four headline figures as text."""
    kpis = marts.global_kpis(Pipeline(spark, data_dir).wide_transfers)
    return conform(reports.headline_kpis(kpis), HEADLINE_KPIS)
