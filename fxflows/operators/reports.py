"""Report views: the tables the dashboard draws, reshaped from the marts.

Order is exposed as a rank or position column, since a DataFrame's row order
does not survive a shuffle or a comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxflows.functions.text import grouped_digits, percent_text
from fxflows.operators.marts import IMPACT_KEYS


def rate_series(index: DataFrame) -> DataFrame:
    """The index in (date_id, quote_currency) order with a 1-based position.

    Ranked in two levels so no task sees the whole series: rows are counted
    per day, a running sum over the (few) days gives each day's offset, and
    rows are then numbered within their own day.
    """
    per_day = index.groupBy("date_id").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_day.select(
        F.col("date_id").alias("_day"),
        (
            F.sum("_n").over(Window.orderBy("date_id").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    )
    numbered = index.withColumn(
        "_within", F.row_number().over(Window.partitionBy("date_id").orderBy("quote_currency"))
    )
    return numbered.join(F.broadcast(offsets), numbered["date_id"] == offsets["_day"]).select(
        "date_id",
        "quote_currency",
        "index_100",
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_within")).cast("bigint").alias("position"),
    )


def rank_fx_impact(impact: DataFrame) -> DataFrame:
    """Currencies by spread, widest first; equal spreads share a rank and NULL
    spreads rank after all others.  The FX mart has one row per currency."""
    order = Window.orderBy(F.col("spread_pct").desc_nulls_last())
    return impact.select(*IMPACT_KEYS, "spread_pct", F.rank().over(order).cast("bigint").alias("spread_rank"))


# Report column, source column and the label the report shows it under.
FX_DISPLAY = [
    ("devise", "dest_currency", "Devise"),
    ("nom", "currency_name", "Nom"),
    ("corridor", "corridor_type", "Corridor"),
    ("transferts", "transfers", "Transferts"),
    ("pire_jour", "received_worst", "Pire jour"),
    ("moyen", "received_mean", "Moyen"),
    ("meilleur_jour", "received_best", "Meilleur jour"),
    ("ecart_max_pct", "spread_pct", "Écart max (%)"),
    ("rang", "spread_rank", "Rang"),
]


def report_view(
    mart: DataFrame,
    columns: list[tuple[str, str, str]],
    where: Column | None = None,
) -> DataFrame:
    """Slice a mart as a report shows it: optional row filter, then the chosen
    (report name, source column, display label) columns; each label is kept
    as column metadata."""
    rows = mart.where(where) if where is not None else mart
    return rows.select(*[F.col(src).alias(name, metadata={"label": label}) for name, src, label in columns])


def fx_impact_display(impact: DataFrame) -> DataFrame:
    """The FX mart as shown: chosen columns under report names, each carrying
    its display label as column metadata, widest spread first."""
    ranked = rank_fx_impact(impact).select(
        *[F.col(c).alias(f"_r_{c}") for c in IMPACT_KEYS], "spread_rank"
    )
    cond = None
    for c in IMPACT_KEYS:
        part = impact[c].eqNullSafe(ranked[f"_r_{c}"])
        cond = part if cond is None else cond & part
    joined = impact.join(ranked, cond, "inner")
    return report_view(joined, FX_DISPLAY).orderBy("rang")


def destination_volume(corridors: DataFrame) -> DataFrame:
    """Successful volume per destination country and corridor type, ranked
    from smallest (1) to largest; ties share a rank, an unknown volume comes
    last, and nothing is cut."""
    volumes = (
        corridors.where(F.col("dest_country").isNotNull() & F.col("corridor_type").isNotNull())
        .groupBy("dest_country", "corridor_type")
        .agg(F.sum("volume").cast("decimal(38,2)").alias("volume"))
    )
    return volumes.withColumn("volume_rank", F.rank().over(Window.orderBy(F.col("volume").asc_nulls_last())).cast("bigint"))


def channel_fee_comparison(costs: DataFrame) -> DataFrame:
    """Unweighted mean of the channel mart's rounded fee rates per channel
    label and corridor type (a mean of per-zone means, not rounded again)."""
    return (
        costs.where(F.col("channel_label").isNotNull() & F.col("corridor_type").isNotNull())
        .groupBy("channel_label", "corridor_type")
        .agg(F.avg("avg_fee_pct").alias("avg_fee_pct"))
    )


def series_endpoints(index: DataFrame) -> DataFrame:
    """Last day of each currency's index with its rate and index value."""
    return index.groupBy("quote_currency").agg(
        F.max("date_id").alias("last_date"),
        F.max_by("rate", "date_id").alias("rate"),
        F.max_by("index_100", "date_id").alias("index_100"),
    )


def headline_kpis(kpis: DataFrame) -> DataFrame:
    """The four headline figures as display text: '1 234 567', '71.4 %',
    '2.63 %', '25.4 %'.  A NULL figure gives NULL text."""
    def text(col: str, fmt) -> Column:
        return F.when(F.col(col).isNotNull(), fmt(F.col(col)))

    return kpis.limit(1).select(
        text("total_transfers", grouped_digits).alias("transfers"),
        text("success_pct", lambda c: percent_text(c, 1)).alias("success_rate"),
        text("avg_fee_pct", lambda c: percent_text(c, 2)).alias("mean_fee"),
        text("exposed_volume_pct", lambda c: percent_text(c, 1)).alias("exposed_share"),
    )


# Reference SQL of the report views (DuckDB dialect), over the marts' SQL.
def _reference_sql() -> dict[str, str]:
    from fxflows.operators import marts, rates

    index = f"({rates.RATE_INDEX_SQL})"
    impact = f"({marts.FX_IMPACT_SQL})"
    ranked = (
        f"SELECT corridor_type, dest_currency, currency_name, is_pegged, spread_pct, "
        f"rank() OVER (ORDER BY spread_pct DESC NULLS LAST) AS spread_rank FROM {impact}"
    )
    display = ", ".join(f"i.{src} AS {name}" for name, src, _ in FX_DISPLAY if src != "spread_rank")
    kpis = f"({marts.GLOBAL_KPIS_SQL})"
    return {
        "rate_series": (
            f"SELECT date_id, quote_currency, index_100, "
            f"row_number() OVER (ORDER BY date_id, quote_currency) AS position FROM {index}"
        ),
        "rank_fx_impact": ranked,
        "fx_impact_display": (
            f"SELECT {display}, r.spread_rank AS rang FROM {impact} i JOIN ({ranked}) r "
            f"ON i.corridor_type IS NOT DISTINCT FROM r.corridor_type "
            f"AND i.dest_currency IS NOT DISTINCT FROM r.dest_currency "
            f"AND i.currency_name IS NOT DISTINCT FROM r.currency_name "
            f"AND i.is_pegged IS NOT DISTINCT FROM r.is_pegged"
        ),
        "destination_volume": (
            f"SELECT dest_country, corridor_type, sum(volume) AS volume, "
            f"rank() OVER (ORDER BY sum(volume) NULLS LAST) AS volume_rank FROM ({marts.CORRIDOR_SUMMARY_SQL}) "
            f"WHERE dest_country IS NOT NULL AND corridor_type IS NOT NULL GROUP BY 1, 2"
        ),
        "channel_fee_comparison": (
            f"SELECT channel_label, corridor_type, avg(avg_fee_pct) AS avg_fee_pct FROM ({marts.CHANNEL_COSTS_SQL}) "
            f"WHERE channel_label IS NOT NULL AND corridor_type IS NOT NULL GROUP BY 1, 2"
        ),
        "series_endpoints": (
            f"SELECT quote_currency, max(date_id) AS last_date, arg_max(rate, date_id) AS rate, "
            f"arg_max(index_100, date_id) AS index_100 FROM {index} GROUP BY 1"
        ),
        "headline_kpis": (
            "SELECT CASE WHEN total_transfers IS NOT NULL THEN replace(format('{:,}', total_transfers), ',', ' ') "
            "END AS transfers, "
            "CASE WHEN success_pct IS NOT NULL THEN format('{:.1f} %', success_pct) END AS success_rate, "
            "CASE WHEN avg_fee_pct IS NOT NULL THEN format('{:.2f} %', avg_fee_pct) END AS mean_fee, "
            "CASE WHEN exposed_volume_pct IS NOT NULL THEN format('{:.1f} %', exposed_volume_pct) END "
            f"AS exposed_share FROM {kpis}"
        ),
    }


_REFERENCE = _reference_sql()
RATE_SERIES_SQL = _REFERENCE["rate_series"]
RANK_FX_IMPACT_SQL = _REFERENCE["rank_fx_impact"]
FX_IMPACT_DISPLAY_SQL = _REFERENCE["fx_impact_display"]
DESTINATION_VOLUME_SQL = _REFERENCE["destination_volume"]
CHANNEL_FEE_COMPARISON_SQL = _REFERENCE["channel_fee_comparison"]
SERIES_ENDPOINTS_SQL = _REFERENCE["series_endpoints"]
HEADLINE_KPIS_SQL = _REFERENCE["headline_kpis"]
