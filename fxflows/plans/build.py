"""Full rebuild of the marts, the checks after it, and the daily run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fxflows.config import ACCEPTED_STATUSES, ACCEPTED_ZONES, DEFAULT, FX_EXPOSED, FX_FREE, SAMPLE_CLOCK, Settings
from fxflows.operators import marts, quality, rates, star
from fxflows.plans import jobs
from fxflows.plans.pipeline import Pipeline
from fxflows.schemas import conform
from fxflows.session import job_folder, state_root
from fxflows.sources import landing, rate_feed
from fxflows.sources.sinks import load_audit, publish, replace_table
from fxflows.sources.tables import read_table, register_views, table_path
from fxflows.streaming import rates as rate_stream
from fxflows.streaming import transfers as transfer_stream

MART_ORDER = [
    "dim_currency", "dim_country", "dim_channel", "dim_date", "fact_transfers",
    "wide_transfers", "corridor_summary", "channel_costs", "fx_impact",
    "global_kpis", "rate_index",
]
BUILD_RESULT = "table_name string, rows bigint"
QUALITY_REPORT = "model string, column_name string, check string, failures bigint"
RATE_FRESHNESS = "newest_fetch timestamp, age_hours double, grade string"


def publish_marts(
    pipeline: Pipeline, namespace: str = DEFAULT.namespace, counts: dict[str, int] | None = None
) -> dict[str, DataFrame]:
    """Fully replace every mart in ``namespace`` and return scans of them; their
    row counts, taken while they are written, go into ``counts``.

    Staging results are exposed as temporary views.  The fact is written
    once and the wide table is built from the written fact, so the joins run
    once.  The wide table is then scanned once, into a rollup on the marts'
    keys written to the shared state folder (which also cuts the lineage),
    and the aggregate marts are computed from that small table.
    """
    spark, settings = pipeline.spark, pipeline.settings
    register_views({
        "clean_transfers": pipeline.clean_transfers,
        "latest_rates": pipeline.latest_rates,
        "rated_transfers": pipeline.rated_transfers,
    })

    out: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame, ddl: str) -> DataFrame:
        out[name] = publish(conform(df, ddl), spark, namespace, name, counts)
        return out[name]

    put("dim_currency", pipeline.dim_currency, jobs.DIM_CURRENCY)
    put("dim_country", pipeline.dim_country, jobs.DIM_COUNTRY)
    put("dim_channel", pipeline.dim_channel, jobs.DIM_CHANNEL)
    put("dim_date", pipeline.dim_date, jobs.DIM_DATE)
    fact = put("fact_transfers", pipeline.fact_transfers, star.FACT_COLUMNS)
    wide = put(
        "wide_transfers",
        star.wide_transfers(
            fact, spark, settings, out["dim_currency"], out["dim_country"], out["dim_channel"], out["dim_date"]
        ),
        star.WIDE_COLUMNS,
    )
    rollup_path = f"{state_root(spark)}/marts/{namespace}/transfer_rollup"
    rollup = replace_table(marts.transfer_rollup(wide, marts.MART_KEYS), rollup_path)
    put("corridor_summary", marts.corridor_summary_from(rollup), jobs.CORRIDOR_SUMMARY)
    put("channel_costs", marts.channel_costs_from(rollup), jobs.CHANNEL_COSTS)
    put("fx_impact", marts.fx_impact_from(rollup, settings), jobs.FX_IMPACT)
    put("global_kpis", marts.global_kpis_from(rollup), jobs.GLOBAL_KPIS)
    put("rate_index", rates.rate_index(pipeline.latest_rates, spark, settings, out["dim_currency"]), jobs.RATE_INDEX)
    return out


def run_checks(
    pipeline: Pipeline,
    built: dict[str, DataFrame],
    now: datetime,
    namespace: str = DEFAULT.namespace,
) -> DataFrame:
    """Run the declared checks on the built marts and write the report and
    the rate freshness grade next to them."""
    spark = pipeline.spark
    tables = dict(built)
    tables["latest_rates"] = pipeline.latest_rates
    tables["clean_transfers"] = pipeline.clean_transfers
    report = conform(quality.quality_report(spark, tables, pipeline.settings), QUALITY_REPORT)
    freshness = conform(
        quality.rate_freshness(
            pipeline.raw_rates, now, pipeline.settings.freshness_warn_hours, pipeline.settings.freshness_error_hours
        ),
        RATE_FRESHNESS,
    )
    publish(freshness, spark, namespace, "rate_freshness")
    return publish(report, spark, namespace, "quality_report")


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every mart from the raw tables of ``data_dir``; row counts."""
    counts: dict[str, int] = {}
    publish_marts(Pipeline(spark, data_dir), counts=counts)
    return conform(load_audit(spark, {name: counts[name] for name in MART_ORDER}), BUILD_RESULT)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the marts, then run and write the 33 declared checks."""
    pipeline = Pipeline(spark, data_dir)
    built = publish_marts(pipeline)
    return run_checks(pipeline, built, SAMPLE_CLOCK)


def ingest_plans(data_dir: str, root: str) -> tuple[transfer_stream.TransferIngest, rate_stream.RateIngest]:
    """Loads of the landed transfer files and rate responses of ``data_dir``,
    whose rows, refused items and ledgers go below ``root``."""
    return transfer_stream.TransferIngest(
        landing_dir=table_path(data_dir, "transfer_landing"),
        raw_dir=f"{root}/raw_transfers_appended",
        quarantine_dir=f"{root}/quarantine/transfers",
        checkpoint_dir=f"{root}/checkpoints/transfers",
    ), rate_stream.RateIngest(
        landing_dir=table_path(data_dir, "rate_payloads"),
        raw_dir=f"{root}/raw_rates_appended",
        refused_dir=f"{root}/quarantine/rates",
        checkpoint_dir=f"{root}/checkpoints/rates",
    )


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SAMPLE_CLOCK,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """The daily run over ``data_dir``.

    1. Load newly landed transfer files and rate responses (restartable
       streams; rows go to append folders next to the raw history).
    2. Rebuild every mart on the history plus the appended rows.
    3. Run and write the checks.
    4. Return the FX impact mart.

    The run's folders are stable for a given source, so running again with
    nothing new landed loads nothing and rebuilds identical marts.
    """
    tplan, rplan = ingest_plans(data_dir, job_folder(spark, "daily_refresh", data_dir))
    transfer_stream.ingest_transfer_batches(spark, tplan)
    rate_stream.ingest_rate_feed(spark, rplan, settings)

    history = read_table(spark, data_dir, "raw_transfers")
    appended = transfer_stream.read_loaded(spark, tplan.raw_dir)
    raw_transfers = history.unionByName(appended)
    raw_rates = read_table(spark, data_dir, "raw_rates").unionByName(
        rate_stream.read_appended(spark, rplan.raw_dir)
    )
    pipeline = Pipeline(spark, settings=settings, raw_transfers=raw_transfers, raw_rates=raw_rates)
    built = publish_marts(pipeline, settings.namespace)
    run_checks(pipeline, built, now, settings.namespace)
    return built["fx_impact"]


# Reference SQL of the whole runs (DuckDB dialect).
def _build_sql() -> str:
    subqueries = {
        "corridor_summary": marts.CORRIDOR_SUMMARY_SQL,
        "channel_costs": marts.CHANNEL_COSTS_SQL,
        "fx_impact": marts.FX_IMPACT_SQL,
        "global_kpis": marts.GLOBAL_KPIS_SQL,
        "rate_index": rates.RATE_INDEX_SQL,
    }
    parts = [
        f"SELECT '{name}' AS table_name, count(*) AS rows FROM "
        + (f"({subqueries[name]})" if name in subqueries else name)
        for name in MART_ORDER
    ]
    return f"WITH {star.STAR_CTES} " + " UNION ALL ".join(parts)


def _quality_sql() -> str:
    mart_ctes = (
        f"corridor_summary AS ({marts.CORRIDOR_SUMMARY_SQL}), rate_index AS ({rates.RATE_INDEX_SQL}), "
        f"fx_impact AS ({marts.FX_IMPACT_SQL}), channel_costs AS ({marts.CHANNEL_COSTS_SQL})"
    )
    rows: list[str] = []

    def row(model: str, column: str, check: str, failures: str, source: str) -> None:
        rows.append(
            f"SELECT '{model}' AS model, '{column}' AS column_name, '{check}' AS \"check\", "
            f"CAST({failures} AS BIGINT) AS failures FROM {source}"
        )

    def values(items: tuple) -> str:
        return ", ".join(f"'{v}'" for v in items)

    for model, columns in [
        ("latest_rates", ("quote_currency", "rate")), ("clean_transfers", ("transfer_id",)),
        ("fact_transfers", ("transfer_id", "date_id")), ("dim_currency", ("currency",)),
        ("dim_country", ("country",)), ("dim_channel", ("channel",)), ("dim_date", ("date_id",)),
        ("wide_transfers", ("transfer_id", "dest_zone")), ("corridor_summary", ("source_country", "transfers")),
        ("rate_index", ("date_id", "rate")), ("fx_impact", ("dest_currency",)), ("channel_costs", ("channel",)),
    ]:
        for c in columns:
            row(model, c, "not_null", f"count_if({c} IS NULL)", model)
    for model, c in [
        ("clean_transfers", "transfer_id"), ("fact_transfers", "transfer_id"), ("wide_transfers", "transfer_id"),
        ("dim_currency", "currency"), ("dim_country", "country"), ("dim_channel", "channel"),
        ("dim_date", "date_id"), ("fx_impact", "dest_currency"),
    ]:
        row(model, c, "unique", "count(*)",
            f"(SELECT {c} FROM {model} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")
    for model, c, accepted in [
        ("clean_transfers", "status", ACCEPTED_STATUSES), ("fact_transfers", "status", ACCEPTED_STATUSES),
        ("wide_transfers", "corridor_type", (FX_FREE, FX_EXPOSED)), ("wide_transfers", "dest_zone", ACCEPTED_ZONES),
    ]:
        row(model, c, "accepted_values",
            f"count(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({values(accepted)}))", model)
    for c, dim, key in [
        ("dest_currency", "dim_currency", "currency"), ("date_id", "dim_date", "date_id"),
        ("dest_country", "dim_country", "country"), ("channel", "dim_channel", "channel"),
    ]:
        row("fact_transfers", c, "relationships",
            f"count_if({c} IS NOT NULL AND {c} NOT IN (SELECT {key} FROM {dim}))", "fact_transfers")
    return f"WITH {star.STAR_CTES}, {mart_ctes} " + " UNION ALL ".join(rows)


def _grown_star_ctes() -> str:
    """The star schema over the raw tables with the landed rows added."""
    columns = ", ".join(landing.LANDED_ROW_COLUMNS[:11])
    return f"""{landing.JUDGED_LINES_CTE}, {rate_feed.PARSED_RATES_CTE}, {rate_stream.FEED_ROWS_CTE},
grown_transfers AS (
    SELECT {columns} FROM raw_transfers UNION ALL SELECT {columns} FROM loaded_rows
),
grown_rates AS (
    SELECT rate_date, base_currency, quote_currency, rate, timezone('UTC', fetched_at) AS fetched_at FROM raw_rates
    UNION ALL SELECT rate_date, base_currency, quote_currency, rate, fetched_at FROM feed_rows
),
{star.star_ctes("grown_transfers", "grown_rates")}"""


GROWN_STAR_CTES = _grown_star_ctes()
BUILD_MARTS_SQL = _build_sql()
QUALITY_REPORT_SQL = _quality_sql()
DAILY_REFRESH_SQL = marts.fx_impact_sql(GROWN_STAR_CTES)
