"""Bring the marts up to date by rewriting only the months that changed.

The fact, the wide table and a rollup of it are stored by month of sending.  New
transfers touch the months they were sent in; new and revised rates touch the
months that hold transfers at those rates.  Only these months are computed and
stored again, and the small marts are added up from the stored rollup.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxflows.config import DEFAULT, Settings
from fxflows.operators import marts, rates, staging, star
from fxflows.plans import build, jobs
from fxflows.plans.pipeline import Pipeline
from fxflows.schemas import conform
from fxflows.session import job_folder, session_setting
from fxflows.sources.sinks import EPOCH_COLUMN, publish
from fxflows.sources.tables import folder_exists, newest_part, read_table
from fxflows.streaming import rates as rate_stream
from fxflows.streaming import transfers as transfer_stream

#: Namespace of the marts that are kept up to date month by month.
NAMESPACE = "fxflows_current"
SENT_MONTH = "sent_month"
#: Months that one task writes at a time; the rows of a task with more are sorted.
OPEN_MONTHS = 120
APPLIED = "transfer_epoch bigint, rate_epoch bigint"
REFRESHED_MONTHS = "month date, rows_before bigint, rows_after bigint, rewritten boolean"


def _month(day: str) -> Column:
    return F.trunc(day, "month")


def _sent_in(day: str, months: list[date | None] | None) -> Column:
    """Whether ``day`` lies in one of the months, as ranges that Spark compares
    with the statistics of the stored files; all days for None."""
    if months is None:
        return F.lit(True)
    ranges = [F.col(day).isNull() if m is None else F.col(day).between(F.lit(m), F.last_day(F.lit(m))) for m in months]
    return reduce(Column.__or__, ranges, F.lit(False))


def _last_epoch(spark: SparkSession, folder: str) -> int:
    """Highest part of an appended table, -1 if nothing was appended yet."""
    return spark.read.parquet(folder).agg(F.max(EPOCH_COLUMN)).first()[0] if folder_exists(spark, folder) else -1


class MonthlyMarts:
    """The stored tables of one run's folder, each split by month of sending."""

    def __init__(self, spark: SparkSession, folder: str, settings: Settings):
        self.spark, self.folder, self.settings = spark, folder, settings

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _rewrite(self, df: DataFrame, name: str) -> DataFrame:
        """Replace the months that ``df`` holds and leave the others as they are.

        Each task writes the months it holds side by side, so storing the
        transfers neither shuffles nor sorts them.
        """
        months = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SENT_MONTH)
        with session_setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_MONTHS):
            months.option("compression", "zstd").parquet(f"{self.folder}/{name}")
        return self.read(name)

    def rewrite(self, pipeline: Pipeline, months: list[date | None] | None) -> None:
        """Compute ``months`` (None: all) from the raw tables and store them."""
        fact = conform(pipeline.fact_transfers.where(_sent_in("date_id", months)), star.FACT_COLUMNS)
        fact = self._rewrite(fact.withColumn(SENT_MONTH, _month("date_id")), "fact_transfers")
        wide = star.wide_transfers(fact.where(_sent_in(SENT_MONTH, months)), self.spark, self.settings)
        wide = self._rewrite(conform(wide, star.WIDE_COLUMNS).withColumn(SENT_MONTH, _month("date_id")), "wide_transfers")
        rollup = marts.transfer_rollup(wide.where(_sent_in(SENT_MONTH, months)), [*marts.MART_KEYS, SENT_MONTH])
        self._rewrite(rollup.hint("rebalance", SENT_MONTH), "rollup")  # small, so few files a month

    def rows(self) -> dict[date | None, int]:
        """Transfers stored for each month."""
        return {r[0]: r[1] for r in self.read("wide_transfers").groupBy(SENT_MONTH).count().collect()}

    def publish(self, pipeline: Pipeline, namespace: str) -> None:
        """Name the stored tables in the catalog and rebuild the small marts."""
        spark, rollup = self.spark, self.read("rollup")
        small = {
            "dim_currency": (pipeline.dim_currency, jobs.DIM_CURRENCY),
            "dim_country": (pipeline.dim_country, jobs.DIM_COUNTRY),
            "dim_channel": (pipeline.dim_channel, jobs.DIM_CHANNEL),
            "dim_date": (pipeline.dim_date, jobs.DIM_DATE),
            "corridor_summary": (marts.corridor_summary_from(rollup), jobs.CORRIDOR_SUMMARY),
            "channel_costs": (marts.channel_costs_from(rollup), jobs.CHANNEL_COSTS),
            "fx_impact": (marts.fx_impact_from(rollup, self.settings), jobs.FX_IMPACT),
            "global_kpis": (marts.global_kpis_from(rollup), jobs.GLOBAL_KPIS),
            "rate_index": (rates.rate_index(pipeline.latest_rates, spark, self.settings, pipeline.dim_currency), jobs.RATE_INDEX),
        }
        for name, (df, ddl) in small.items():
            publish(conform(df, ddl), spark, namespace, name)
        for name in ("fact_transfers", "wide_transfers"):
            spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS SELECT * EXCEPT ({SENT_MONTH}) FROM parquet.`{self.folder}/{name}`")


def changed_months(stored_wide: DataFrame, new_transfers: DataFrame, old_rates: DataFrame, new_rates: DataFrame) -> list[date | None]:
    """Months whose wide rows differ once the new transfers and rates count.

    A rate changes a month only if transfers in its currency were sent that day.
    """
    sent = staging.clean_transfers(new_transfers).select(_month("transfer_date").alias("month"))
    key = ["rate_date", "quote_currency", "rate"]
    moved = new_rates.select(*key).exceptAll(old_rates.select(*key)).withColumn("rate_month", _month("rate_date"))
    at_new_rate = (
        (stored_wide[SENT_MONTH] == moved["rate_month"]) & (stored_wide["date_id"] == moved["rate_date"])
        & (stored_wide["dest_currency"] == moved["quote_currency"])
    )
    revalued = stored_wide.join(moved, at_new_rate, "left_semi").select(SENT_MONTH)
    return [row[0] for row in sent.union(revalued).distinct().collect()]  # a row a month


def refresh_marts(
    spark: SparkSession, data_dir: str, root: str, settings: Settings = DEFAULT, namespace: str = NAMESPACE
) -> DataFrame:
    """Load what has landed since the last run and update the marts below ``root``.

    The first run builds all months from the raw tables alone.  What the marts
    include is written down last, so a run after a stop loads nothing twice and
    computes the same months again.  Returns one row per month: its transfers
    before and after, and whether it was rewritten.
    """
    tplan, rplan = build.ingest_plans(data_dir, root)
    tables, applied_dir = MonthlyMarts(spark, f"{root}/marts", settings), f"{root}/applied"
    history, old_rates = (read_table(spark, data_dir, name) for name in ("raw_transfers", "raw_rates"))

    def write_down(transfer_epoch: int, rate_epoch: int, part: int) -> None:
        state = spark.range(1).select(F.lit(transfer_epoch).alias("transfer_epoch"), F.lit(rate_epoch).alias("rate_epoch"))
        conform(state, APPLIED).write.mode("overwrite").parquet(f"{applied_dir}/{EPOCH_COLUMN}={part}")

    if not folder_exists(spark, applied_dir):
        tables.rewrite(Pipeline(spark, settings=settings, raw_transfers=history, raw_rates=old_rates), None)
        write_down(-1, -1, 0)
    applied = newest_part(spark, applied_dir, APPLIED).first()

    transfer_stream.ingest_transfer_batches(spark, tplan)
    rate_stream.ingest_rate_feed(spark, rplan, settings)
    landed = _last_epoch(spark, tplan.raw_dir), _last_epoch(spark, rplan.raw_dir)
    included = old_rates.unionByName(rate_stream.read_appended(spark, rplan.raw_dir, F.col(EPOCH_COLUMN) <= applied.rate_epoch))
    pipeline = Pipeline(
        spark, settings=settings,
        raw_transfers=history.unionByName(transfer_stream.read_loaded(spark, tplan.raw_dir)),
        raw_rates=old_rates.unionByName(rate_stream.read_appended(spark, rplan.raw_dir)),
    )
    before, months = tables.rows(), []
    if landed != tuple(applied):
        fresh = transfer_stream.read_loaded(spark, tplan.raw_dir, F.col(EPOCH_COLUMN) > applied.transfer_epoch)
        months = changed_months(tables.read("wide_transfers"), fresh, staging.latest_rates(included, settings), pipeline.latest_rates)
        if months:
            tables.rewrite(pipeline, months)
    tables.publish(pipeline, namespace)
    after = tables.rows()
    report = spark.createDataFrame([(m, before.get(m, 0), n, m in months) for m, n in after.items()], REFRESHED_MONTHS)
    result = publish(report, spark, namespace, "refreshed_months")
    if landed != tuple(applied):
        write_down(*landed, _last_epoch(spark, applied_dir) + 1)
    return result


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly marts of ``data_dir``; which months were rewritten."""
    return refresh_marts(spark, data_dir, job_folder(spark, "refresh_changed_months", data_dir))


# Reference SQL (DuckDB dialect).
REFRESH_CHANGED_MONTHS_SQL = f"""
WITH before_wide AS (
    WITH {star.STAR_CTES} SELECT CAST(date_trunc('month', date_id) AS DATE) AS sent_month, * FROM wide_transfers
),
after_wide AS (
    WITH {build.GROWN_STAR_CTES} SELECT CAST(date_trunc('month', date_id) AS DATE) AS sent_month, * FROM wide_transfers
),
counts AS (
    SELECT sent_month, count(*) FILTER (NOT grown) AS rows_before, count(*) FILTER (grown) AS rows_after
    FROM (SELECT sent_month, false AS grown FROM before_wide UNION ALL SELECT sent_month, true FROM after_wide) GROUP BY 1
),
differing AS (SELECT DISTINCT sent_month, true AS rewritten FROM (FROM after_wide EXCEPT ALL FROM before_wide))
SELECT c.sent_month AS month, rows_before, rows_after, coalesce(rewritten, false) AS rewritten
FROM counts c LEFT JOIN differing d ON c.sent_month IS NOT DISTINCT FROM d.sent_month
"""
