"""Jobs that correct the raw transfers or find what needs correcting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxflows.config import DEFAULT
from fxflows.operators import amounts, repair, timeliness, valuation
from fxflows.plans.jobs import CLEAN_TRANSFERS
from fxflows.plans.pipeline import Pipeline
from fxflows.schemas import conform
from fxflows.sources.sinks import publish

UNUSABLE_TRANSFERS = f"{CLEAN_TRANSFERS}, batch_id bigint, landed_at timestamp, faults array<string>"
VALUED_TRANSFERS = (
    "transfer_id string, date_id date, dest_currency string, net_amount decimal(19,2), rate_date date, "
    "rate decimal(18,9), age_days int, received_amount double"
)
SENDING_DAY_COST = (
    "source_country string, dest_country string, dest_currency string, transfers bigint, better_later bigint, "
    "received double, best_received double, forgone_pct double"
)
SUSPECT_AMOUNTS = (
    "transfer_id string, batch_id bigint, source_country string, dest_country string, amount decimal(18,2), "
    "fee decimal(18,2), times_typical double, reason string"
)
MONTH_RESTATEMENTS = "month date, known_at date, transfers bigint, volume decimal(28,2), change decimal(29,2)"


def repair_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one repaired row per transfer, and the unusable rows with the
    columns at fault beside them."""
    judged = repair.judged_transfers(Pipeline(spark, data_dir).raw_transfers)
    publish(conform(repair.unusable(judged), UNUSABLE_TRANSFERS), spark, DEFAULT.namespace, "unusable_transfers")
    return publish(conform(repair.usable(judged), CLEAN_TRANSFERS), spark, DEFAULT.namespace, "repaired_transfers")


def value_unrated_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers without a rate of their day, valued at the last earlier one."""
    p = Pipeline(spark, data_dir)
    return conform(valuation.value_unrated_transfers(p.wide_transfers, p.latest_rates, p.settings), VALUED_TRANSFERS)


def sending_day_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """What senders forgo per corridor by not waiting for the week's best day."""
    p = Pipeline(spark, data_dir)
    return conform(valuation.sending_day_cost(p.wide_transfers, p.latest_rates, settings=p.settings), SENDING_DAY_COST)


def suspect_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers whose amount or fee can't be right."""
    return conform(amounts.suspect_amounts(Pipeline(spark, data_dir).raw_transfers), SUSPECT_AMOUNTS)


def month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's reported volume changed as more rows were loaded."""
    return conform(timeliness.month_restatements(Pipeline(spark, data_dir).raw_transfers), MONTH_RESTATEMENTS)
