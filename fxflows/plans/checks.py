"""Data-check jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxflows.config import SAMPLE_CLOCK
from fxflows.operators import quality, timeliness
from fxflows.plans.pipeline import Pipeline
from fxflows.schemas import conform

REQUIRED_FIELD_VIOLATIONS = "table_name string, column_name string, null_rows bigint"
NULL_DEST_ZONE = "dest_country string, rows bigint"
DUPLICATE_TRANSFER_IDS = "transfer_id string, occurrences bigint, statuses bigint"
UNACCEPTED_STATUS_VALUES = "status string, rows bigint"
ORPHAN_FACT_KEYS = "relationship string, key_value string, rows bigint"
RATE_FRESHNESS = "newest_fetch timestamp, age_hours double, grade string"
TRANSFER_DATE_LAG = "lag_days int, rows bigint"
PENDING_RESOLUTION = "final_status string, resolved_ids bigint, mean_hours double, max_hours double"


def required_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every required raw field."""
    p = Pipeline(spark, data_dir)
    return conform(quality.required_field_violations(p.raw_transfers, p.raw_rates), REQUIRED_FIELD_VIOLATIONS)


def null_dest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination countries whose wide rows found no zone."""
    return conform(quality.null_dest_zone(Pipeline(spark, data_dir).wide_transfers), NULL_DEST_ZONE)


def duplicate_transfer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer ids staged more than once."""
    return conform(quality.duplicate_transfer_ids(Pipeline(spark, data_dir).clean_transfers), DUPLICATE_TRANSFER_IDS)


def unaccepted_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status values outside the accepted list."""
    return conform(quality.unaccepted_status_values(Pipeline(spark, data_dir).clean_transfers), UNACCEPTED_STATUS_VALUES)


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys with no dimension row."""
    p = Pipeline(spark, data_dir)
    return conform(quality.orphan_fact_keys(p.fact_transfers, spark, p.settings), ORPHAN_FACT_KEYS)


def rate_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and grade of the newest rate fetch, as of the sample's clock."""
    return conform(quality.rate_freshness(Pipeline(spark, data_dir).raw_rates, SAMPLE_CLOCK), RATE_FRESHNESS)


def transfer_date_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per lag in days between loading and sending."""
    return conform(timeliness.transfer_date_lag(Pipeline(spark, data_dir).raw_transfers), TRANSFER_DATE_LAG)


def pending_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long pending transfers take to get their final status."""
    return conform(timeliness.pending_resolution(Pipeline(spark, data_dir).raw_transfers), PENDING_RESOLUTION)
