"""Transfer load jobs: the landed-file stream, its audit, running totals,
replay detection and the CSV export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fxflows import schemas
from fxflows.plans.pipeline import Pipeline
from fxflows.schemas import conform
from fxflows.session import job_folder
from fxflows.sources import landing
from fxflows.sources.sinks import export_csv, read_csv_text
from fxflows.sources.tables import newest_part, read_table, table_path
from fxflows.streaming import transfers as transfer_stream
from fxflows.streaming import watch_list

LANDING_LOAD_AUDIT = (
    "file_name string, batch_id bigint, landed_at timestamp, lines bigint, "
    "bad_lines bigint, loaded_rows bigint, status string"
)
OPEN_TRANSFERS = (
    "transfer_id string, source_country string, dest_country string, channel string, amount decimal(18,2), "
    "pending_since timestamp, waiting_hours double"
)
REDELIVERED_BATCHES = "batch_id bigint, files bigint, in_raw boolean, raw_rows bigint, landed_lines bigint"
STREAM_CORRIDOR_TOTALS = "source_country string, dest_country string, transfers bigint, volume decimal(28,2)"
EXPORTED_TRANSFERS = (
    "transfer_id string, transfer_date string, transfer_time string, source_country string, "
    "dest_country string, source_currency string, dest_currency string, channel string, "
    "amount string, fee string, status string"
)


def _transfer_plan(spark: SparkSession, data_dir: str, job: str) -> transfer_stream.TransferIngest:
    root = job_folder(spark, job, data_dir)
    return transfer_stream.TransferIngest(
        landing_dir=table_path(data_dir, "transfer_landing"),
        raw_dir=f"{root}/raw_transfers_appended",
        quarantine_dir=f"{root}/quarantine",
        checkpoint_dir=f"{root}/checkpoints",
    )


def ingest_transfer_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed transfer files into the raw table; all loaded rows."""
    plan = _transfer_plan(spark, data_dir, "ingest_transfer_batches")
    transfer_stream.ingest_transfer_batches(spark, plan)
    return conform(transfer_stream.read_loaded(spark, plan.raw_dir), schemas.RAW_TRANSFERS)


def landing_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, bad lines, rows loaded and verdict."""
    return conform(landing.landing_load_audit(read_table(spark, data_dir, "transfer_landing")), LANDING_LOAD_AUDIT)


def stream_corridor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running successful volume per corridor over the landed-file stream."""
    plan = _transfer_plan(spark, data_dir, "stream_corridor_totals")
    transfer_stream.ingest_transfer_batches(spark, plan)
    totals_dir = f"{job_folder(spark, 'stream_corridor_totals', data_dir)}/totals"
    query = transfer_stream.corridor_totals_stream(spark, plan.raw_dir, totals_dir, plan.checkpoint_dir)
    if query is not None:
        query.awaitTermination()
    return conform(newest_part(spark, totals_dir, STREAM_CORRIDOR_TOTALS), STREAM_CORRIDOR_TOTALS)


def stream_channel_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running channel costs over the landed-file stream."""
    plan = _transfer_plan(spark, data_dir, "stream_channel_costs")
    transfer_stream.ingest_transfer_batches(spark, plan)
    costs_dir = f"{job_folder(spark, 'stream_channel_costs', data_dir)}/channel_costs"
    query = transfer_stream.channel_costs_stream(spark, plan.raw_dir, costs_dir, plan.checkpoint_dir)
    if query is not None:
        query.awaitTermination()
    return conform(newest_part(spark, costs_dir, transfer_stream.CHANNEL_COSTS_SCHEMA), transfer_stream.CHANNEL_COSTS_SCHEMA)


def stream_open_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers still waiting for a final status, over the raw rows as a stream."""
    root = job_folder(spark, "stream_open_transfers", data_dir)
    raw_path = table_path(data_dir, "raw_transfers")
    watch_list.watch_list_stream(spark, raw_path, f"{root}/watch_list", f"{root}/checkpoints").awaitTermination()
    raw = read_table(spark, data_dir, "raw_transfers")
    return conform(watch_list.open_transfers(spark, f"{root}/watch_list", raw), OPEN_TRANSFERS)


def redelivered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed batches delivered twice or already in the raw table."""
    out = landing.redelivered_batches(
        read_table(spark, data_dir, "transfer_landing"), read_table(spark, data_dir, "raw_transfers")
    )
    return conform(out, REDELIVERED_BATCHES)


def export_transfers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean transfers as UTF-8 CSV with a header; read it back as text."""
    target = f"{job_folder(spark, 'export_transfers_csv', data_dir)}/transfers_csv-{uuid.uuid4().hex}"
    export_csv(Pipeline(spark, data_dir).clean_transfers, target)
    return read_csv_text(spark, target, EXPORTED_TRANSFERS)
