"""Landed transfer files: verdicts, the load audit, and exactly-once loads
across a restart."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest

from fxflows import schemas
from fxflows.sources.tables import newest_part
from fxflows.sources import landing
from fxflows.streaming import transfers as transfer_stream


def record(tid="a1", **over):
    rec = {
        "transfer_id": tid, "transfer_date": "2027-01-02", "transfer_time": "10:00:00",
        "source_country": "Mali", "dest_country": "Senegal", "source_currency": "XOF",
        "dest_currency": "XOF", "channel": "carte", "amount": 1000, "fee": 20,
        "status": "SUCCESS",
    }
    rec.update(over)
    return json.dumps({k: v for k, v in rec.items() if v is not ...})


# Made-up landed files, one per verdict case.
FILES = {
    "good.json": [record("g1"), record("g2", amount=2500.0, note="x" * 3000), "", "   ", "\t\r",
                  record("g3", transfer_time=None), record("g4", dest_country="Côte d'Ivoire")],
    "truncated.json": [record("b1"), record("b2")[:-9]],
    "text_amount.json": [record("b3", amount="12 500")],
    "bad_date.json": [record("b4", transfer_date="2025-02-30")],
    "no_status.json": [record("b5", status=...)],
    "null_id.json": [record(None)],
    "array.json": ["[1, 2]"],
}


def landing_rows(files, batch0=100, when=datetime(2027, 1, 3, 6, 0)):
    rows = []
    for i, (name, lines) in enumerate(sorted(files.items())):
        for n, line in enumerate(lines, start=1):
            rows.append((batch0 + i, name, n, line, when))
    return rows


@pytest.fixture(scope="module")
def audit(spark):
    df = spark.createDataFrame(landing_rows(FILES), schemas.TRANSFER_LANDING)
    return {r["file_name"]: r for r in landing.landing_load_audit(df).collect()}


def test_good_file_is_accepted_and_blank_lines_skipped(audit):
    good = audit["good.json"]
    assert (good["status"], good["lines"], good["bad_lines"], good["loaded_rows"]) == ("accepted", 4, 0, 4)


@pytest.mark.parametrize("name", ["truncated.json", "text_amount.json", "bad_date.json",
                                  "no_status.json", "null_id.json", "array.json"])
def test_bad_files_are_refused_whole(audit, name):
    row = audit[name]
    assert row["status"] == "refused" and row["loaded_rows"] == 0 and row["bad_lines"] >= 1


def test_truncated_file_counts_only_the_bad_line(audit):
    assert (audit["truncated.json"]["lines"], audit["truncated.json"]["bad_lines"]) == (2, 1)


def test_stream_loads_each_file_once_across_a_restart(spark, scratch):
    root = f"{scratch}/landing_restart"
    plan = transfer_stream.TransferIngest(
        landing_dir=f"{root}/landing", raw_dir=f"{root}/raw", quarantine_dir=f"{root}/quarantine",
        checkpoint_dir=f"{root}/checkpoints",
    )
    first = {k: FILES[k] for k in ("good.json", "truncated.json")}
    second = {"later.json": [record("l1"), record("l2", status="FAILED")]}
    spark.createDataFrame(landing_rows(first), schemas.TRANSFER_LANDING).write.parquet(f"{plan.landing_dir}/part=1")
    transfer_stream.ingest_transfer_batches(spark, plan)
    assert transfer_stream.read_loaded(spark, plan.raw_dir).count() == 4
    # Restart with nothing new: nothing is loaded again.
    transfer_stream.ingest_transfer_batches(spark, plan)
    assert transfer_stream.read_loaded(spark, plan.raw_dir).count() == 4
    # A new file arrives; the restarted stream loads only that file.
    spark.createDataFrame(landing_rows(second, batch0=500), schemas.TRANSFER_LANDING).write.parquet(
        f"{plan.landing_dir}/part=2")
    transfer_stream.ingest_transfer_batches(spark, plan)
    loaded = transfer_stream.read_loaded(spark, plan.raw_dir)
    assert sorted(r["transfer_id"] for r in loaded.collect()) == ["g1", "g2", "g3", "g4", "l1", "l2"]
    quarantined = spark.read.parquet(plan.quarantine_dir)
    assert quarantined.where("is_bad").count() == 1 and quarantined.count() == 2

    totals_dir = f"{root}/totals"
    transfer_stream.corridor_totals_stream(spark, plan.raw_dir, totals_dir, plan.checkpoint_dir).awaitTermination()
    totals = {(r["source_country"], r["dest_country"]): r for r in newest_part(spark, totals_dir, transfer_stream.TOTALS_SCHEMA).collect()}
    assert totals[("Mali", "Senegal")]["transfers"] == 4
    assert totals[("Mali", "Côte d'Ivoire")]["transfers"] == 1

    costs_dir = f"{root}/channel_costs"
    transfer_stream.channel_costs_stream(spark, plan.raw_dir, costs_dir, plan.checkpoint_dir).awaitTermination()
    costs = {(r["channel"], r["dest_zone"]): r for r in newest_part(spark, costs_dir, transfer_stream.CHANNEL_COSTS_SCHEMA).collect()}
    # Successful card transfers to zoned countries: 1000 x 3 and 2500, fee 20
    # each (fee rates 2, 2, 2 and 0.8 percent); the misspelled country has no zone.
    carte = costs[("carte", "UEMOA")]
    assert (carte["transfers"], carte["volume"], carte["avg_fee"]) == (4, Decimal("5500.00"), 20.0)
    assert carte["avg_fee_pct"] == 1.7 and carte["channel_label"] == "Carte bancaire"
    assert costs[("carte", None)]["transfers"] == 1


def test_daily_refresh_rerun_changes_nothing(spark, small_dir):
    from fxflows.plans import build

    first = sorted(tuple(r) for r in build.daily_refresh(spark, small_dir).collect())
    kpis = spark.table("fxflows.global_kpis").first()
    again = sorted(tuple(r) for r in build.daily_refresh(spark, small_dir).collect())
    assert first == again
    assert spark.table("fxflows.global_kpis").first() == kpis
    # The landed January 2027 transfers found rates in the appended responses.
    jan = spark.table("fxflows.wide_transfers").where("date_id >= '2027-01-01' AND market_rate IS NOT NULL")
    assert jan.count() > 0


def test_rerun_epoch_keeps_committed_files(spark, scratch):
    root = f"{scratch}/epoch_rerun"
    batch = spark.createDataFrame(landing_rows({k: FILES[k] for k in ("good.json", "truncated.json")}),
                                  schemas.TRANSFER_LANDING)
    transfer_stream.load_landed_batch(batch, 7, f"{root}/raw", f"{root}/quarantine")
    files = sorted(spark.read.parquet(f"{root}/raw/ingest_epoch=7").inputFiles())
    transfer_stream.load_landed_batch(batch, 7, f"{root}/raw", f"{root}/quarantine")
    assert sorted(spark.read.parquet(f"{root}/raw/ingest_epoch=7").inputFiles()) == files
    assert spark.read.parquet(f"{root}/raw").count() == 4
