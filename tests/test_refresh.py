"""Monthly refresh of the marts, and loads that leave old contents unread."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fxflows.config import DEFAULT
from fxflows.plans import build, refresh
from fxflows.plans.pipeline import Pipeline
from fxflows.sources.tables import read_table, table_path
from fxflows.streaming import rates as rate_stream
from fxflows.streaming import transfers as transfer_stream
from fxflows.streaming.once import claimed_rows, load_once

MARTS = ["fact_transfers", "wide_transfers", "corridor_summary", "channel_costs", "fx_impact", "global_kpis", "rate_index"]


@pytest.fixture(scope="module")
def runs(spark, scratch, small_dir):
    """Three refreshes: some files landed, then the rest and all responses, then nothing."""
    data_dir, root = f"{scratch}/growing", f"{scratch}/refresh"
    for name in ("raw_transfers", "raw_rates"):
        read_table(spark, small_dir, name).write.parquet(table_path(data_dir, name))
    landed, responses = (read_table(spark, small_dir, name) for name in ("transfer_landing", "rate_payloads"))
    early = landed.agg(F.percentile_approx("landed_at", 0.3)).first()[0]
    landed.where(F.col("landed_at") <= early).write.parquet(table_path(data_dir, "transfer_landing"))
    responses.limit(0).write.parquet(table_path(data_dir, "rate_payloads"))

    def run():
        report = {r.month: r for r in refresh.refresh_marts(spark, data_dir, root, namespace="refreshed").collect()}
        files = spark.read.parquet(f"{root}/marts/wide_transfers").select("sent_month", F.input_file_name().alias("file")).distinct()
        return report, {m: {r.file for r in files.where(F.col("sent_month").eqNullSafe(F.lit(m))).collect()} for m in report}

    first = run()
    landed.where(F.col("landed_at") > early).write.mode("append").parquet(table_path(data_dir, "transfer_landing"))
    responses.write.mode("append").parquet(table_path(data_dir, "rate_payloads"))
    return data_dir, root, first, run(), run()


def test_only_changed_months_are_written_again(runs):
    _, _, (_, old), (report, new), _ = runs
    kept = [m for m, r in report.items() if not r.rewritten]
    changed = [m for m, r in report.items() if r.rewritten]
    assert kept and changed
    assert all(old[m] == new[m] and report[m].rows_before == report[m].rows_after for m in kept)
    assert all(not old.get(m, set()) & new[m] for m in changed)


def test_a_run_with_nothing_new_writes_no_month(runs):
    *_, (report, new), (again, same) = runs
    assert new == same
    assert not any(r.rewritten for r in again.values())
    assert {m: r.rows_after for m, r in report.items()} == {m: r.rows_before for m, r in again.items()}


def test_marts_equal_those_of_a_full_rebuild(spark, runs):
    data_dir, root = runs[:2]
    transfers, rates = build.ingest_plans(data_dir, root)
    grown = Pipeline(
        spark, raw_transfers=read_table(spark, data_dir, "raw_transfers").unionByName(transfer_stream.read_loaded(spark, transfers.raw_dir)),
        raw_rates=read_table(spark, data_dir, "raw_rates").unionByName(rate_stream.read_appended(spark, rates.raw_dir)),
    )
    rebuilt = build.publish_marts(grown, "rebuilt")
    for name in MARTS:
        current = spark.table(f"refreshed.{name}")
        assert current.columns == rebuilt[name].columns
        assert current.exceptAll(rebuilt[name]).isEmpty() and rebuilt[name].exceptAll(current).isEmpty(), name


def test_a_month_is_stored_by_the_tasks_that_hold_it(spark, scratch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    month = F.add_months(F.lit("2024-01-01"), (F.col("id") % 30).cast("int"))
    rows = spark.range(0, 900, 1, 3).select("id", F.spark_partition_id().alias("task"), month.alias("sent_month"))
    stored = refresh.MonthlyMarts(spark, f"{scratch}/side_by_side", DEFAULT)._rewrite(rows, "numbers")
    writer = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("int")
    assert sorted(tuple(r) for r in stored.select("task", writer).distinct().collect()) == [(0, 0), (1, 1), (2, 2)]
    assert stored.count() == 900 and stored.select("sent_month").distinct().count() == 30
    assert spark.conf.get(setting, None) == before


def test_rates_change_only_months_with_transfers_at_them(spark):
    def table(rows, ddl):
        return spark.createDataFrame(rows, ddl).withColumn("rate_date", F.to_date("rate_date"))

    ddl = "rate_date string, quote_currency string, rate int"
    old = table([("2026-01-05", "NGN", 1), ("2026-02-05", "NGN", 1)], ddl)
    new = table([("2026-01-05", "NGN", 2), ("2026-02-05", "NGN", 1), ("2026-03-05", "NGN", 1), ("2026-04-05", "GHS", 1)], ddl)
    wide = spark.createDataFrame([("2026-01-05", "NGN"), ("2026-02-05", "NGN"), ("2026-03-06", "NGN"), ("2026-04-05", "NGN")], "day string, dest_currency string")
    wide = wide.select(F.to_date("day").alias("date_id"), "dest_currency", F.trunc(F.to_date("day"), "month").alias("sent_month"))
    none = spark.createDataFrame([], refresh.build.jobs.CLEAN_TRANSFERS)
    assert [str(m) for m in refresh.changed_months(wide, none, old, new)] == ["2026-01-01"]


def test_contents_loaded_before_are_not_read_again(spark, scratch):
    folder = f"{scratch}/arrivals"
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")  # the form with statistics
    ddl = "name string, line string, at timestamp"
    old = spark.createDataFrame([(f"old-{i % 9}", "x" * 50, datetime(2026, 1, 1, i % 24)) for i in range(5000)], ddl)
    old.coalesce(1).write.parquet(folder)
    loaded = []

    def load(rows, epoch):
        loaded.append((epoch, rows.count()))

    load_once(spark, spark.read.parquet(folder), "name", "at", f"{scratch}/arrivals-ledger", load)
    spark.createDataFrame([("new", "y", datetime(2026, 2, 1))] * 3 + [("old-1", "late", datetime(2026, 2, 1))], ddl).coalesce(1).write.mode("append").parquet(folder)
    load_once(spark, spark.read.parquet(folder), "name", "at", f"{scratch}/arrivals-ledger", load)
    load_once(spark, spark.read.parquet(folder), "name", "at", f"{scratch}/arrivals-ledger", load)
    assert loaded == [(0, 5000), (1, 3)]

    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows what each scan gave out
    try:
        claim = spark.read.parquet(f"{scratch}/arrivals-ledger/claimed/epoch=1")
        rows = claimed_rows(spark.read.parquet(folder), claim, "name", "at")
        assert len(rows.collect()) == 3
        leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
        scans = [leaves.apply(i) for i in range(leaves.size())]
        read = [s.metrics().apply("numOutputRows").value() for s in scans if "line" in s.toString()]
        assert read == [4]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
