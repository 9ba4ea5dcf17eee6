"""Loads that do not depend on how a table is stored, and published tables that
stay readable."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fxflows.functions import money
from fxflows.operators import quality, timeliness
from fxflows.plans import build, jobs, load_jobs
from fxflows.session import refuse_local_folder
from fxflows.sources.tables import read_table
from fxflows.streaming import transfers as stream


def _plan(root: str) -> stream.TransferIngest:
    return stream.TransferIngest(f"{root}/landing", f"{root}/raw", f"{root}/quarantine", f"{root}/ledger")


def test_parts_of_the_landing_table_do_not_matter(spark, scratch, small_dir):
    landed = read_table(spark, small_dir, "transfer_landing")
    counts = []
    for parts in (1, 4, 40):
        plan = _plan(f"{scratch}/parts-{parts}")
        landed.repartition(parts, "line_no").write.parquet(plan.landing_dir)
        stream.ingest_transfer_batches(spark, plan)
        counts.append(stream.read_loaded(spark, plan.raw_dir).count())
    assert len(set(counts)) == 1 and counts[0] == load_jobs.ingest_transfer_batches(spark, small_dir).count()


def test_a_larger_table_at_the_same_place_adds_only_new_files(spark, scratch, small_dir):
    landed, plan = read_table(spark, small_dir, "transfer_landing"), _plan(f"{scratch}/replaced")
    some = [r[0] for r in landed.select("file_name").distinct().orderBy("file_name").limit(5).collect()]
    landed.where(F.col("file_name").isin(some)).write.parquet(plan.landing_dir)
    stream.ingest_transfer_batches(spark, plan)
    landed.write.mode("overwrite").parquet(plan.landing_dir)
    stream.ingest_transfer_batches(spark, plan)
    stream.ingest_transfer_batches(spark, plan)
    assert stream.read_loaded(spark, plan.raw_dir).count() == load_jobs.ingest_transfer_batches(spark, small_dir).count()


def test_a_result_outlives_later_builds(spark, small_dir, odd_dir):
    first = jobs.global_kpis(spark, small_dir)
    rows = first.collect()
    jobs.global_kpis(spark, odd_dir)
    build.build_marts(spark, small_dir)
    assert first.collect() == rows


def test_publishing_jobs_run_side_by_side(spark, small_dir):
    tasks = [build.quality_report, jobs.global_kpis, jobs.fx_impact, build.build_marts]
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda job: job(spark, small_dir).count(), tasks))
    assert results[0] == 33 and results[1] == 1


@pytest.mark.parametrize("part, whole, expected", [
    (214_355, 300_007, 71.4), (1, 2000, 0.1), (1, 2001, 0.0), (-1, 2000, -0.1), (0, 5, 0.0), (5, 0, None), (None, 5, None),
    (7_149_999_999_999, 10_000_000_000_000, 71.5), (7_144_999_999_999, 10_000_000_000_000, 71.4),
])
def test_percentages_are_rounded_once(spark, part, whole, expected):
    row = spark.createDataFrame([(part, whole)], "part bigint, whole bigint")
    assert row.select(money.ratio_pct(F.col("part"), F.col("whole"), 1)).first()[0] == expected


@pytest.mark.parametrize("broken", ["fact_transfers", "wide_transfers"])
def test_a_repeated_id_in_one_table_is_reported_there(spark, small_dir, broken):
    from fxflows.plans.pipeline import Pipeline

    pipeline = Pipeline(spark, small_dir)
    tables = dict(build.publish_marts(pipeline), latest_rates=pipeline.latest_rates, clean_transfers=pipeline.clean_transfers)
    once = tables[broken].dropDuplicates(["transfer_id"])
    last = once.orderBy("transfer_id").limit(2).collect()
    again = spark.createDataFrame([last[0]], once.schema)
    tables |= {n: tables[n].dropDuplicates(["transfer_id"]) for n in ("clean_transfers", "fact_transfers", "wide_transfers")}
    tables[broken] = once.where(F.col("transfer_id") != last[1]["transfer_id"]).unionByName(again)
    found = {r.model: r.failures for r in quality.quality_report(spark, tables).where("check = 'unique'").collect()}
    assert [m for m, n in found.items() if n] == [broken] and found[broken] == 1


def test_pending_counts_to_the_first_final_load(spark):
    def rows(name, *loads):
        return [(name, status, datetime(2027, 1, 1) + timedelta(hours=h)) for h, status in loads]

    data = [
        *rows("a", (1, "PENDING"), (3, "SUCCESS"), (9, "SUCCESS")),
        *rows("b", (1, "SUCCESS"), (2, "PENDING"), (5, "SUCCESS")),
        *rows("c", (4, "PENDING"), (4, "FAILED")),
        *rows("d", (4, "PENDING")),
    ]
    found = timeliness.pending_resolution(spark.createDataFrame(data, "transfer_id string, status string, landed_at timestamp"))
    assert [tuple(r) for r in found.collect()] == [("SUCCESS", 1, 2.0, 2.0)]


def test_a_cluster_needs_a_shared_folder():
    refuse_local_folder("file:/data", "local[8]")
    refuse_local_folder("hdfs://store/data", "yarn")
    with pytest.raises(ValueError, match="shared"):
        refuse_local_folder("file:/data", "yarn")
