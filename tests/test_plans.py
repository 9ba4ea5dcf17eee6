"""Physical plans: no Python in the hot path, no shuffle of transfers before
the marts aggregate them, and filters pushed into the scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from fxflows.operators import marts, quality
from fxflows.plans.pipeline import Pipeline
from fxflows.sources import landing
from fxflows.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def pipe(spark, small_dir):
    return Pipeline(spark, small_dir)


def test_wide_table_does_not_shuffle_transfers(pipe):
    text = plan_text(pipe.wide_transfers)
    assert "BroadcastHashJoin" in text
    # The only exchange is the small rate deduplication below the broadcast.
    shuffles = [line for line in text.splitlines() if re.fullmatch(r"\(\d+\) Exchange\s*", line)]
    assert len(shuffles) <= 1
    assert "SortMergeJoin" not in text


@pytest.mark.parametrize("build", [marts.fx_impact, marts.corridor_summary, marts.global_kpis,
                                   marts.channel_costs, marts.monthly_kpis])
def test_marts_use_no_python_and_aggregate_partially(pipe, build):
    text = plan_text(build(pipe.wide_transfers))
    assert "Python" not in text and "ArrowEval" not in text
    assert "HashAggregate" in text or "ObjectHashAggregate" in text


def test_filters_reach_the_parquet_scan(pipe):
    text = plan_text(marts.fx_impact(pipe.wide_transfers))
    assert "PushedFilters: [IsNotNull(status)" in text or "EqualTo(status,SUCCESS)" in text


def test_only_needed_columns_are_read(spark, small_dir):
    text = plan_text(marts.corridor_count(Pipeline(spark, small_dir).clean_transfers))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("amount" not in s and "transfer_time" not in s for s in schemas)


def test_rate_join_beyond_the_broadcast_limit_gives_the_same_rows(spark, small_dir):
    def rows():
        rated = Pipeline(spark, small_dir).rated_transfers
        return "SortMergeJoin" in plan_text(rated), sorted(map(str, rated.collect()))

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    broadcast = rows()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = rows()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert (broadcast[0], shuffled[0]) == (False, True)
    assert broadcast[1] == shuffled[1]


def shuffled_columns(df) -> list[str]:
    """What each shuffle of the plan takes in."""
    details = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", plan_text(df))
    assert details
    return details


def test_landing_reports_shuffle_no_line_text(spark, small_dir):
    landed = read_table(spark, small_dir, "transfer_landing")
    raw = read_table(spark, small_dir, "raw_transfers")
    for report in (landing.landing_load_audit(landed), landing.redelivered_batches(landed, raw)):
        assert not any(re.search(r"\bline#|first\(line\b", columns) for columns in shuffled_columns(report))


def test_repeated_ids_take_one_shuffle(spark, small_dir):
    assert len(shuffled_columns(quality.duplicate_transfer_ids(read_table(spark, small_dir, "raw_transfers")))) == 1
