"""Figures worked out by hand for reports on rates, landed batches and months.

The golden fixture gives the transfers and rates; other rows are made up here.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

import golden
from fxflows import schemas
from fxflows.operators import marts, rates, reports
from fxflows.plans.pipeline import Pipeline
from fxflows.sources import landing


@pytest.fixture(scope="module")
def pipe(spark):
    return Pipeline(spark, raw_transfers=golden.raw_transfers(spark), raw_rates=golden.raw_rates(spark))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_rate_gaps_are_the_days_between_first_and_last_quote(spark, pipe):
    assert rows(rates.rate_gaps(pipe.latest_rates)) == [("GHS", golden.d(2), False)]
    # From a Friday to the next Tuesday, with the Monday quoted.
    week = spark.createDataFrame([("NGN", date(2024, 1, d)) for d in (5, 8, 9)], "quote_currency string, rate_date date")
    assert rows(rates.rate_gaps(week)) == [("NGN", date(2024, 1, 6), True), ("NGN", date(2024, 1, 7), True)]


def test_rate_revisions_ignore_repeats_and_nulls(spark, pipe):
    revised = (golden.d(1), "NGN", 2, 2, Decimal("1000"), Decimal("1010"), Decimal("1010"))
    assert rows(rates.rate_revisions(pipe.raw_rates, pipe.latest_rates)) == [revised]
    twice = pipe.raw_rates.union(pipe.raw_rates)
    assert rows(rates.rate_revisions(twice, pipe.latest_rates)) == [revised]


def test_transfers_without_rate(spark, pipe):
    assert rows(marts.transfers_without_rate(pipe.rated_transfers)) == [("GHS", 2, 1, 0), ("NGN", 2, 0, 0), ("XOF", 3, 0, 0)]
    # Saturday, Monday, and no day at all, for a currency that is not known.
    days = [(None, date(2024, 1, 6), None), (None, date(2024, 1, 8), None), (None, None, None)]
    rated = spark.createDataFrame(days, "dest_currency string, transfer_date date, market_rate decimal(18,9)")
    assert rows(marts.transfers_without_rate(rated)) == [(None, 3, 3, 1)]


def test_monthly_and_headline_figures(pipe):
    month = marts.monthly_kpis(pipe.wide_transfers).collect()
    assert len(month) == 1
    # 5 of 7 succeeded; fee rates 2, 4, 1.5 and 3 have the mean 2.625, a tie; 180,000 of 200,000 left the zone.
    assert month[0].asDict() == {
        "year": 2024, "month": 1, "total_transfers": 7, "successful_transfers": 5, "success_pct": 71.4,
        "volume": Decimal("200000.00"), "fees": Decimal("5200.00"), "avg_fee_pct": 2.63, "exposed_volume_pct": 90.0,
    }
    assert rows(reports.headline_kpis(marts.global_kpis(pipe.wide_transfers))) == [("7", "71.4 %", "2.63 %", "90.0 %")]


def test_destinations_rank_from_the_smallest_and_ties_share_a_rank(spark, pipe):
    ranked = reports.destination_volume(marts.corridor_summary(pipe.wide_transfers)).collect()
    assert {r.dest_country: (int(r.volume), r.volume_rank) for r in ranked} == {
        "Mali": (0, 1), "Senegal": (20000, 2), "Ghana": (30000, 3), "Nigeria": (150000, 4),
    }
    # Two corridors into A; B ties with it; a destination without a name is left out.
    corridors = [("A", "x", 2), ("A", "x", 3), ("B", "x", 5), ("C", "x", 9), (None, "x", 1)]
    table = spark.createDataFrame(corridors, "dest_country string, corridor_type string, volume int")
    assert {r.dest_country: r.volume_rank for r in reports.destination_volume(table).collect()} == {"A": 1, "B": 1, "C": 3}


def test_redelivered_batches(spark):
    when = datetime(2027, 1, 3, 6)
    lines = [
        (1, "one.json", 1, "{}", when), (1, "one.json", 2, " \t", when),  # already in the raw table
        (2, "two.json", 1, "{}", when), (2, "two-retry.json", 1, "{}", when), (2, "two-retry.json", 1, "{}", when),
        (3, "three.json", 1, "{}", when),  # delivered once
    ]
    raw = spark.createDataFrame([(1,), (1,), (7,)], "batch_id bigint")
    found = landing.redelivered_batches(spark.createDataFrame(lines, schemas.TRANSFER_LANDING), raw)
    assert rows(found) == [(1, 1, True, 2, 1), (2, 2, False, 0, 2)]
