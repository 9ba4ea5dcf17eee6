"""Hand-computed figures on the golden fixture."""

from __future__ import annotations

from decimal import Decimal

import pytest

import golden
from fxflows.operators import marts, rates
from fxflows.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def pipe(spark):
    p = Pipeline(spark, raw_transfers=golden.raw_transfers(spark), raw_rates=golden.raw_rates(spark))
    p.wide_transfers.cache()
    return p


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_latest_rates_keeps_one_row_per_day_and_currency(pipe):
    rows = by(pipe.latest_rates.collect(), "quote_currency", "rate_date")
    assert len(rows) == 8
    assert rows[("NGN", golden.d(1))]["rate"] == Decimal("1010")
    # A newer NULL rate never hides an older value; the lower-case code counts.
    assert rows[("NGN", golden.d(2))]["rate"] == Decimal("1515")


def test_rate_index_starts_each_currency_at_100(spark, pipe):
    idx = by(rates.rate_index(pipe.latest_rates, spark).collect(), "quote_currency", "date_id")
    assert len(idx) == 7
    assert idx[("NGN", golden.d(1))]["index_100"] == 100.0
    assert idx[("NGN", golden.d(2))]["index_100"] == 150.0
    assert idx[("GHS", golden.d(3))]["index_100"] == 110.0
    assert all(r["index_100"] == 100.0 for k, r in idx.items() if k[0] == "XOF")
    assert ("USD", golden.d(1)) not in idx


def test_wide_measures(pipe):
    wide = by(pipe.wide_transfers.collect(), "transfer_id")
    assert len(wide) == 7
    assert wide[("t1",)]["fee_pct"] == 2.0
    assert wide[("t1",)]["margin"] == Decimal("0")
    assert wide[("t1",)]["received_amount"] == pytest.approx(150894.037261930, abs=1e-6)
    assert wide[("t2",)]["received_amount"] == pytest.approx(110860.925335110, abs=1e-6)
    assert wide[("t3",)]["received_amount"] == pytest.approx(19700.000000151, abs=1e-6)
    assert wide[("t3",)]["margin"] == Decimal("-100")
    # Day 2 has no GHS quote: no rate, no conversion.
    assert wide[("t4",)]["market_rate"] is None and wide[("t4",)]["received_amount"] is None
    assert wide[("t6",)]["fee_pct"] is None
    assert wide[("t5",)]["received_amount"] == pytest.approx(850.208169139, abs=1e-6)
    assert wide[("t2",)]["dest_currency"] == "NGN"


def test_corridor_summary(pipe):
    rows = by(marts.corridor_summary(pipe.wide_transfers).collect(), "source_country", "dest_country")
    assert len(rows) == 4
    r = rows[("Senegal", "Nigeria")]
    assert (r["transfers"], r["volume"], r["net_volume"], r["fees"], r["avg_amount"], r["avg_fee_pct"]) == (
        2, Decimal("150000"), Decimal("146000"), Decimal("4000"), 75000.0, 3.0)
    assert rows[("Mali", "Mali")]["avg_fee_pct"] is None
    assert rows[("Togo", "Ghana")]["transfers"] == 1


def test_channel_costs(pipe):
    rows = by(marts.channel_costs(pipe.wide_transfers).collect(), "channel")
    carte = rows[("carte",)]
    assert (carte["transfers"], carte["volume"], carte["avg_fee_pct"], carte["avg_fee"], carte["avg_margin"]) == (
        2, Decimal("20000"), 1.5, 150.0, -50.0)
    mm = rows[("mobile_money",)]
    assert (mm["avg_fee_pct"], mm["avg_fee"], mm["avg_margin"]) == (3.0, 2000.0, 500.0)


def test_fx_impact(pipe):
    rows = by(marts.fx_impact(pipe.wide_transfers).collect(), "dest_currency")
    assert set(rows) == {("NGN",), ("XOF",)}
    ngn = rows[("NGN",)]
    assert (ngn["transfers"], ngn["received_worst"], ngn["received_mean"], ngn["received_best"], ngn["spread_pct"]) == (
        2, 153974.0, 192467.0, 230960.0, 50.0)
    xof = rows[("XOF",)]
    assert (xof["transfers"], xof["received_mean"], xof["spread_pct"]) == (1, 100000.0, 0.0)


def test_global_kpis_rounds_the_tie_up(pipe):
    row = marts.global_kpis(pipe.wide_transfers).first()
    assert (row["total_transfers"], row["successful_transfers"], row["success_pct"]) == (7, 5, 71.4)
    assert (row["volume"], row["fees"]) == (Decimal("200000"), Decimal("5200"))
    assert row["avg_fee_pct"] == 2.63
    assert row["corridors"] == 4
    assert row["exposed_volume_pct"] == 90.0


def test_corridor_count_matches_kpis(pipe):
    assert marts.corridor_count(pipe.clean_transfers).first()["corridors"] == 4
