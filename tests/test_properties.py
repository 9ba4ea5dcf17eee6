"""Laws that hold for any input, checked on generated tables (made up by
Hypothesis for the test)."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fxflows import schemas
from fxflows.operators import marts, rates
from fxflows.plans.pipeline import Pipeline

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

rate_rows = st.lists(
    st.tuples(
        st.integers(0, 6),
        st.sampled_from(["EUR", "eur"]),
        st.sampled_from(["NGN", "ngn", "GHS", "USD", "XOF"]),
        st.one_of(st.none(), st.decimals(min_value=Decimal("0.5"), max_value=Decimal("2000"), places=4)),
        st.integers(0, 3),
    ),
    min_size=1, max_size=25,
)

transfer_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "d", None]),
        st.integers(0, 6),
        st.sampled_from(["Senegal", "Mali", "Nigeria", "Ghana", "ghana", None]),
        st.sampled_from(["NGN", "ngn", "GHS", "XOF", "EUR", "NGN ", None]),
        st.sampled_from(["carte", "mobile_money", "wallet", None]),
        st.one_of(st.none(), st.integers(0, 500000)),
        st.integers(0, 20000),
        st.sampled_from(["SUCCESS", "FAILED", "PENDING", "success", None]),
    ),
    min_size=1, max_size=25,
)


def raw_rates_df(spark, rows):
    base = datetime(2024, 1, 10, 7, 0)
    # XOF rows carry the peg, as the feed loader writes them.
    data = [
        (date(2024, 1, 1) + timedelta(days=d), b, q, Decimal("655.957") if q == "XOF" else r, base + timedelta(hours=h))
        for d, b, q, r, h in rows
    ]
    return spark.createDataFrame(data, schemas.RAW_RATES)


def raw_transfers_df(spark, rows):
    data = [
        (tid, date(2024, 1, 1) + timedelta(days=d), None, "Senegal", dst, "XOF", cur, ch,
         None if amt is None else Decimal(amt), Decimal(fee), status, 1, datetime(2024, 1, 9))
        for tid, d, dst, cur, ch, amt, fee, status in rows
    ]
    return spark.createDataFrame(data, schemas.RAW_TRANSFERS)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(rate_rows)
def test_replaying_a_fetch_changes_nothing(spark, rows):
    raw = raw_rates_df(spark, rows)
    once = rows_of(Pipeline(spark, raw_rates=raw).latest_rates)
    twice = rows_of(Pipeline(spark, raw_rates=raw.unionByName(raw)).latest_rates)
    assert once == twice
    keys = [(r[0], r[1]) for r in once]
    assert len(keys) == len(set(keys))


@SETTINGS
@given(rate_rows)
def test_each_index_starts_at_100(spark, rows):
    latest = Pipeline(spark, raw_rates=raw_rates_df(spark, rows)).latest_rates
    index = rates.rate_index(latest, spark).collect()
    first = {}
    for r in sorted(index, key=lambda r: r["date_id"]):
        first.setdefault(r["quote_currency"], r)
    assert all(r["index_100"] == 100.0 for r in first.values())
    assert all(r["index_100"] == 100.0 for r in index if r["quote_currency"] == "XOF")


@SETTINGS
@given(transfer_rows, rate_rows)
def test_joins_keep_rows_and_marts_reconcile(spark, trows, rrows):
    p = Pipeline(spark, raw_transfers=raw_transfers_df(spark, trows), raw_rates=raw_rates_df(spark, rrows))
    clean = p.clean_transfers.count()
    assert p.rated_transfers.count() == clean
    assert p.wide_transfers.count() == clean
    kpis = marts.global_kpis(p.wide_transfers).first()
    corridor_volume = sum((r["volume"] for r in marts.corridor_summary(p.wide_transfers).collect()
                           if r["volume"] is not None), Decimal(0))
    channel_volume = sum((r["volume"] for r in marts.channel_costs(p.wide_transfers).collect()
                          if r["volume"] is not None), Decimal(0))
    assert corridor_volume == channel_volume == (kpis["volume"] or Decimal(0))
    assert kpis["total_transfers"] == clean
    assert marts.corridor_count(p.clean_transfers).first()["corridors"] == kpis["corridors"]
    success = marts.corridor_success_rates(p.wide_transfers).collect()
    assert all(r["successful"] + r["failed"] + r["pending"] + r["other"] == r["transfers"] for r in success)
