"""Repairs, valuations and findings on the raw transfers, on rows made up for the test."""

from __future__ import annotations

import random
import statistics
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from fxflows import schemas
from fxflows.operators import amounts, marts, quality, repair, reports, timeliness, valuation
from fxflows.plans import correction_jobs, jobs
from fxflows.plans.pipeline import Pipeline

LOADED = datetime(2026, 1, 5, 12)


def transfer(transfer_id="a", day=date(2026, 1, 2), dest="Nigeria", to="NGN", channel="carte", amount=1000, fee=10, status="SUCCESS", batch=1, landed=LOADED, time=None, source="Senegal"):
    money = [None if x is None else Decimal(x) for x in (amount, fee)]
    return (transfer_id, day, time, source, dest, "XOF", to, channel, *money, status, batch, landed)


def raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_TRANSFERS)


def repaired(spark, rows):
    return {r.transfer_id: r for r in repair.usable(repair.judged_transfers(raw(spark, rows))).collect()}


def test_spellings_are_repaired(spark):
    rows = [
        transfer("case", dest="gHANA", to="ghs ", channel=" Mobile_Money", status="success"),
        transfer("accent", source="CÔTE D'IVOIRE ", dest="Côte d'Ivoire", to="xof"),
        transfer("unknown", dest="Ghana!"),
    ]
    got = repaired(spark, rows)
    assert tuple(got["case"])[4:8] == ("Ghana", "XOF", "GHS", "mobile_money") and got["case"].status == "SUCCESS"
    assert (got["accent"].source_country, got["accent"].dest_country) == ("Cote d'Ivoire", "Cote d'Ivoire")
    assert "unknown" not in got


def test_the_best_row_of_a_transfer_is_kept(spark):
    later = LOADED + timedelta(days=1)
    rows = [
        transfer("final", status="FAILED", amount=1), transfer("final", status="pending", amount=2, landed=later),
        transfer("late", amount=1, landed=later), transfer("late", amount=2),
        transfer("batch", amount=1, batch=3), transfer("batch", amount=2, batch=2),
        transfer("value", amount=1, time=None), transfer("value", amount=1, time="08:00:00"),
        transfer("bad", amount=None, landed=later), transfer("bad", amount=7),
    ]
    got = repaired(spark, rows)
    assert {k: int(r.amount) for k, r in got.items()} == {"final": 1, "late": 1, "batch": 1, "value": 1, "bad": 7}
    assert got["value"].transfer_time == "08:00:00"
    random.Random(1).shuffle(rows)
    assert repaired(spark, rows + rows) == got


def test_unusable_rows_name_the_columns_at_fault(spark):
    rows = [transfer(None, fee=None), transfer("b", day=date(2029, 1, 1), status="REFUNDED"), transfer("c")]
    bad = repair.unusable(repair.judged_transfers(raw(spark, rows))).collect()
    assert {r.transfer_id: r.faults for r in bad} == {None: ["transfer_id", "fee"], "b": ["transfer_date", "status"]}


def test_checks_pass_on_repaired_transfers(spark, odd_dir):
    clean = correction_jobs.repair_transfers(spark, odd_dir)
    pipe = Pipeline(spark, odd_dir, raw_transfers=clean)
    fact = pipe.fact_transfers
    assert clean.count() > 0
    for table in (pipe.clean_transfers, fact):
        assert quality.check_unique(table, "transfer_id").isEmpty()
        assert quality.check_not_null(table, "transfer_id").isEmpty()
        assert quality.unaccepted_status_values(table).isEmpty()
    assert quality.check_not_null(fact, "date_id").isEmpty()
    assert quality.orphan_fact_keys(fact, spark).isEmpty()


def test_unrated_transfers_take_the_last_earlier_rate(spark):
    rng = random.Random(4)
    start = date(2026, 1, 1)
    rates = {(c, start + timedelta(days=rng.randrange(60))): Decimal(rng.randrange(1000, 9000)) for c in ("NGN", "GHS") for _ in range(12)}
    sent = [(str(i), start + timedelta(days=rng.randrange(-5, 90)), rng.choice(["NGN", "GHS", "XXX", None])) for i in range(300)]
    sent += [("none", None, "NGN"), ("far", date(2029, 5, 1), "GHS")]
    wide = spark.createDataFrame(
        [(i, d, c, Decimal(1000), rates.get((c, d))) for i, d, c in sent],
        "transfer_id string, date_id date, dest_currency string, net_amount decimal(19,2), market_rate decimal(18,9)",
    )
    latest = spark.createDataFrame([(d, c, r) for (c, d), r in rates.items()], "rate_date date, quote_currency string, rate decimal(18,9)")
    got = {r.transfer_id: (r.rate_date, r.rate, r.age_days) for r in valuation.value_unrated_transfers(wide, latest).collect()}
    want = {}
    for i, day, currency in sent:
        if (currency, day) not in rates:
            last = max((d for c, d in rates if day and c == currency and d < day), default=None)
            want[i] = (last, rates[currency, last], (day - last).days) if last else (None, None, None)
    assert got == want
    assert valuation.value_unrated_transfers(wide, latest.limit(0)).where("rate IS NOT NULL").isEmpty()


def test_every_unrated_transfer_is_valued_once(spark, odd_dir):
    unrated = sum(r.unrated for r in jobs.transfers_without_rate(spark, odd_dir).collect())
    valued = correction_jobs.value_unrated_transfers(spark, odd_dir)
    assert valued.count() == unrated and valued.where("age_days < 1").isEmpty()


def test_best_sending_day_within_the_range(spark):
    day = date(2026, 1, 1)
    quotes = [("NGN", day, 10), ("NGN", day + timedelta(days=7), 12), ("NGN", day + timedelta(days=8), 99), ("XOF", day, 1)]
    latest = spark.createDataFrame([(c, d, Decimal(r)) for c, d, r in quotes], "quote_currency string, rate_date date, rate decimal(18,9)")
    rows = [("S", "N", "NGN", day, 100, 10, "SUCCESS"), ("S", "N", "NGN", day + timedelta(days=8), 100, 99, "SUCCESS"), (None, "S", "XOF", day, 50, 1, "SUCCESS"), ("S", "N", "NGN", day, 1, 10, "FAILED")]
    wide = spark.createDataFrame(
        [(s, d, c, x, Decimal(n), Decimal(r), t) for s, d, c, x, n, r, t in rows],
        "source_country string, dest_country string, dest_currency string, date_id date, net_amount decimal(19,2), market_rate decimal(18,9), status string",
    )
    got = {r.dest_currency: r for r in valuation.sending_day_cost(wide, latest).collect()}
    ngn, xof = got["NGN"], got["XOF"]
    assert (ngn.transfers, ngn.better_later) == (2, 1)
    assert ngn.received == pytest.approx((1000 + 9900) / 655.957) and ngn.best_received == pytest.approx((1200 + 9900) / 655.957)
    assert ngn.forgone_pct == pytest.approx(200 / 10900 * 100)
    assert (xof.source_country, xof.better_later, xof.forgone_pct) == (None, 0, 0.0)


@pytest.mark.parametrize("sent", [[5], [5, 9], [1, 2, 2, 700_000], [3] * 9 + [4] * 9, list(range(1, 5001))])
def test_median_is_exact(spark, sent):
    df = spark.createDataFrame([(Decimal(a),) for a in [*sent, 0, -4]] + [(None,)], "amount decimal(18,2)")
    assert amounts.median_amount(df) == Decimal(str(statistics.median(sent)))


def test_first_reason_is_given(spark):
    rows = [transfer(str(i), amount=10, fee=1) for i in range(9)] + [
        transfer("zero", amount=0, fee=5), transfer("huge", amount=1001, fee=2000), transfer("edge", amount=1000, fee=1),
        transfer("fee", amount=10, fee=11), transfer("back", amount=None, fee=-1), transfer(None, amount=0), transfer("fee", amount=10, fee=11),
    ]
    got = sorted((r.transfer_id, r.reason, r.times_typical) for r in amounts.suspect_amounts(raw(spark, rows)).collect())
    fee = ("fee", "fee_out_of_range", 1.0)
    assert got == [("back", "fee_out_of_range", None), fee, fee, ("huge", "too_large", 100.1), ("zero", "not_positive", 0.0)]
    assert amounts.suspect_amounts(raw(spark, [transfer(amount=None, fee=None)])).isEmpty()


def test_months_are_restated_as_rows_are_loaded(spark):
    jan, feb = date(2026, 1, 9), date(2026, 2, 9)
    rows = [
        transfer(day=jan, amount=10, landed=datetime(2026, 1, 31, 23)), transfer(day=jan, amount=5, landed=datetime(2026, 4, 1)),
        transfer(day=feb, amount=None, landed=datetime(2026, 3, 1)), transfer(day=feb, amount=7, landed=datetime(2026, 4, 30)),
        transfer(day=feb, status="PENDING", landed=datetime(2026, 5, 2)),
    ]
    got = sorted(tuple(r) for r in timeliness.month_restatements(raw(spark, rows)).collect())
    m1, m2, ends = date(2026, 1, 1), date(2026, 2, 1), [date(2026, m, d) for m, d in ((1, 31), (2, 28), (3, 31), (4, 30), (5, 31))]
    assert got == [
        (m1, ends[0], 1, 10, None), (m1, ends[1], 1, 10, 0), (m1, ends[2], 1, 10, 0), (m1, ends[3], 2, 15, 5), (m1, ends[4], 2, 15, 0),
        (m2, ends[2], 1, None, None), (m2, ends[3], 2, 7, None), (m2, ends[4], 2, 7, 0),
    ]


def test_last_reports_add_up_to_the_total_volume(spark, odd_dir):
    said = correction_jobs.month_restatements(spark, odd_dir)
    last = said.agg({"known_at": "max"}).first()[0]
    volume = marts.global_kpis(Pipeline(spark, odd_dir).wide_transfers).first().volume
    assert said.where(said.known_at == last).agg({"volume": "sum"}).first()[0] == volume


def test_unknown_volumes_rank_last(spark):
    rows = [("Mali", "a", None), ("Togo", "a", Decimal(5)), ("Benin", "a", Decimal(9))]
    ranked = reports.destination_volume(spark.createDataFrame(rows, "dest_country string, corridor_type string, volume decimal(28,2)"))
    assert {r.dest_country: r.volume_rank for r in ranked.collect()} == {"Togo": 1, "Benin": 2, "Mali": 3}
