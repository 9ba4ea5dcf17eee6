"""Channel effects, volatility, forecasts, simulated transfers and the watch list,
on rows made up for the test."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from fxflows import schemas
from fxflows.operators import channel_effects, forecast, rates, simulation
from fxflows.plans import load_jobs
from fxflows.streaming import watch_list

START = date(2026, 1, 1)
WIDE = "channel string, source_country string, dest_country string, status string, fee_pct decimal(38,16)"


def channel_costs(spark, rows):
    df = spark.createDataFrame([(c, s, d, "SUCCESS", None if f is None else Decimal(f)) for c, s, d, f in rows], WIDE)
    return {r.channel: r for r in channel_effects.adjusted_channel_costs(df, spark).collect()}


def test_channel_effects_are_those_of_least_squares(spark):
    rng = random.Random(3)
    channels, corridors = ["mobile_money", "carte", "cash_pickup"], [("S", "N"), ("S", "G"), ("M", "N"), ("M", "T")]
    rows = [(c, *k, rng.randrange(100, 900)) for c, k in ((rng.choice(channels), rng.choice(corridors[i % 4:])) for i in range(200))]
    columns = [*channels[1:], *corridors]
    design = np.array([[float(x in (c, (s, d))) for x in columns] for c, s, d, _ in rows])
    want = np.linalg.lstsq(design, np.array([float(r[3]) for r in rows]), rcond=None)[0]
    got = channel_costs(spark, rows)
    assert [got[c].adjusted_extra_pct for c in channels] == pytest.approx([0.0, want[0], want[1]])
    means = {c: statistics.mean(r[3] for r in rows if r[0] == c) for c in channels}
    assert got["carte"].extra_pct == pytest.approx(means["carte"] - means["mobile_money"])
    dearer = channel_costs(spark, [(c, s, d, f + 50 * (d == "N")) for c, s, d, f in rows])
    assert dearer["carte"].adjusted_extra_pct == pytest.approx(want[0])


def test_channels_without_a_common_corridor_are_not_compared(spark):
    rows = [("mobile_money", "S", "N", 1), ("carte", "S", "G", 5), ("carte", None, "N", 9), ("bank", "S", "G", 7), (None, "S", "N", 2)]
    got = channel_costs(spark, rows)
    assert {c: (r.transfers, r.extra_pct, r.adjusted_extra_pct) for c, r in got.items()} == {
        "mobile_money": (1, 0.0, 0.0), "carte": (1, 4.0, None), "bank": (1, 6.0, None),
    }
    assert channel_costs(spark, [("carte", "S", "N", 1)])["carte"].extra_pct is None
    assert channel_costs(spark, [("carte", "S", "N", None)]) == {}


def test_volatility_covers_the_last_thirty_days(spark):
    quotes = [(0, 100), (1, 110), (2, 99), (31, 198), (32, 0), (40, 5)]
    rows = [(START + timedelta(days=d), "NGN", Decimal(r)) for d, r in quotes] + [(START + timedelta(days=d), "XOF", Decimal("655.957")) for d in range(4)]
    latest = spark.createDataFrame(rows, "rate_date date, quote_currency string, rate decimal(18,9)")
    out = rates.rate_volatility(latest).orderBy("date_id").collect()
    got = [((r.date_id - START).days, r.change_pct, r.volatility_pct) for r in out if r.quote_currency == "NGN"]
    changes = [10.0, -10.0, 100.0, -100.0]
    want = [
        (0, None, None), (1, 10.0, None), (2, -10.0, statistics.stdev(changes[:2])), (31, 100.0, statistics.stdev(changes[1:3])),
        (32, -100.0, statistics.stdev(changes[2:])), (40, None, statistics.stdev(changes[2:])),
    ]
    assert [x[0] for x in got] == [x[0] for x in want]
    for a, b in zip(got, want):
        assert a[1:] == (pytest.approx(b[1]), pytest.approx(b[2]))
    assert {r.change_pct for r in out if r.quote_currency == "XOF"} == {None, 0.0}


def test_forecast_follows_level_and_weekday(spark):
    monday = date(2026, 1, 5)
    rows = []
    for i in range(12 * 7):
        day, busy = monday + timedelta(days=i), i % 7 < 5
        rows += [("S", "N", day, 200.0 if busy else 25.0), ("S", "G", day, 100.0 if busy else 12.5)]
    rows.append(("S", "T", monday, 1e9))
    daily = spark.createDataFrame(rows, "source_country string, dest_country string, transfer_date date, volume double")
    last = monday + timedelta(days=12 * 7 - 1)
    got = forecast.forecast_with_past_error(daily, last, days_ahead=14, weeks=8).collect()
    assert {r.dest_country for r in got} == {"N", "G"} and len(got) == 28
    for r in got:
        size = 1.0 if r.dest_country == "N" else 0.5
        assert r.expected_volume == pytest.approx(size * (200 if r.day.weekday() < 5 else 25))
        assert r.high_volume == pytest.approx(size * 200) and r.past_error_pct == pytest.approx(0, abs=1e-9)


def test_simulated_transfers_follow_the_calibration(spark):
    n = 40_000
    days = spark.createDataFrame([(START + timedelta(days=i),) for i in range(10)], "rate_date date")
    weights = spark.createDataFrame([("Nigeria", 0.75), ("Mali", 0.25)], "country string, weight double")
    costs = spark.createDataFrame([("Nigeria", 0.08)], "country string, cost double")
    df = simulation.simulate_transfers(spark, n, days, weights, costs).persist()
    rows = df.collect()
    assert len({r.transfer_id for r in rows}) == n and not any(v is None for r in rows for v in r)

    def share(test):
        return sum(map(test, rows)) / n

    for column, shares in [
        ("source_country", simulation.SOURCE_SHARES), ("channel", simulation.CHANNEL_SHARES), ("status", simulation.STATUS_SHARES),
        ("dest_country", [("Nigeria", 0.75), ("Mali", 0.25)]), ("transfer_date", [(START + timedelta(days=i), 0.1) for i in range(10)]),
    ]:
        for label, want in shares:
            assert share(lambda r: r[column] == label) == pytest.approx(want, abs=2 / math.sqrt(n))
    logs = [math.log(r.amount) for r in rows]
    assert statistics.mean(logs) == pytest.approx(10.5, abs=4 / math.sqrt(n)) and statistics.stdev(logs) == pytest.approx(0.8, abs=4 / math.sqrt(n))
    assert all(abs(r.fee - r.amount * 0.08) <= 0.5 + 1e-6 for r in rows if r.dest_country == "Nigeria")
    assert all(0.01 * r.amount - 0.5 <= r.fee <= 0.045 * r.amount + 0.5 for r in rows if r.dest_country == "Mali")
    assert {(r.dest_country, r.dest_currency) for r in rows} == {("Nigeria", "NGN"), ("Mali", "XOF")}
    assert {r.transfer_time for r in rows} <= {f"{h:02}:{m:02}:{s:02}" for h in range(24) for m in range(60) for s in range(60)}
    again = simulation.simulate_transfers(spark, n, days.repartition(3), weights, costs)
    assert again.exceptAll(df).isEmpty()


def load(number, *rows):
    at = datetime(2026, 1, 1) + timedelta(hours=4 * number)
    return [(i, None, None, "S", d, "XOF", "NGN", "carte", Decimal(a), None, s, number, at) for i, s, d, a in rows]


def test_watch_list_across_restarts(spark, scratch):
    folder, state = f"{scratch}/arriving_transfers", f"{scratch}/watch"
    loads = [
        load(0, ("a", "PENDING", "N", 1), ("b", "PENDING", "N", 2), ("c", "PENDING", None, 3), ("c", "PENDING", "G", 1), (None, "PENDING", "N", 1)),
        load(1, ("a", "SUCCESS", "N", 1), ("b", "PENDING", "T", 9), ("d", "FAILED", "N", 4), ("d", "PENDING", "N", 4)),
        load(0, ("a", "PENDING", "N", 1)) + load(2, ("d", "PENDING", "N", 5), ("e", "pending", "N", 4), ("f", None, "N", 4)),
        load(100, ("b", "FAILED", "N", 2)),
    ]
    want = [{"a", "b", "c"}, {"b", "c"}, {"b", "c", "d"}, {"c", "d"}]
    for rows, ids in zip(loads, want):
        spark.createDataFrame(rows, schemas.RAW_TRANSFERS).write.mode("append").parquet(folder)
        for _ in range(2):
            watch_list.watch_list_stream(spark, folder, f"{state}/list", f"{state}/checkpoints").awaitTermination()
            got = {r.transfer_id: r for r in watch_list.open_transfers(spark, f"{state}/list", spark.read.parquet(folder)).collect()}
            assert got.keys() == ids
    assert (got["c"].dest_country, got["c"].amount, got["c"].waiting_hours) == ("G", 3, 400.0)
    assert got["d"].amount == 5
    kept = watch_list.newest_part(spark, f"{state}/list", watch_list.WATCHED)
    assert {r.transfer_id for r in kept.collect()} == {"b", "c", "d"}


def test_watch_list_is_stable_over_the_sample(spark, odd_dir):
    first = load_jobs.stream_open_transfers(spark, odd_dir)
    assert load_jobs.stream_open_transfers(spark, odd_dir).exceptAll(first).isEmpty()
