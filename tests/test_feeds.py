"""Feed responses: rate payloads, peg rows, backfill, indicator envelopes,
the indicator panel and the calibration built on it."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from fxflows import schemas
from fxflows.sources.tables import newest_part
from fxflows.streaming import rates as rate_stream

T0 = datetime(2027, 1, 9, 7, 0)


def body(*recs):
    return json.dumps([{"date": d, "base": "EUR", "quote": q, "rate": r} for d, q, r in recs])


# Made-up feed responses.
PAYLOADS = [
    (1, T0, "base=EUR&quotes=NGN,GHS", body(("2027-01-07", "NGN", 1600.5), ("2027-01-07", "GHS", 15.5),
                                           ("2027-01-08", "NGN", 1601))),
    (2, T0, "base=EUR&quotes=NGN", '{"message": "upstream timeout"}'),
    (3, T0, "base=EUR&quotes=NGN", body(("2027-01-08", "NGN", 1602))[:-5]),
    (4, T0, "base=EUR&quotes=NGN", "[]"),
    (5, T0, "base=EUR&quotes=NGN&from=2027-01-01&to=2027-01-31&group=month", body(("2027-01-01", "NGN", 1599))),
    (6, datetime(2027, 1, 8, 7, 0), "base=EUR&quotes=NGN&from=2027-01-01&to=2027-01-08",
     body(("2027-01-02", "NGN", 1500), ("2026-12-31", "NGN", 1400))),
    (7, datetime(2027, 1, 9, 8, 0), "base=EUR&quotes=NGN&from=2027-01-01&to=2027-01-08",
     body(("2027-01-02", "NGN", 1550), ("2027-01-05", "ngn", 1560))),
    (8, datetime(2027, 1, 9, 9, 0), "base=EUR&quotes=NGN&from=2027-01-01&to=2027-01-08",
     body(("2027-01-02", "NGN", 1560))[:-3]),
]


@pytest.fixture(scope="module")
def payloads(spark):
    return spark.createDataFrame(PAYLOADS, schemas.RATE_PAYLOADS)


def test_grouped_and_empty_responses_are_refused(payloads):
    rows, refused = rate_stream.response_rows(payloads)
    assert sorted(r["payload_id"] for r in refused.collect()) == [2, 3, 4, 5, 8]
    assert rows.where("quote_currency = 'XOF'").count() == 2 + 2 + 2


def test_rate_stream_replay_adds_nothing_and_keeps_newest(spark, scratch, payloads):
    root = f"{scratch}/rate_stream"
    plan = rate_stream.RateIngest(landing_dir=f"{root}/landing", raw_dir=f"{root}/raw",
                                  refused_dir=f"{root}/refused", checkpoint_dir=f"{root}/chk")
    payloads.write.parquet(f"{plan.landing_dir}/part=1")
    rate_stream.ingest_rate_feed(spark, plan)
    n = rate_stream.read_appended(spark, plan.raw_dir).count()
    rate_stream.ingest_rate_feed(spark, plan)
    assert rate_stream.read_appended(spark, plan.raw_dir).count() == n
    rate_stream.current_rates_stream(spark, plan.raw_dir, f"{root}/current", plan.checkpoint_dir).awaitTermination()
    current = {(r["rate_date"], r["quote_currency"]): r for r in newest_part(spark, f"{root}/current", rate_stream.CURRENT_SCHEMA).collect()}
    # Payload 7 (fetched last) wins day 2; a lower-case code is upper-cased.
    assert current[(date(2027, 1, 2), "NGN")]["rate"] == Decimal("1550")
    assert current[(date(2027, 1, 5), "NGN")]["rate"] == Decimal("1560")


def envelope(obs, page=1):
    return json.dumps([{"page": page}, obs])


def obs(iso3, year, value):
    return {"countryiso3code": iso3, "date": str(year), "value": value}


# Made-up indicator responses: SEN receives 2500 then 3000, BEN 1000 then
# nothing; inbound costs SEN 4.0 (2023), BEN 8.5 (2020).
F1 = datetime(2026, 11, 2, 9, 0)
F2 = datetime(2026, 12, 1, 9, 0)
INDICATOR_PAYLOADS = [
    (1, "BX.TRF.PWKR.CD.DT", F1, envelope([obs("SEN", 2022, 1.0)])),
    (2, "BX.TRF.PWKR.CD.DT", F2, envelope([obs("SEN", 2022, 2500.0), obs("SEN", 2023, 3000.0)])),
    (3, "BX.TRF.PWKR.CD.DT", F2, envelope([obs("BEN", 2022, 1000.0), obs("BEN", 2023, None),
                                           obs("NER", 2023, 50.0), obs("SEN", 2009, 9.0)], page=2)),
    (4, "SI.RMT.COST.IB.ZS", F1, envelope([obs("SEN", 2023, 4.0), obs("BEN", 2020, 8.5)])),
    (5, "SI.RMT.COST.IB.ZS", F1, '{"a": 1}'),
    (6, "SI.RMT.COST.OB.ZS", F2, '[{"message": []}]'),
    (7, "SI.RMT.COST.OB.ZS", F2, '[{"page": 0}, null]'),
    (8, "BM.TRF.PWKR.CD.DT", F2, envelope([])),
]


@pytest.fixture(scope="module")
def indicator_payloads(spark):
    return spark.createDataFrame(INDICATOR_PAYLOADS, schemas.INDICATOR_PAYLOADS)


def test_csv_export_round_trip(spark, scratch):
    from fxflows.plans.load_jobs import EXPORTED_TRANSFERS
    from fxflows.sources.sinks import export_csv, read_csv_text

    # Made-up rows with awkward text: quotes, commas, accents, blanks, empty.
    rows = [
        ("q1", date(2024, 1, 2), None, 'Say "hi", ok', "Côte d'Ivoire", "XOF", "NGN ", "carte",
         Decimal("1234567.50"), Decimal("0.00"), ""),
        ("q2", None, "10:00:00", " Senegal ", "Mali", "XOF", "XOF", "carte", None, Decimal("5.00"), "SUCCESS"),
    ]
    df = spark.createDataFrame(rows, (
        "transfer_id string, transfer_date date, transfer_time string, source_country string, "
        "dest_country string, source_currency string, dest_currency string, channel string, "
        "amount decimal(18,2), fee decimal(18,2), status string"))
    target = f"{scratch}/csv_round_trip"
    export_csv(df, target)
    back = {r["transfer_id"]: r for r in
            read_csv_text(spark, target, EXPORTED_TRANSFERS).collect()}
    q1, q2 = back["q1"], back["q2"]
    assert (q1["transfer_date"], q1["transfer_time"], q1["source_country"]) == ("2024-01-02", None, 'Say "hi", ok')
    assert (q1["dest_country"], q1["dest_currency"], q1["amount"], q1["fee"]) == ("Côte d'Ivoire", "NGN ", "1234567.50", "0.00")
    assert q1["status"] == ""
    assert (q2["transfer_date"], q2["source_country"], q2["amount"]) == (None, " Senegal ", None)
    header = spark.read.text(target).where("value LIKE 'transfer_id,%'").first()["value"]
    assert header == ",".join(EXPORTED_TRANSFERS_COLUMNS)


def test_a_long_csv_export_is_read_by_several_tasks(spark, scratch):
    from fxflows.sources.sinks import CSV_FILE_ROWS, export_csv, read_csv_text

    target, rows = f"{scratch}/long_csv", 2 * CSV_FILE_ROWS + 1
    export_csv(spark.range(0, rows, 1, 1).selectExpr("cast(id as string) id", "repeat('x', 20) text"), target)
    back = read_csv_text(spark, target, "id string, text string")
    assert len(back.inputFiles()) == 3
    assert back.distinct().count() == rows


EXPORTED_TRANSFERS_COLUMNS = [
    "transfer_id", "transfer_date", "transfer_time", "source_country", "dest_country",
    "source_currency", "dest_currency", "channel", "amount", "fee", "status",
]


def test_report_view_keeps_labels(spark):
    from fxflows.operators.reports import report_view

    mart = spark.createDataFrame([("NGN", 1.5), ("XOF", 0.0)], "dest_currency string, spread_pct double")
    shown = report_view(mart, [("devise", "dest_currency", "Devise"), ("ecart", "spread_pct", "Écart (%)")],
                        mart["spread_pct"] > 0)
    assert [tuple(r) for r in shown.collect()] == [("NGN", 1.5)]
    assert shown.schema["ecart"].metadata == {"label": "Écart (%)"}
