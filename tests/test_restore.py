"""Tables restored from JSON files; the records, broken ones included, are made up for the test."""

from __future__ import annotations

import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest

from fxflows import schemas
from fxflows.sources import restore
from fxflows.sources.sinks import BadRecordError, EmptyBatchError

DDL = "name string, day date, amount decimal(18,2), n bigint, at timestamp"
GOOD = '{"at": "2026-01-02T03:04:05.000006Z", "n": 3, "amount": 12.50, "day": "2026-01-02", "name": "Côte "}'


@pytest.fixture
def files(spark, scratch):
    """Writes lines to a folder of their own and names it."""

    def write(*lines: str) -> str:
        path = f"{scratch}/records-{uuid.uuid4().hex}"
        spark.createDataFrame([(x,) for x in lines], "value string").write.text(path)
        return path

    return write


def load(spark, path, name):
    return restore.restore_table(spark, path, DDL, ("name", "amount"), "restored", name)


def test_values_come_back_exactly(spark, files):
    optional = '{"name": "", "amount": 12345678901234.5, "other": [1], "day": null}'
    table, rows = load(spark, files(GOOD, "", GOOD, optional, "  "), "exact")
    whole = ("Côte ", date(2026, 1, 2), Decimal("12.50"), 3, datetime(2026, 1, 2, 3, 4, 5, 6))
    assert rows == 3
    got = sorted(tuple(r) for r in table.selectExpr("name", "day", "amount", "n", "cast(at as timestamp_ntz)").collect())
    assert got == [("", None, Decimal("12345678901234.50"), None, None), whole, whole]


@pytest.mark.parametrize("bad", [
    GOOD[:-9], "[1]", "17", '{"name": "a"}', '{"name": null, "amount": 1}', '{"name": 5, "amount": 1}',
    '{"name": "a", "amount": "1"}', '{"name": "a", "amount": 1.005}', '{"name": "a", "amount": 1, "n": 1.5}',
    '{"name": "a", "amount": 1, "day": "2026-02-30"}', '{"name": "a", "amount": 1, "day": 20260102}',
    '{"name": "a", "amount": 1, "at": "2026-01-02 03:04"}', GOOD + GOOD,
    f"{GOOD}, {GOOD}", GOOD + "]x", GOOD + "}x", GOOD + ', "x": 1',
])
def test_one_bad_record_leaves_the_old_rows(spark, files, bad):
    name = f"kept_{abs(hash(bad))}"
    load(spark, files(GOOD), name)
    with pytest.raises(BadRecordError):
        load(spark, files(*[GOOD] * 50, bad), name)
    assert spark.table(f"restored.{name}").count() == 1


def test_an_empty_load_is_refused_and_a_repeated_one_changes_nothing(spark, files):
    path = files(GOOD, GOOD)
    load(spark, path, "twice")
    load(spark, path, "twice")
    with pytest.raises(EmptyBatchError):
        load(spark, files("", " "), "twice")
    assert spark.table("restored.twice").count() == 2


def test_restored_tables_report_their_rows(spark, files):
    rate = '{"rate_date": "2026-01-02", "base_currency": "EUR", "quote_currency": "NGN", "rate": 1650.123456789, "fetched_at": "2026-01-02T07:00:00Z"}'
    tables, counts = restore.restore_raw_tables(spark, {"raw_rates": files(rate)}, "restored")
    assert [tuple(r) for r in counts.collect()] == [("raw_rates", 1)]
    assert tables["raw_rates"].schema == schemas.struct(schemas.RAW_RATES)
