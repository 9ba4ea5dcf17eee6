"""The declared checks: every check on clean data, and failing inputs."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

import golden
from fxflows import schemas
from fxflows.operators import quality
from fxflows.plans.build import publish_marts, run_checks
from fxflows.plans.pipeline import Pipeline
from fxflows.sources.sinks import EmptyBatchError, RequiredFieldError, enforce_required, require_rows


@pytest.fixture(scope="module")
def report(spark):
    p = Pipeline(spark, raw_transfers=golden.raw_transfers(spark), raw_rates=golden.raw_rates(spark))
    built = publish_marts(p, "golden_checks")
    rows = run_checks(p, built, datetime(2024, 1, 10, 12, 0), "golden_checks").collect()
    return {(r["model"], r["column_name"], r["check"]): r["failures"] for r in rows}


def test_report_has_the_33_checks(report):
    assert len(report) == 33
    kinds = [k[2] for k in report]
    assert (kinds.count("not_null"), kinds.count("unique"), kinds.count("accepted_values"),
            kinds.count("relationships")) == (17, 8, 4, 4)


def test_golden_data_passes_every_check(report):
    assert {k: v for k, v in report.items() if v} == {}


def test_freshness_is_written_next_to_the_report(spark, report):
    row = spark.table("golden_checks.rate_freshness").first()
    assert row["grade"] == "pass" and row["age_hours"] == pytest.approx(4.0)


def test_checks_catch_dirty_rows(spark):
    def t(tid, dst, cur, ch, status, day=date(2024, 1, 1)):
        return (tid, day, None, "Mali", dst, "XOF", cur, ch, Decimal(100), Decimal(1), status, 1,
                datetime(2024, 1, 2))

    # Made-up dirty transfers: a misspelled country, a padded code, an unknown
    # channel, a lower-case status, a repeated id and a date past the calendar.
    raw = spark.createDataFrame([
        t("a", "Côte d'Ivoire", "XOF", "carte", "SUCCESS"),
        t("b", "Senegal", "NGN ", "wallet", "success"),
        t("b", "Senegal", "XOF", "carte", "REFUNDED"),
        t("c", "Mali", "XOF", "carte", "SUCCESS", date(2029, 1, 1)),
    ], schemas.RAW_TRANSFERS)
    p = Pipeline(spark, raw_transfers=raw, raw_rates=golden.raw_rates(spark))
    orphans = {(r["relationship"], r["key_value"]): r["rows"]
               for r in quality.orphan_fact_keys(p.fact_transfers, spark).collect()}
    assert orphans == {("dest_country", "Côte d'Ivoire"): 1, ("dest_currency", "NGN "): 1,
                       ("channel", "wallet"): 1, ("date_id", "2029-01-01"): 1}
    assert {r["status"] for r in quality.unaccepted_status_values(p.clean_transfers).collect()} == {
        "success", "REFUNDED"}
    dupes = quality.duplicate_transfer_ids(p.clean_transfers).collect()
    assert [(r["transfer_id"], r["occurrences"], r["statuses"]) for r in dupes] == [("b", 2, 2)]
    assert {r["dest_country"] for r in quality.null_dest_zone(p.wide_transfers).collect()} == {"Côte d'Ivoire"}


def test_required_fields_and_empty_batches_are_refused(spark):
    rates_df = golden.raw_rates(spark)
    with pytest.raises(RequiredFieldError):
        enforce_required(rates_df, schemas.REQUIRED_RATE_FIELDS)
    with pytest.raises(EmptyBatchError):
        require_rows(rates_df.limit(0))
    violations = {(r["table_name"], r["column_name"]): r["null_rows"] for r in
                  quality.required_field_violations(golden.raw_transfers(spark), rates_df).collect()}
    assert len(violations) == 15
    assert violations[("raw_rates", "rate")] == 1 and violations[("raw_transfers", "transfer_id")] == 1


def test_freshness_grades(spark):
    df = spark.createDataFrame([(datetime(2027, 1, 8, 0, 0),)], "fetched_at timestamp")
    def grade(hours: float) -> str:
        return quality.rate_freshness(df, _at(hours)).first()["grade"]

    assert (grade(26), grade(26.5), grade(48), grade(49)) == ("pass", "warn", "warn", "error")
    empty = quality.rate_freshness(df.limit(0), _at(1)).first()
    assert empty["newest_fetch"] is None and empty["grade"] == "error"


def _at(hours: float) -> datetime:
    from datetime import timedelta, timezone

    return datetime(2027, 1, 8, 0, 0, tzinfo=timezone.utc) + timedelta(hours=hours)
