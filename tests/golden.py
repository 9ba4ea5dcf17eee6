"""A small hand-made fixture whose expected figures are worked out by hand.

It holds a rate superseded by a later fetch, a lower-case code, a NULL rate
newer than a real one, a missing day, a zero amount, a NULL id and a fee-rate
mean that is an exact rounding tie (2.625).  All values are made up.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from fxflows import schemas


def d(day: int) -> date:
    return date(2024, 1, day)


def at(hour: int) -> datetime:
    return datetime(2024, 1, 10, hour, 0, 0)


def raw_rates(spark: SparkSession) -> DataFrame:
    rows = [
        (d(1), "EUR", "NGN", Decimal("1000"), at(7)),
        (d(1), "EUR", "NGN", Decimal("1010"), at(8)),
        (d(2), "EUR", "ngn", Decimal("1515"), at(7)),
        (d(2), "EUR", "NGN", None, at(8)),
        (d(1), "EUR", "GHS", Decimal("13"), at(7)),
        (d(3), "EUR", "GHS", Decimal("14.3"), at(7)),
        (d(1), "EUR", "USD", Decimal("1.1"), at(7)),
        (d(1), "EUR", "XOF", Decimal("655.957"), at(7)),
        (d(2), "EUR", "XOF", Decimal("655.957"), at(7)),
        (d(3), "EUR", "XOF", Decimal("655.957"), at(7)),
    ]
    return spark.createDataFrame(rows, schemas.RAW_RATES)


def raw_transfers(spark: SparkSession) -> DataFrame:
    def t(tid, day, src, dst, cur, ch, amount, fee, status):
        return (tid, d(day), "10:00:00", src, dst, "XOF", cur, ch, Decimal(amount), Decimal(fee), status,
                1, at(12))

    rows = [
        t("t1", 1, "Senegal", "Nigeria", "NGN", "mobile_money", 100000, 2000, "SUCCESS"),
        t("t2", 2, "Senegal", "Nigeria", "ngn", "mobile_money", 50000, 2000, "SUCCESS"),
        t("t3", 1, "Mali", "Senegal", "XOF", "carte", 20000, 300, "SUCCESS"),
        t("t4", 2, "Togo", "Ghana", "GHS", "cash_pickup", 30000, 900, "SUCCESS"),
        t("t5", 3, "Cote d'Ivoire", "Ghana", "GHS", "virement_bancaire", 40000, 1000, "FAILED"),
        t("t6", 3, "Mali", "Mali", "XOF", "carte", 0, 0, "SUCCESS"),
        t("t7", 1, "Benin", "Togo", "XOF", "mobile_money", 10000, 100, "PENDING"),
        t(None, 1, "Benin", "Togo", "XOF", "carte", 5000, 100, "SUCCESS"),
    ]
    return spark.createDataFrame(rows, schemas.RAW_TRANSFERS)
