"""Amounts and fees that can't be right, judged against the typical amount."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a value that one step of the search for a rank settles.
STEP_BITS = 12


def value_at(counts: DataFrame, place: int) -> int:
    """The ``value`` at ``place`` (from 0) of all values in ascending order.

    ``counts`` holds each ``value`` (a whole number from 0 to below 2^60) with
    its number of occurrences ``n``.  The value is found from its highest bits
    down: each step adds up the occurrences per next group of bits, at most
    4096 rows, so the values are never sorted or gathered.
    """
    found = 0
    for shift in range(60 - STEP_BITS, -1, -STEP_BITS):
        group = F.shiftright("value", shift)
        within = counts.where(F.shiftright("value", shift + STEP_BITS) == found)
        for row in sorted(within.groupBy(group.alias("bits")).agg(F.sum("n").alias("n")).collect()):
            if place < row.n:
                found = row.bits
                break
            place -= row.n
    return found


def median_amount(transfers: DataFrame) -> Decimal | None:
    """Exact median of the positive amounts, None if there is none: the mean of
    the two middle ones if their number is even."""
    cents = (F.col("amount") * 100).cast("bigint").alias("value")
    counts = transfers.where(F.col("amount") > 0).groupBy(cents).agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        rows = counts.agg(F.sum("n")).first()[0]
        if not rows:
            return None
        middle = value_at(counts, (rows - 1) // 2)
        other = middle if rows % 2 else value_at(counts, rows // 2)
        return Decimal(middle + other) / 200
    finally:
        counts.unpersist()


def suspect_amounts(raw: DataFrame, times: int = 100) -> DataFrame:
    """Transfers with an amount that is not positive or over ``times`` the
    median, or with a fee below 0 or above the amount, and the first reason that
    applies.  Rows without an id are left out, repeated rows are all reported.
    """
    sent = raw.where(F.col("transfer_id").isNotNull())
    median = median_amount(sent)
    typical = F.lit(median).cast("decimal(20,3)")
    amount, fee = F.col("amount"), F.col("fee")
    reason = (
        F.when(amount <= 0, "not_positive")
        .when(amount > typical * times, "too_large")
        .when((fee < 0) | (fee > amount), "fee_out_of_range")
    )
    return sent.select(
        "transfer_id", "batch_id", "source_country", "dest_country", "amount", "fee",
        (amount.cast("double") / typical.cast("double")).alias("times_typical"), reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


# Reference SQL (DuckDB dialect).
SUSPECT_AMOUNTS_SQL = """
WITH sent AS (SELECT * FROM raw_transfers WHERE transfer_id IS NOT NULL),
ranked AS (
    SELECT amount, row_number() OVER (ORDER BY amount) AS place, count(*) OVER () AS n FROM sent WHERE amount > 0
),
median AS (
    SELECT sum(amount) / count(*) AS typical FROM ranked
    WHERE place IN ((n + 1) // 2, n // 2 + 1)
),
judged AS (
    SELECT transfer_id, batch_id, source_country, dest_country, amount, fee,
           CAST(amount AS DOUBLE) / typical AS times_typical,
           CASE WHEN amount <= 0 THEN 'not_positive' WHEN amount > 100 * typical THEN 'too_large'
                WHEN fee < 0 OR fee > amount THEN 'fee_out_of_range' END AS reason
    FROM sent CROSS JOIN median
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""
