"""Timeliness of the transfer loads.

Late rows miss nothing by themselves, but rows dated long before their load
arrive after the marts were built for their day, and rows dated in the future
fall outside the calendar.  Pending transfers are later repeated with a final
status; how long that takes tells how fresh the success rate is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxflows.operators import staging


def _load_day(col: str = "landed_at") -> Column:
    """Calendar day (UTC) of a load timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / 86400).cast("int"))


def transfer_date_lag(raw: DataFrame) -> DataFrame:
    """Rows per lag in days between the day a row was loaded and its day of
    sending (positive: sent before loading; negative: dated in the future;
    NULL: no date).  Rows without an id are left out, as in staging."""
    lag = F.datediff(_load_day(), F.col("transfer_date"))
    return (
        raw.where(F.col("transfer_id").isNotNull())
        .groupBy(lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def month_restatements(raw: DataFrame) -> DataFrame:
    """What a report at the end of each calendar month said about every month of
    sending: its successful transfers and volume as far as loaded by then.

    A month first appears in the report by which one of its rows was loaded and
    in every later one, up to the month of the last load of all; ``change`` is
    the volume's difference from the report before.  Rows are added up per month
    of sending and month of loading, and only these totals are spread over the
    reports.
    """
    def month_of(day: Column) -> Column:
        return F.trunc(day, "month")

    newest = raw.agg(F.max(month_of(_load_day()))).first()[0]  # one value
    loaded = (
        raw.where(F.col("transfer_id").isNotNull() & (F.col("status") == "SUCCESS"))
        .groupBy(month_of(F.col("transfer_date")).alias("month"), month_of(_load_day()).alias("report"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"))
    )
    in_order = Window.partitionBy("month").orderBy("report")
    until = F.coalesce(F.lead("report").over(in_order), F.add_months(F.lit(newest).cast("date"), 1))
    totals = loaded.select(
        "month", "report", until.alias("until"),
        F.sum("rows").over(in_order).alias("transfers"), F.sum("amount").over(in_order).cast("decimal(28,2)").alias("volume"),
    )
    # The totals hold until the next report that has new rows.
    reports = F.sequence(F.col("report"), F.add_months("until", -1), F.expr("INTERVAL 1 MONTH"))
    spread = totals.select("month", F.explode(reports).alias("report"), "transfers", "volume")
    return spread.select(
        "month", F.last_day("report").alias("known_at"), "transfers", "volume",
        (F.col("volume") - F.lag("volume").over(in_order)).alias("change"),
    )


def pending_resolution(raw: DataFrame) -> DataFrame:
    """How pending transfers were resolved: per final status, the ids first
    loaded as PENDING and later loaded with a final status, and the mean and
    longest wait in hours from the first load to the first final one.

    An id loaded as PENDING and with a final status at its first time counts as
    final from the start.  Of final loads at the same time the smaller status
    is taken.  Rows without an id or status are left out.
    """
    status = F.col("status")
    final = status != F.lit("PENDING")
    per_id = (
        raw.where(F.col("transfer_id").isNotNull() & status.isNotNull())
        .groupBy("transfer_id")
        .agg(
            F.min("landed_at").alias("_first_at"),
            F.min(F.when(final, F.struct("landed_at", "status"))).alias("_final"),
        )
        .where(F.col("_final.landed_at") > F.col("_first_at"))
    )
    hours = (F.unix_micros("_final.landed_at") - F.unix_micros("_first_at")).cast("double") / F.lit(3.6e9)
    return per_id.groupBy(F.col("_final.status").alias("final_status")).agg(
        F.count(F.lit(1)).alias("resolved_ids"),
        F.avg(hours).alias("mean_hours"),
        F.max(hours).alias("max_hours"),
    )


# Reference SQL (DuckDB dialect).
TRANSFER_DATE_LAG_SQL = f"""
WITH {staging.STAGING_CTES}
SELECT datediff('day', transfer_date, CAST(timezone('UTC', landed_at) AS DATE)) AS lag_days, count(*) AS rows
FROM raw_transfers WHERE transfer_id IS NOT NULL GROUP BY 1
"""

PENDING_RESOLUTION_SQL = """
WITH per_id AS (
    SELECT transfer_id, min(landed_at) AS first_at,
           min({'t': landed_at, 's': status}) FILTER (WHERE status <> 'PENDING') AS final
    FROM raw_transfers WHERE transfer_id IS NOT NULL AND status IS NOT NULL
    GROUP BY 1
)
SELECT final.s AS final_status, count(*) AS resolved_ids,
       avg(epoch(final.t) - epoch(first_at)) / 3600 AS mean_hours,
       max(epoch(final.t) - epoch(first_at)) / 3600 AS max_hours
FROM per_id WHERE final.t > first_at GROUP BY 1
"""

MONTH_RESTATEMENTS_SQL = """
WITH bounds AS (
    SELECT date_trunc('month', min(timezone('UTC', landed_at))) AS lo,
           date_trunc('month', max(timezone('UTC', landed_at))) AS hi FROM raw_transfers
),
reports AS (SELECT last_day(CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE)) AS known_at FROM bounds),
sent AS (
    SELECT CAST(date_trunc('month', transfer_date) AS DATE) AS month, amount,
           CAST(timezone('UTC', landed_at) AS DATE) AS loaded
    FROM raw_transfers WHERE transfer_id IS NOT NULL AND status = 'SUCCESS'
),
said AS (
    SELECT month, known_at, count(*) AS transfers, sum(amount) AS volume
    FROM reports JOIN sent ON loaded <= known_at GROUP BY month, known_at
)
SELECT month, known_at, transfers, volume,
       volume - lag(volume) OVER (PARTITION BY month ORDER BY known_at) AS change
FROM said
"""
