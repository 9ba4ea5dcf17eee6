"""Dimensions of the star schema.

The currency, country and channel dimensions are small literal tables; the
calendar is generated from its bounds.  All four have a size fixed by their
definition, which is what makes broadcasting them to the transfers safe.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fxflows.config import DEFAULT

# Currency code, display name, pegged to the euro.
CURRENCIES = [
    ("XOF", "Franc CFA (UEMOA)", True),
    ("NGN", "Naira nigérian", False),
    ("GHS", "Cedi ghanéen", False),
    ("EUR", "Euro", False),
]

# Country label and monetary zone.
COUNTRIES = [
    ("Senegal", "UEMOA"),
    ("Cote d'Ivoire", "UEMOA"),
    ("Mali", "UEMOA"),
    ("Burkina Faso", "UEMOA"),
    ("Benin", "UEMOA"),
    ("Togo", "UEMOA"),
    ("Nigeria", "ZMAO"),
    ("Ghana", "ZMAO"),
]

# Payment channel code and display label.
CHANNELS = [
    ("mobile_money", "Mobile Money"),
    ("virement_bancaire", "Virement bancaire"),
    ("cash_pickup", "Retrait espèces"),
    ("carte", "Carte bancaire"),
]

# Receiving currency of each destination country.
COUNTRY_CURRENCY = [
    ("Nigeria", "NGN"),
    ("Ghana", "GHS"),
    ("Senegal", "XOF"),
    ("Cote d'Ivoire", "XOF"),
    ("Mali", "XOF"),
    ("Burkina Faso", "XOF"),
    ("Benin", "XOF"),
    ("Togo", "XOF"),
]


def literal_table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A small table of literal rows, built on the JVM side (no Python
    workers are needed to read it back)."""
    fields = StructType.fromDDL(ddl).fields
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def dim_currency(spark: SparkSession) -> DataFrame:
    """Currency dimension: code, name and whether it is pegged to the euro."""
    return literal_table(spark, CURRENCIES, "currency string, currency_name string, is_pegged boolean")


def dim_country(spark: SparkSession) -> DataFrame:
    """Country dimension: label and monetary zone."""
    return literal_table(spark, COUNTRIES, "country string, zone string")


def dim_channel(spark: SparkSession) -> DataFrame:
    """Channel dimension: code and display label."""
    return literal_table(spark, CHANNELS, "channel string, channel_label string")


def country_currency(spark: SparkSession) -> DataFrame:
    """Receiving currency of each destination country."""
    return literal_table(spark, COUNTRY_CURRENCY, "country string, currency string")


def dim_date(
    spark: SparkSession,
    start: date = DEFAULT.calendar_start,
    end: date = DEFAULT.calendar_end,
) -> DataFrame:
    """Every day from start to end inclusive, with weekday (Sunday = 1), month,
    quarter and year."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_id")
    )
    return days.select(
        "date_id",
        F.dayofweek("date_id").alias("day_of_week"),
        F.month("date_id").alias("month"),
        F.quarter("date_id").alias("quarter"),
        F.year("date_id").alias("year"),
    )


def _sql_literal(value: object) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def values_sql(rows: list[tuple], columns: list[str]) -> str:
    """A literal table as a SQL VALUES query."""
    body = ", ".join("(" + ", ".join(_sql_literal(v) for v in row) + ")" for row in rows)
    return f"SELECT * FROM (VALUES {body}) AS t({', '.join(columns)})"


# Reference SQL of the dimensions, built from the same literal rows.
DIM_CURRENCY_SQL = values_sql(CURRENCIES, ["currency", "currency_name", "is_pegged"])
DIM_COUNTRY_SQL = values_sql(COUNTRIES, ["country", "zone"])
DIM_CHANNEL_SQL = values_sql(CHANNELS, ["channel", "channel_label"])
DIM_DATE_SQL = f"""
SELECT CAST(d AS DATE) AS date_id, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year
FROM range(DATE '{DEFAULT.calendar_start.isoformat()}',
           DATE '{DEFAULT.calendar_end.isoformat()}' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
"""


def with_usage(dim: DataFrame, key: str, transfers: DataFrame, column: str) -> DataFrame:
    """The dimension with ``transfers``: how many transfers carry each key in
    ``column`` (0 when none).  Transfer keys are counted per task before the
    shuffle, so only one row per key and task moves."""
    counts = transfers.groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    joined = dim.join(counts, dim[key] == counts["_key"], "left")
    return joined.select(*dim.columns, F.coalesce(F.col("_n"), F.lit(0)).alias("transfers"))


def _usage_sql(dim_sql: str, key: str, column: str) -> str:
    return (
        f"WITH d AS ({dim_sql}), t AS (SELECT upper(dest_currency) AS dest_currency, dest_country, channel, "
        f"transfer_date FROM raw_transfers WHERE transfer_id IS NOT NULL), "
        f"u AS (SELECT {column} AS k, count(*) AS n FROM t GROUP BY 1) "
        f"SELECT d.*, coalesce(u.n, 0) AS transfers FROM d LEFT JOIN u ON d.{key} = u.k"
    )


# Reference SQL of the dimension queries, which report each row's use.
DIM_CURRENCY_USAGE_SQL = _usage_sql(DIM_CURRENCY_SQL, "currency", "dest_currency")
DIM_COUNTRY_USAGE_SQL = _usage_sql(DIM_COUNTRY_SQL, "country", "dest_country")
DIM_CHANNEL_USAGE_SQL = _usage_sql(DIM_CHANNEL_SQL, "channel", "channel")
DIM_DATE_USAGE_SQL = _usage_sql(DIM_DATE_SQL, "date_id", "transfer_date")
