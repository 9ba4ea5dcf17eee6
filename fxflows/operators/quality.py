"""Data checks.  Each check returns the offending rows or values, so an empty
result (or a failure count of 0) is a pass.

NULL handling follows the usual conventions of declarative data tests: a NULL
passes the unique, accepted-values and relationship checks, and only the
not-null check counts it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxflows.config import ACCEPTED_STATUSES, ACCEPTED_ZONES, DEFAULT, FX_EXPOSED, FX_FREE, Settings
from fxflows.schemas import REQUIRED_RATE_FIELDS, REQUIRED_TRANSFER_FIELDS


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` seen more than once, with their count.

    The count is aggregated per task before the shuffle, so a value holding a
    large share of the rows costs one partial row per task.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: tuple) -> DataFrame:
    """Non-NULL values outside ``values``, with how many rows carry each."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no ``key`` row in the parent."""
    keys = parent.select(F.col(key).alias("_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, child[column] == keys["_key"], "left_anti"
    )


def required_field_violations(raw_transfers: DataFrame, raw_rates: DataFrame) -> DataFrame:
    """NULL count of every required raw field, one row per field, zeros
    included.  One aggregate pass per table."""

    def counts(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        return row.unpivot([], list(columns), "column_name", "null_rows").select(
            F.lit(table).alias("table_name"), "column_name", "null_rows"
        )

    return counts(raw_rates, "raw_rates", REQUIRED_RATE_FIELDS).unionByName(
        counts(raw_transfers, "raw_transfers", REQUIRED_TRANSFER_FIELDS)
    )


def null_dest_zone(wide: DataFrame) -> DataFrame:
    """Destination countries (NULL included) whose wide rows found no zone."""
    return (
        wide.where(F.col("dest_zone").isNull())
        .groupBy("dest_country")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_transfer_ids(transfers: DataFrame) -> DataFrame:
    """Ids seen in more than one row, with the number of distinct statuses."""
    return (
        transfers.where(F.col("transfer_id").isNotNull())
        .groupBy("transfer_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.size(F.collect_set("status")).cast("bigint").alias("statuses"),
        )
        .where(F.col("occurrences") > 1)
    )


def unaccepted_status_values(transfers: DataFrame) -> DataFrame:
    """Status values outside the accepted list (case-sensitive)."""
    return check_accepted_values(transfers, "status", ACCEPTED_STATUSES)


def _fact_lookups(fact: DataFrame, spark: SparkSession, settings: Settings) -> DataFrame:
    """The fact with one flag per relationship: the key is set but has no row
    in its dimension.  The four dimensions are broadcast."""
    from fxflows.operators import dims

    cur = F.broadcast(dims.dim_currency(spark).select(F.col("currency").alias("_cur")))
    cal = F.broadcast(
        dims.dim_date(spark, settings.calendar_start, settings.calendar_end).select(
            F.col("date_id").alias("_day")
        )
    )
    ctry = F.broadcast(dims.dim_country(spark).select(F.col("country").alias("_ctry")))
    chan = F.broadcast(dims.dim_channel(spark).select(F.col("channel").alias("_chan")))
    joined = (
        fact.join(cur, fact["dest_currency"] == cur["_cur"], "left")
        .join(cal, fact["date_id"] == cal["_day"], "left")
        .join(ctry, fact["dest_country"] == ctry["_ctry"], "left")
        .join(chan, fact["channel"] == chan["_chan"], "left")
    )

    def orphan(col: str, dim_key: str) -> Column:
        return F.col(col).isNotNull() & F.col(dim_key).isNull()

    return joined.select(
        "*",
        orphan("dest_currency", "_cur").alias("_orphan_dest_currency"),
        orphan("date_id", "_day").alias("_orphan_date_id"),
        orphan("dest_country", "_ctry").alias("_orphan_dest_country"),
        orphan("channel", "_chan").alias("_orphan_channel"),
    )


RELATIONSHIPS = ("dest_currency", "date_id", "dest_country", "channel")


def orphan_fact_keys(fact: DataFrame, spark: SparkSession, settings: Settings = DEFAULT) -> DataFrame:
    """Fact key values with no dimension row, per relationship, with the fact
    rows carrying each; one pass over the fact."""
    flagged = _fact_lookups(fact, spark, settings)
    entries = F.array(
        *[
            F.when(
                F.col(f"_orphan_{rel}"),
                F.struct(
                    F.lit(rel).alias("relationship"),
                    F.col(rel).cast("string").alias("key_value"),
                ),
            )
            for rel in RELATIONSHIPS
        ]
    )
    return (
        flagged.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
        .groupBy(F.col("e.relationship").alias("relationship"), F.col("e.key_value").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def rate_freshness(
    raw_rates: DataFrame,
    now: datetime,
    warn_hours: float = DEFAULT.freshness_warn_hours,
    error_hours: float = DEFAULT.freshness_error_hours,
) -> DataFrame:
    """Age of the newest fetch, graded pass, warn or error.  An empty table
    gives NULL age and grade 'error'."""
    now_micros = int(now.timestamp() * 1_000_000)
    newest = raw_rates.agg(F.max("fetched_at").alias("newest_fetch"))
    age = (F.lit(now_micros) - F.unix_micros("newest_fetch")).cast("double") / F.lit(3.6e9)
    return newest.select("newest_fetch", age.alias("age_hours")).withColumn(
        "grade",
        F.when(F.col("age_hours") <= warn_hours, "pass")
        .when(F.col("age_hours") <= error_hours, "warn")
        .otherwise("error"),
    )


def quality_report(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Run the 33 declared checks; one row (model, column_name, check,
    failures) each.

    ``tables`` maps model names to DataFrames: latest_rates, clean_transfers,
    fact_transfers, wide_transfers, the four dimensions, corridor_summary,
    rate_index, fx_impact and channel_costs.  Each table is scanned once for
    its not-null counts, and once more, that column alone, for each check on
    unique or accepted values; the relationship counts come from one pass over the
    fact with broadcast dimensions.
    """
    # Measures are gathered per table so that each table is scanned by one
    # aggregate, whatever the number of checks on it.
    measures: dict[int, tuple[DataFrame, list[tuple[str, str, str, Column]]]] = {}

    def emit(model: str, column: str, check: str, failures: Column, df: DataFrame) -> None:
        measures.setdefault(id(df), (df, []))[1].append((model, column, check, failures))

    def not_null(model: str, *columns: str) -> None:
        for c in columns:
            emit(model, c, "not_null", F.count_if(F.col(c).isNull()), tables[model])

    def unique(model: str, column: str) -> None:
        emit(model, column, "unique", F.count(F.lit(1)), check_unique(tables[model], column))

    def accepted(model: str, column: str, values: tuple) -> None:
        # Values are grouped before they are counted, so no task holds them all.
        emit(model, column, "accepted_values", F.count(F.lit(1)), check_accepted_values(tables[model], column, values))

    not_null("latest_rates", "quote_currency", "rate")
    not_null("clean_transfers", "transfer_id")
    # The fact's not-null and relationship checks run over the fact joined to its
    # dimensions, in one scan.
    flagged = _fact_lookups(tables["fact_transfers"], spark, settings)
    for c in ("transfer_id", "date_id"):
        emit("fact_transfers", c, "not_null", F.count_if(F.col(c).isNull()), flagged)
    not_null("dim_currency", "currency")
    not_null("dim_country", "country")
    not_null("dim_channel", "channel")
    not_null("dim_date", "date_id")
    not_null("wide_transfers", "transfer_id", "dest_zone")
    not_null("corridor_summary", "source_country", "transfers")
    not_null("rate_index", "date_id", "rate")
    not_null("fx_impact", "dest_currency")
    not_null("channel_costs", "channel")

    unique("clean_transfers", "transfer_id")
    unique("fact_transfers", "transfer_id")
    unique("wide_transfers", "transfer_id")
    unique("dim_currency", "currency")
    unique("dim_country", "country")
    unique("dim_channel", "channel")
    unique("dim_date", "date_id")
    unique("fx_impact", "dest_currency")

    accepted("clean_transfers", "status", ACCEPTED_STATUSES)
    accepted("fact_transfers", "status", ACCEPTED_STATUSES)
    accepted("wide_transfers", "corridor_type", (FX_FREE, FX_EXPOSED))
    accepted("wide_transfers", "dest_zone", ACCEPTED_ZONES)

    for rel in RELATIONSHIPS:
        emit("fact_transfers", rel, "relationships", F.count_if(F.col(f"_orphan_{rel}")), flagged)

    parts: list[DataFrame] = []
    for df, checks in measures.values():
        names = [f"m{i}" for i in range(len(checks))]
        row = df.agg(*[m.alias(n) for n, (_, _, _, m) in zip(names, checks)])
        labels = F.array(
            *[
                F.struct(
                    F.lit(model).alias("model"),
                    F.lit(column).alias("column_name"),
                    F.lit(check).alias("check"),
                    F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("failures"),
                )
                for n, (model, column, check, _) in zip(names, checks)
            ]
        )
        parts.append(row.select(F.inline(labels)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL of the checks (DuckDB dialect).
def _null_counts_sql(table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count_if({c} IS NULL) AS null_rows FROM {table}"
        for c in columns
    )


REQUIRED_FIELD_VIOLATIONS_SQL = (
    _null_counts_sql("raw_rates", REQUIRED_RATE_FIELDS)
    + " UNION ALL "
    + _null_counts_sql("raw_transfers", REQUIRED_TRANSFER_FIELDS)
)


def _star_sql(body: str) -> str:
    from fxflows.operators import star

    return f"WITH {star.STAR_CTES} {body}"


NULL_DEST_ZONE_SQL = _star_sql(
    "SELECT dest_country, count(*) AS rows FROM wide_transfers WHERE dest_zone IS NULL GROUP BY 1"
)

DUPLICATE_TRANSFER_IDS_SQL = _star_sql(
    "SELECT transfer_id, count(*) AS occurrences, count(DISTINCT status) AS statuses "
    "FROM clean_transfers WHERE transfer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
)

UNACCEPTED_STATUS_VALUES_SQL = _star_sql(
    "SELECT status, count(*) AS rows FROM clean_transfers "
    "WHERE status IS NOT NULL AND status NOT IN ('SUCCESS', 'FAILED', 'PENDING') GROUP BY 1"
)

ORPHAN_FACT_KEYS_SQL = _star_sql(
    " UNION ALL ".join(
        f"SELECT '{col}' AS relationship, {text} AS key_value, count(*) AS rows "
        f"FROM fact_transfers f ANTI JOIN {dim} d ON f.{col} = d.{key} "
        f"WHERE f.{col} IS NOT NULL GROUP BY 1, 2"
        for col, dim, key, text in [
            ("dest_currency", "dim_currency", "currency", "f.dest_currency"),
            ("date_id", "dim_date", "date_id", "strftime(f.date_id, '%Y-%m-%d')"),
            ("dest_country", "dim_country", "country", "f.dest_country"),
            ("channel", "dim_channel", "channel", "f.channel"),
        ]
    )
)


def _freshness_sql() -> str:
    from fxflows.config import SAMPLE_CLOCK

    now = SAMPLE_CLOCK.strftime("%Y-%m-%d %H:%M:%S")
    age = f"(epoch(TIMESTAMPTZ '{now}+00') - epoch(max(fetched_at))) / 3600.0"
    return (
        f"SELECT timezone('UTC', max(fetched_at)) AS newest_fetch, {age} AS age_hours, "
        f"CASE WHEN max(fetched_at) IS NULL THEN 'error' "
        f"WHEN {age} <= {DEFAULT.freshness_warn_hours} THEN 'pass' "
        f"WHEN {age} <= {DEFAULT.freshness_error_hours} THEN 'warn' ELSE 'error' END AS grade "
        f"FROM raw_rates"
    )


RATE_FRESHNESS_SQL = _freshness_sql()
