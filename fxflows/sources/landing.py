"""Landed transfer files: line parsing, per-file verdicts and the load audit.

A landed file is newline-delimited JSON, one transfer per line.  The landing
table holds its lines as (batch_id, file_name, line_no, line, landed_at).
Each line is parsed on the executors with Spark's semi-structured JSON type,
which tells a JSON number from text, so an amount sent as ``"12 500"`` is a
wrongly typed value rather than a silent cast.  A file is refused whole if any
non-blank line is bad; verdicts are one aggregate per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text fields of a landed transfer, in table order; transfer_time may be
# missing or NULL, the others are required.
TEXT_FIELDS = (
    "transfer_id", "transfer_time", "source_country", "dest_country",
    "source_currency", "dest_currency", "channel", "status",
)
OPTIONAL_FIELDS = ("transfer_time",)
NUMERIC = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

LANDED_ROW_COLUMNS = [
    "transfer_id", "transfer_date", "transfer_time", "source_country",
    "dest_country", "source_currency", "dest_currency", "channel", "amount",
    "fee", "status", "batch_id", "landed_at",
]


def is_blank(line: Column) -> Column:
    """Empty or white space only (spaces, tabs, carriage returns...)."""
    return line.rlike(r"^\s*$")


def json_field(v: Column, name: str) -> Column:
    """A field of a parsed JSON object, of any type."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_kind(v: Column, name: str) -> Column:
    """Type name of a field ('STRING', 'BIGINT', 'VOID' for null, ...), or
    NULL when the field is missing."""
    return F.schema_of_variant(json_field(v, name))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each landed line and flag blank and bad lines.

    Adds the eleven typed transfer fields, ``is_blank`` (empty or white space
    only, skipped) and ``is_bad``: not a complete JSON object, a value of the
    wrong type (text where a number is expected, an impossible date), or a
    missing or NULL field other than transfer_time.  Unknown fields are
    ignored.
    """
    v = F.try_parse_json(F.col("line"))
    blank = is_blank(F.col("line"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    checks: list[Column] = [is_object]
    for name in TEXT_FIELDS:
        kind = json_kind(v, name)
        if name in OPTIONAL_FIELDS:
            checks.append(kind.isNull() | kind.isin("STRING", "VOID"))
        else:
            checks.append(F.coalesce(kind == "STRING", F.lit(False)))
    day = F.try_variant_get(v, "$.transfer_date", "string")
    checks.append(F.coalesce(json_kind(v, "transfer_date") == "STRING", F.lit(False)))
    checks.append(F.coalesce(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.lit(False)))
    checks.append(F.try_to_date(day, "yyyy-MM-dd").isNotNull())
    for name in ("amount", "fee"):
        checks.append(F.coalesce(json_kind(v, name).rlike(NUMERIC), F.lit(False)))
        checks.append(F.try_variant_get(v, f"$.{name}", "decimal(18,2)").isNotNull())
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    parsed = lines.select(
        "*",
        blank.alias("is_blank"),
        (~blank & ~ok).alias("is_bad"),
        F.try_variant_get(v, "$.transfer_id", "string").alias("transfer_id"),
        F.try_to_date(day, "yyyy-MM-dd").alias("transfer_date"),
        *[
            F.try_variant_get(v, f"$.{name}", "string").alias(name)
            for name in TEXT_FIELDS
            if name != "transfer_id"
        ],
        F.try_variant_get(v, "$.amount", "decimal(18,2)").alias("amount"),
        F.try_variant_get(v, "$.fee", "decimal(18,2)").alias("fee"),
    )
    return parsed


def file_verdicts(parsed: DataFrame) -> DataFrame:
    """One row per file: its batch, arrival, non-blank lines, bad lines,
    rows loaded and status ('accepted' or 'refused')."""
    verdicts = parsed.groupBy("file_name").agg(
        F.max("batch_id").alias("batch_id"),
        F.max("landed_at").alias("landed_at"),
        F.count_if(~F.col("is_blank")).alias("lines"),
        F.count_if(F.col("is_bad")).alias("bad_lines"),
    )
    accepted = F.col("bad_lines") == 0
    return verdicts.select(
        "file_name",
        "batch_id",
        "landed_at",
        "lines",
        "bad_lines",
        F.when(accepted, F.col("lines")).otherwise(F.lit(0)).cast("bigint").alias("loaded_rows"),
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("refused")).alias("status"),
    )


def landing_load_audit(landing: DataFrame) -> DataFrame:
    """Per landed file: lines, bad lines, rows loaded and the verdict.

    Rows equal in (file_name, line_no) are copies of one line and count once.
    Lines are judged before copies are dropped, so their text is not shuffled.
    """
    judged = parse_lines(landing).select("file_name", "line_no", "batch_id", "landed_at", "is_blank", "is_bad")
    return file_verdicts(judged.dropDuplicates(["file_name", "line_no"]))


def split_by_verdict(parsed: DataFrame, verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows to load (non-blank lines of accepted files) and lines to
    quarantine (all non-blank lines of refused files, flagged)."""
    status = verdicts.select(F.col("file_name").alias("_file"), F.col("status").alias("_status"))
    tagged = parsed.join(status, parsed["file_name"] == status["_file"], "inner")
    content = tagged.where(~F.col("is_blank"))
    loaded = content.where(F.col("_status") == "accepted").select(*LANDED_ROW_COLUMNS)
    refused = content.where(F.col("_status") == "refused").select(
        "file_name", "batch_id", "landed_at", "line_no", "line", "is_bad"
    )
    return loaded, refused


def redelivered_batches(landing: DataFrame, raw_transfers: DataFrame) -> DataFrame:
    """Landed batches delivered under more than one file name or already in
    the raw table: files, whether and how many raw rows, landed lines.

    Both tables are counted before they meet, so each task of the raw table
    sends one row per batch, and no line text is shuffled.
    """
    lines = landing.select("batch_id", "file_name", "line_no", is_blank(F.col("line")).alias("is_blank"))
    files = lines.dropDuplicates(["file_name", "line_no"]).groupBy("batch_id", "file_name").agg(F.count_if(~F.col("is_blank")).alias("lines"))
    landed = files.groupBy("batch_id").agg(F.count("file_name").alias("files"), F.sum("lines").alias("landed_lines"))
    in_raw = raw_transfers.groupBy(F.col("batch_id").alias("_rb")).agg(F.count(F.lit(1)).alias("_raw_rows"))
    joined = landed.join(in_raw, landed["batch_id"] == in_raw["_rb"], "left")
    raw_rows = F.coalesce(F.col("_raw_rows"), F.lit(0)).cast("bigint")
    return joined.where((F.col("files") > 1) | (raw_rows > 0)).select(
        "batch_id",
        "files",
        (raw_rows > 0).alias("in_raw"),
        raw_rows.alias("raw_rows"),
        "landed_lines",
    )


# Reference SQL (DuckDB dialect).
_TEXT = " AND ".join(
    f"coalesce(json_type(line, '$.{f}') = 'VARCHAR', false)" for f in TEXT_FIELDS if f not in OPTIONAL_FIELDS
)
_NUMBER = " AND ".join(
    f"coalesce(json_type(line, '$.{f}') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'), false) "
    f"AND TRY_CAST(json_extract_string(line, '$.{f}') AS DECIMAL(18, 2)) IS NOT NULL"
    for f in ("amount", "fee")
)
_LINES = (
    "lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM transfer_landing ORDER BY file_name, line_no)"
)

JUDGED_LINES_CTE = f"""{_LINES},
judged AS (
    SELECT file_name, batch_id, line_no, line, landed_at, regexp_matches(line, '^\\s*$') AS blank,
           CASE WHEN regexp_matches(line, '^\\s*$') THEN false
                WHEN NOT json_valid(line) THEN true
                ELSE NOT (
                    json_type(line) = 'OBJECT' AND {_TEXT}
                    AND (json_type(line, '$.transfer_time') IS NULL
                         OR json_type(line, '$.transfer_time') IN ('VARCHAR', 'NULL'))
                    AND coalesce(json_type(line, '$.transfer_date') = 'VARCHAR', false)
                    AND coalesce(regexp_matches(json_extract_string(line, '$.transfer_date'),
                                                '^\\d{{4}}-\\d{{2}}-\\d{{2}}$'), false)
                    AND try_strptime(json_extract_string(line, '$.transfer_date'), '%Y-%m-%d') IS NOT NULL
                    AND {_NUMBER}
                ) END AS bad
    FROM lines
),
accepted_files AS (SELECT file_name FROM judged GROUP BY 1 HAVING count_if(bad) = 0),
loaded_rows AS (
    SELECT json_extract_string(line, '$.transfer_id') AS transfer_id,
           CAST(json_extract_string(line, '$.transfer_date') AS DATE) AS transfer_date,
           json_extract_string(line, '$.transfer_time') AS transfer_time,
           json_extract_string(line, '$.source_country') AS source_country,
           json_extract_string(line, '$.dest_country') AS dest_country,
           json_extract_string(line, '$.source_currency') AS source_currency,
           json_extract_string(line, '$.dest_currency') AS dest_currency,
           json_extract_string(line, '$.channel') AS channel,
           CAST(json_extract_string(line, '$.amount') AS DECIMAL(18, 2)) AS amount,
           CAST(json_extract_string(line, '$.fee') AS DECIMAL(18, 2)) AS fee,
           json_extract_string(line, '$.status') AS status,
           batch_id, timezone('UTC', landed_at) AS landed_at
    FROM judged WHERE NOT blank AND file_name IN (SELECT file_name FROM accepted_files)
)"""

LANDING_LOAD_AUDIT_SQL = f"""
WITH {JUDGED_LINES_CTE}
SELECT file_name, max(batch_id) AS batch_id, max(timezone('UTC', landed_at)) AS landed_at,
       count_if(NOT blank) AS lines, count_if(bad) AS bad_lines,
       CASE WHEN count_if(bad) = 0 THEN count_if(NOT blank) ELSE 0 END AS loaded_rows,
       CASE WHEN count_if(bad) = 0 THEN 'accepted' ELSE 'refused' END AS status
FROM judged GROUP BY file_name
"""

INGEST_TRANSFER_BATCHES_SQL = f"WITH {JUDGED_LINES_CTE} SELECT * FROM loaded_rows"

STREAM_CORRIDOR_TOTALS_SQL = f"""
WITH {JUDGED_LINES_CTE}
SELECT source_country, dest_country, count(*) AS transfers, sum(amount) AS volume
FROM loaded_rows WHERE status = 'SUCCESS' GROUP BY 1, 2
"""

REDELIVERED_BATCHES_SQL = f"""
WITH {_LINES},
landed AS (
    SELECT batch_id, count(DISTINCT file_name) AS files,
           count_if(NOT regexp_matches(line, '^\\s*$')) AS landed_lines
    FROM lines GROUP BY 1
),
raw AS (
    SELECT batch_id, count(*) AS raw_rows FROM raw_transfers
    WHERE batch_id IN (SELECT batch_id FROM landed) GROUP BY 1
)
SELECT l.batch_id, l.files, coalesce(r.raw_rows, 0) > 0 AS in_raw, coalesce(r.raw_rows, 0) AS raw_rows,
       l.landed_lines
FROM landed l LEFT JOIN raw r USING (batch_id)
WHERE l.files > 1 OR coalesce(r.raw_rows, 0) > 0
"""


def _stream_channel_costs_sql() -> str:
    from fxflows.operators import marts, star

    return marts.channel_costs_sql(f"{JUDGED_LINES_CTE}, {star.star_ctes('loaded_rows', 'raw_rates')}")


STREAM_CHANNEL_COSTS_SQL = _stream_channel_costs_sql()
