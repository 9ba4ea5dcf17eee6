"""Rebuild a lost table from newline-delimited JSON files.

The load is all or nothing.  A record must be a complete JSON object whose
values have the table's types; Spark's JSON reader alone would take a number for
a text or the other way round.  One bad record leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType, StringType, StructField, TimestampType

from fxflows import schemas
from fxflows.sources.landing import NUMERIC, is_blank, json_field, json_kind
from fxflows.sources.sinks import load_audit, publish_checked

#: Fields of each raw table that every record must have: its required ones and
#: those that the loads themselves set.
RAW_TABLES = {
    "raw_transfers": (schemas.RAW_TRANSFERS, (*schemas.REQUIRED_TRANSFER_FIELDS, "batch_id", "landed_at")),
    "raw_rates": (schemas.RAW_RATES, schemas.REQUIRED_RATE_FIELDS),
}
_DAY = r"\d{4}-\d{2}-\d{2}"


def _typed(record: Column, field: StructField) -> tuple[Column, Column]:
    """A field's value in the table's type, and whether the record holds it in
    that type without loss."""
    path, kind = f"$.{field.name}", json_kind(record, field.name)
    value = F.try_variant_get(record, path, field.dataType.simpleString())
    if isinstance(field.dataType, StringType):
        return value, kind == "STRING"
    if isinstance(field.dataType, (DateType, TimestampType)):
        form = f"^{_DAY}$" if isinstance(field.dataType, DateType) else rf"^{_DAY}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})$"
        text = F.try_variant_get(record, path, "string")
        return value, (kind == "STRING") & text.rlike(form) & value.isNotNull()
    if isinstance(field.dataType, (DecimalType, IntegralType)):
        exact = F.try_variant_get(record, path, "decimal(38,18)")
        return value, kind.rlike(NUMERIC) & F.coalesce(value == exact, F.lit(False))
    raise TypeError(f"no JSON form for {field.dataType.simpleString()}")


def typed_records(lines: DataFrame, ddl: str, required: tuple[str, ...]) -> DataFrame:
    """Columns of ``ddl`` from each JSON line (``value``), and ``_bad``: the line
    is no complete object, a value has another type, or a required field is
    missing or null.  Blank lines are no records; unknown fields are ignored."""
    # Spark parses the first JSON value of a text and ignores what follows it.
    # Anything behind the record breaks at least one of these two frames.
    line = F.col("value")
    framed = F.try_parse_json(F.concat(F.lit('{"record":'), line, F.lit("}")))
    alone = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).isNotNull()
    records = lines.where(~is_blank(line)).select(F.try_variant_get(framed, "$.record", "variant").alias("record"), alone.alias("alone"))
    record, columns = F.col("record"), []
    good = F.col("alone") & F.coalesce(F.schema_of_variant(record).startswith("OBJECT"), F.lit(False))
    for field in schemas.struct(ddl).fields:
        value, sound = _typed(record, field)
        absent = json_field(record, field.name).isNull() | (json_kind(record, field.name) == "VOID")
        good = good & F.when(absent, F.lit(field.name not in required)).otherwise(F.coalesce(sound, F.lit(False)))
        columns.append(value.alias(field.name))
    return records.select(*columns, (~good).alias("_bad"))


def restore_table(
    spark: SparkSession, path: str, ddl: str, required: tuple[str, ...], namespace: str, name: str
) -> tuple[DataFrame, int]:
    """Replace ``namespace.name`` by the records of the files at ``path``; a scan
    of it and its row count.  Any bad record, or none at all, is an error, and
    the table then keeps its old rows."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return publish_checked(typed_records(lines, ddl, required), spark, namespace, name, F.col("_bad"))


def restore_raw_tables(spark: SparkSession, paths: dict[str, str], namespace: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Restore each named raw table from its files; the tables, and a report of
    their row counts.  A table that fails doesn't undo those restored before it."""
    restored = {name: restore_table(spark, path, *RAW_TABLES[name], namespace, name) for name, path in paths.items()}
    tables = {name: table for name, (table, _) in restored.items()}
    return tables, load_audit(spark, {name: rows for name, (_, rows) in restored.items()})
