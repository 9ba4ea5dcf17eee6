"""Fixed schemas of the raw tables and the published result tables.

Raw schemas are never inferred: a guess needs a pass over the data and can
change from one delivery to the next.  Result schemas are applied with ``conform`` so
every job returns exactly the declared column names, order and types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RAW_TRANSFERS = (
    "transfer_id string, transfer_date date, transfer_time string, "
    "source_country string, dest_country string, source_currency string, "
    "dest_currency string, channel string, amount decimal(18,2), "
    "fee decimal(18,2), status string, batch_id bigint, landed_at timestamp"
)

# The eleven transfer fields a load batch carries.
TRANSFER_FIELDS = (
    "transfer_id string, transfer_date date, transfer_time string, "
    "source_country string, dest_country string, source_currency string, "
    "dest_currency string, channel string, amount decimal(18,2), "
    "fee decimal(18,2), status string"
)

RAW_RATES = (
    "rate_date date, base_currency string, quote_currency string, "
    "rate decimal(18,9), fetched_at timestamp"
)

TRANSFER_LANDING = (
    "batch_id bigint, file_name string, line_no int, line string, landed_at timestamp"
)

RATE_PAYLOADS = "payload_id bigint, fetched_at timestamp, request string, body string"

INDICATOR_PAYLOADS = (
    "payload_id bigint, indicator string, fetched_at timestamp, body string"
)

# Required (non-NULL) fields checked before any raw write.
REQUIRED_TRANSFER_FIELDS = (
    "transfer_id", "transfer_date", "source_country", "dest_country",
    "source_currency", "dest_currency", "channel", "amount", "fee", "status",
)
REQUIRED_RATE_FIELDS = (
    "rate_date", "base_currency", "quote_currency", "rate", "fetched_at",
)


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the DDL's columns, in its order, cast to its types."""
    cols: list[Column] = [
        F.col(f.name).cast(f.dataType).alias(f.name) for f in struct(ddl).fields
    ]
    return df.select(*cols)
