"""Display formats of the report figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped_digits(col: Column) -> Column:
    """Whole number with a plain space between groups of three digits."""
    return F.regexp_replace(F.format_number(col.cast("decimal(38,0)"), 0), ",", " ")


def percent_text(col: Column, digits: int) -> Column:
    """Number with a fixed count of decimals, a point, then ' %'."""
    return F.concat(F.format_string(f"%.{digits}f", col), F.lit(" %"))
