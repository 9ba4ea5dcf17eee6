"""One trustworthy row per transfer from the raw loads.

Raw rows repeat: batches are loaded twice, and a pending transfer comes again
with its final status.  They also spell the same country or channel in several
ways.  Here spellings are repaired first, then rows that stay unusable are set
aside with the columns at fault, and the best row of each transfer is kept.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxflows.config import ACCEPTED_STATUSES, DEFAULT, Settings
from fxflows.operators import dims
from fxflows.operators.staging import TRANSFER_COLUMNS

#: Accepted values of each column that is repaired.
ACCEPTED = {
    "source_country": [row[0] for row in dims.COUNTRIES],
    "dest_country": [row[0] for row in dims.COUNTRIES],
    "source_currency": [row[0] for row in dims.CURRENCIES],
    "dest_currency": [row[0] for row in dims.CURRENCIES],
    "channel": [row[0] for row in dims.CHANNELS],
    "status": list(ACCEPTED_STATUSES),
}
OPTIONAL = ("transfer_time",)


def _accented() -> dict[str, str]:
    """Latin letters with an accent and the letter below it."""
    letters = [chr(c) for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))]
    plain = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    return {letter: below for letter, below in plain.items() if below != letter}


def folded(text: Column) -> Column:
    """``text`` without case, accents and surrounding white space."""
    letters = _accented()
    bare = F.translate(F.regexp_replace(text, r"(?U)^\s+|\s+$|\p{M}", ""), "".join(letters), "".join(letters.values()))
    return F.lower(bare)


def repaired(column: str) -> Column:
    """The accepted value that a column's text spells, else the text as it is.

    Most values are right already and skip the comparison."""
    values, text = ACCEPTED[column], F.col(column)
    known = F.create_map(*[F.lit(x) for value in values for x in (value.lower(), value)])
    return F.when(text.isin(*values), text).otherwise(F.coalesce(F.element_at(known, folded(text)), text))


def judged_transfers(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Raw rows with repaired spellings and ``faults``: the columns that hold no
    value, no accepted value, or a day outside the calendar."""
    fixed = raw.withColumns({column: repaired(column) for column in ACCEPTED})

    def at_fault(column: str) -> Column:
        bad = F.lit(False) if column in OPTIONAL else F.col(column).isNull()
        if column in ACCEPTED:
            bad = bad | ~F.col(column).isin(*ACCEPTED[column])
        if column == "transfer_date":
            bad = bad | ~F.col(column).between(F.lit(settings.calendar_start), F.lit(settings.calendar_end))
        return F.when(bad, F.lit(column))

    columns = [*TRANSFER_COLUMNS, "batch_id", "landed_at"]
    return fixed.select(*columns, F.array_compact(F.array(*[at_fault(c) for c in columns])).alias("faults"))


def usable(judged: DataFrame) -> DataFrame:
    """The best usable row of each transfer.

    A final status beats PENDING, then the latest load wins, then the larger
    batch, then the larger values column by column, so the choice doesn't depend
    on the order of rows and loading rows again changes nothing.
    """
    best = F.max(F.struct((F.col("status") != "PENDING").alias("final"), "landed_at", "batch_id", *TRANSFER_COLUMNS))
    rows = judged.where(F.size("faults") == 0).groupBy("transfer_id").agg(best.alias("best"))
    return rows.select(*[F.col(f"best.{column}").alias(column) for column in TRANSFER_COLUMNS])


def unusable(judged: DataFrame) -> DataFrame:
    """Rows that cannot be used, with the columns at fault."""
    return judged.where(F.size("faults") > 0)


# Reference SQL (DuckDB dialect).
def _repair_sql() -> str:
    def spelled(column: str) -> str:
        cases = " ".join(
            "WHEN lower(strip_accents(trim({c}))) = '{low}' THEN '{v}'".format(c=column, low=v.lower().replace("'", "''"), v=v.replace("'", "''"))
            for v in ACCEPTED[column]
        )
        return f"CASE {cases} END AS {column}"

    columns = ", ".join(spelled(c) if c in ACCEPTED else c for c in TRANSFER_COLUMNS)
    complete = " AND ".join(f"{c} IS NOT NULL" for c in TRANSFER_COLUMNS if c not in OPTIONAL)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in TRANSFER_COLUMNS)
    return f"""
WITH spelled AS (SELECT {columns}, batch_id, landed_at FROM raw_transfers),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transfer_id
        ORDER BY status <> 'PENDING' DESC, landed_at DESC, batch_id DESC, {order}) AS place
    FROM spelled WHERE {complete} AND transfer_date BETWEEN DATE '2024-01-01' AND DATE '2027-12-31'
)
SELECT {", ".join(TRANSFER_COLUMNS)} FROM ranked WHERE place = 1
"""


REPAIR_TRANSFERS_SQL = _repair_sql()
