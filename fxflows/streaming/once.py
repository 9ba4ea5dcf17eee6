"""Hand every landed item to a load exactly once.

An item is known by its own name (a landed file, a response id), never by the
Parquet file that holds it, so it makes no difference how a landing table is
split into files, replaced by a larger one or read again.

A run first writes down which items it claims and when they arrived, then loads
them, then marks the claim as done.  A run that finds a claim without its mark
loads exactly those items again before it looks for new ones.

To find new items only their names are read.  The items' contents are then read
by their time of arrival, so Spark skips the stored parts that earlier runs
have loaded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxflows.sources.tables import committed, folder_exists


def claimed_rows(landing: DataFrame, claim: DataFrame, key: str, arrived: str) -> DataFrame:
    """All rows of the claimed items, read from the span in which they arrived."""
    span = claim.agg(F.min("first_arrival"), F.max("last_arrival")).first()
    within = F.col(arrived).between(F.lit(span[0]), F.lit(span[1]))
    return landing.where(within | F.col(arrived).isNull()).join(claim.select(key), key, "left_semi")


def load_once(
    spark: SparkSession, landing: DataFrame, key: str, arrived: str, ledger_dir: str, load: Callable[[DataFrame, int], None]
) -> int:
    """Call ``load(rows, epoch)`` with all rows of the items not loaded before.

    ``landing`` is the whole landing table, ``key`` the column that names an item
    and ``arrived`` the one that says when a row landed; rows without a name are
    ignored.  Returns the number of the last epoch, -1 before anything has
    landed.  ``load`` must leave alone what an earlier attempt at the same epoch
    has written.
    """
    claims, done = f"{ledger_dir}/claimed", f"{ledger_dir}/done"

    def run(epoch: int) -> None:
        mine = spark.read.parquet(f"{claims}/epoch={epoch}")
        load(claimed_rows(landing, mine, key, arrived), epoch)
        mine.limit(0).write.mode("overwrite").parquet(f"{done}/epoch={epoch}")

    names = landing.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(arrived).alias("first_arrival"), F.max(arrived).alias("last_arrival")
    )
    last = -1
    if folder_exists(spark, claims):
        seen = spark.read.parquet(claims)
        last = seen.agg(F.max("epoch")).first()[0]
        if not committed(spark, f"{done}/epoch={last}"):
            run(last)
        names = names.join(seen, key, "left_anti")
    if names.isEmpty():
        return last
    names.write.mode("overwrite").parquet(f"{claims}/epoch={last + 1}")
    run(last + 1)
    return last + 1
