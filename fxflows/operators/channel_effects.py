"""Fee rates of the payment channels on equal footing.

A channel that mostly serves dear corridors looks dear itself.  Here every
transfer's fee rate is explained as an effect of its channel plus an effect of
its corridor, by least squares over all transfers, and channels are compared by
their own effect.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxflows.operators import dims
from fxflows.operators.marts import successful

REFERENCE_CHANNEL = "mobile_money"
CORRIDOR = ["source_country", "dest_country"]


def effects_against(reference: str, own: dict[str, float], shared: dict[tuple[str, str], float]) -> dict[str, float]:
    """Solve the channels' normal equations; the effect of each channel that a
    chain of shared corridors links to ``reference``, whose own effect is 0.

    ``own`` holds each channel's fee rates summed up as differences from the
    means of their corridors, and ``shared`` the weight of every two channels.
    """
    linked, added = set(), {reference} & own.keys()
    while added:
        linked |= added
        added = {b for a, b in shared if a in added} - linked
    others = sorted(linked - {reference})
    matrix = np.array([[-shared.get((a, b), 0.0) for b in others] for a in others]).reshape(len(others), len(others))
    # A channel's rows in its corridors, less what its corridors' means owe to itself.
    for i, a in enumerate(others):
        matrix[i, i] = sum(weight for (x, y), weight in shared.items() if x == a and y != a)
    effects = np.linalg.solve(matrix, np.array([own[a] for a in others]))
    return dict(zip(others, effects.tolist())) | {c: 0.0 for c in linked & {reference}}


def adjusted_channel_costs(wide: DataFrame, spark: SparkSession, reference: str = REFERENCE_CHANNEL) -> DataFrame:
    """Each channel's fee rate above that of ``reference``, in percentage
    points: as it stands, and with the corridors' differences taken out.

    Transfers are added up per channel and corridor.  The corridors' effects are
    eliminated on Spark, which leaves one equation per channel; only these are
    solved on the driver, so what it holds grows with the number of channels alone.
    The adjusted figure is NULL for channels that no chain of shared corridors
    links to ``reference``, and both are NULL if nobody used ``reference``.
    """
    known = successful(wide).where(" AND ".join(f"{c} IS NOT NULL" for c in ["channel", *CORRIDOR, "fee_pct"]))
    cells = known.groupBy("channel", *CORRIDOR).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("fee_pct").cast("decimal(38,16)")).cast("double").alias("total")
    ).persist()
    try:
        corridors = cells.groupBy(*CORRIDOR).agg(F.sum("n").alias("corridor_n"), F.sum("total").alias("corridor_total"))
        placed = cells.join(corridors, CORRIDOR)
        beyond = F.col("total") - F.col("n") * F.col("corridor_total") / F.col("corridor_n")
        channels = placed.groupBy("channel").agg(
            F.sum("n").alias("transfers"), (F.sum("total") / F.sum("n")).alias("mean"), F.sum(beyond).alias("beyond")
        ).collect()
        other = cells.select(*CORRIDOR, F.col("channel").alias("other"), F.col("n").alias("other_n"))
        weight = F.sum(F.col("n") * F.col("other_n").cast("double") / F.col("corridor_n"))
        shared = placed.join(other, CORRIDOR).groupBy("channel", "other").agg(weight.alias("weight")).collect()
    finally:
        cells.unpersist()

    effects = effects_against(reference, {r.channel: r.beyond for r in channels}, {(r.channel, r.other): r.weight for r in shared})
    base = next((r.mean for r in channels if r.channel == reference), None)
    rows = [(r.channel, r.transfers, None if base is None else r.mean - base, effects.get(r.channel)) for r in channels]
    ddl = "channel string, transfers bigint, extra_pct double, adjusted_extra_pct double"
    return dims.literal_table(spark, rows, ddl) if rows else spark.createDataFrame([], ddl)
