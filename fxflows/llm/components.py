"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxflows.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """Group the ends of links (``a``, ``b``, bigint) into components.

    Returns ``node`` and ``root``, one row per node that has a link to another
    node; nodes of one component share a root, which is one of them.  Links
    with a null end are ignored.

    Each round every node moves to the neighbour (or itself) that comes first
    in a random order drawn anew, and links inside a merged group vanish, so
    the graph shrinks by a constant factor whatever its shape.  Nothing is
    collected, and a node with very many links only ever meets a minimum.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    both = edges.union(edges.select("b", "a"))
    member = both.select(F.col("a").alias("node")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        def order(name: str, turn: int = turn):
            return F.xxhash64(F.lit(turn), F.col(name))

        step = (
            edges.union(edges.select("b", "a"))
            .groupBy("a")
            .agg(F.min(F.struct(order("b").alias("at"), F.col("b").alias("to"))).alias("next"))
            .select(F.col("a").alias("old"), F.when(order("a") < F.col("next.at"), F.col("a")).otherwise(F.col("next.to")).alias("new"))
        )
        step = stored(step, "hops")
        member = stored(
            member.join(step, member.root == step.old, "left").select("node", F.coalesce("new", "root").alias("root")), "members"
        )
        moved = edges.join(step, edges.a == step.old).select(F.col("new").alias("a"), "b")
        moved = moved.join(step, moved.b == step.old).select("a", F.col("new").alias("b"))
        edges = stored(
            moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links"
        )
        turn += 1
    return member
