"""Walks through hubs, found once for all that use them.

Where hundreds of jobs feed one orchestrator, each of them reaches everything behind it.
A walk from one node therefore stops at hubs, what lies behind a hub is found once, and
both are joined at the end. The work grows with the nodes before a hub plus those behind
it, where plain walks grow with their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import materialize

# The rows behind one hub are dealt out to so many tasks.
PARTS = 32
TASKS = 2 * PARTS


def hubs(arc: DataFrame) -> DataFrame:
    """(hub): nodes of distinct arcs (src, dst) with more ways through them (ways in times
    ways out) than the graph has arcs. There are at most as many as the root of that number."""
    ways_in = arc.groupBy(F.col("dst").alias("hub")).agg(F.count(F.lit(1)).alias("_in"))
    ways_out = arc.groupBy(F.col("src").alias("hub")).agg(F.count(F.lit(1)).alias("_out"))
    return materialize(ways_in.join(ways_out, "hub").where(F.col("_in") * F.col("_out") > arc.count()).select("hub"))


def behind_hubs(starts: DataFrame, far: DataFrame, by: str = "hub") -> DataFrame:
    """Join walks that end at a hub (hub, ...) with those that go on from it (hub, node, ...).
    `by` names another column where the hubs are grouped."""
    part = F.pmod(F.xxhash64("node"), F.lit(PARTS)).cast("int")
    key = [by, "_part"]
    # a fixed number of tasks: both sides are small, so adaptive execution would join them in one
    return (far.withColumn("_part", part).repartition(TASKS, *key)
            .join(starts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).repartition(TASKS, *key), key)
            .drop("_part"))
