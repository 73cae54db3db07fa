"""How many producers were down, and how many assets that exposed, over time.

Points of time are bits: every entity has one long per 64 of them, and whatever is
downstream takes over the bits by `bit_or`. So one pass along the edges answers all
points of time at once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.config import TERMINAL_TYPES
from faultline.functions.entities import canonical_id
from faultline.operators.bitsets import BLOCK
from faultline.session import materialize

TICK = 30 * 60 * 1_000_000


def down_ticks(finished: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """(id, block, bits): the ticks at which an entity's last run of the past `days` had failed.

    Ticks are half hours and count from `days` before `as_of` (0) up to `as_of`."""
    window = days * 86_400_000_000
    last_tick = window // TICK
    since = F.unix_micros("time") - F.unix_micros(F.lit(as_of)) + window
    runs = (finished.withColumn("tick", F.greatest(F.lit(0), F.ceil(since / TICK)))
            .withColumn("final", F.floor((since + window) / TICK)).where(f"tick <= {last_tick} and final >= 0"))
    # only the last run before each tick matters, so an entity has one row per tick at most
    latest = (runs.groupBy(canonical_id("entity_kind", "entity_key").alias("id"), "tick")
              .agg(F.max(F.struct("time", "run", "failed", "final")).alias("r")))
    following = F.lead("tick").over(Window.partitionBy("id").orderBy("tick"))
    return (latest.withColumn("final", F.least("r.final", following - 1, F.lit(last_tick))).where("r.failed and final >= tick")
            .select("id", F.explode(F.sequence("tick", "final")).alias("tick"))
            .groupBy("id", F.floor(F.col("tick") / BLOCK).alias("block"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("tick") % BLOCK).cast("int"))).alias("bits")))


def exposure_trend(down: DataFrame, arcs: DataFrame, as_of: dt.datetime, days: int, depth: int) -> DataFrame:
    """Per tick: entities down, and assets and business surfaces within `depth` arcs below them.

    `down` comes from `down_ticks`. Assets that are down themselves do not count as exposed."""
    down = materialize(down)
    arcs = materialize(arcs.select(F.col("src").alias("id"), "dst").distinct())
    levels = [down]
    for _ in range(depth):
        levels.append(materialize(levels[-1].join(arcs, "id").groupBy(F.col("dst").alias("id"), "block")
                                  .agg(F.bit_or("bits").alias("bits"))))
    reached = (reduce(DataFrame.unionByName, levels[1:]).groupBy("id", "block").agg(F.bit_or("bits").alias("bits"))
               .join(down.withColumnRenamed("bits", "own"), ["id", "block"], "left")
               .select("id", "block", F.expr("bits & ~coalesce(own, 0L)").alias("bits"), F.lit(False).alias("is_down")))
    surface = F.lower(F.substring_index("id", ":", 1)).isin(*TERMINAL_TYPES)
    marked = F.filter(F.sequence(F.lit(0), F.lit(BLOCK - 1)), lambda k: F.call_function("getbit", F.col("bits"), k) == 1)
    counts = (down.withColumn("is_down", F.lit(True)).unionByName(reached)
              .select("is_down", surface.alias("surface"), "block", F.explode(marked).alias("k"))
              .groupBy((F.col("block") * BLOCK + F.col("k")).alias("n"))
              .agg(F.count_if("is_down").alias("down"), F.count_if(~F.col("is_down")).alias("exposed_assets"),
                   F.count_if(~F.col("is_down") & F.col("surface")).alias("exposed_surfaces")))
    ticks = down.sparkSession.range(days * 86_400_000_000 // TICK + 1).toDF("n")
    start = F.unix_micros(F.lit(as_of - dt.timedelta(days=days)))
    return ticks.join(counts, "n", "left").select(
        F.timestamp_micros(start + F.col("n") * TICK).alias("tick"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("down", "exposed_assets", "exposed_surfaces")])
