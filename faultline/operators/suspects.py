"""What changed before a failure: definition changes of failing producers and all upstream of them.

A definition with very many versions is cut into stretches of time; each stretch takes
over the last version of the one before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.config import Config
from faultline.functions.entities import canonical_id
from faultline.operators.traverse import hops
from faultline.session import materialize

STRETCH_DAYS = 30


def _stretch(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / (STRETCH_DAYS * 86_400_000_000))


def definition_changes(history: DataFrame, kind: str, key: str, cfg: Config) -> DataFrame:
    """One row per version in a change history.

    suspect_id, change_time, until (the next change), versions (so far) and
    changed_columns (null for the first version). Maps are compared without order."""
    columns = sorted(set(history.columns) - {"workspace_id", key, "change_time"})
    plain = [F.array_sort(F.map_entries(c)).alias(c) if isinstance(history.schema[c].dataType, T.MapType) else F.col(c)
             for c in columns]
    rows = (history.where(F.col("workspace_id") == cfg.workspace_id).dropDuplicates([key, "change_time"])
            .select(canonical_id(F.lit(kind), F.col(key)).alias("suspect_id"), "change_time",
                    _stretch(F.col("change_time")).alias("stretch"), F.struct(*plain).alias("now")))
    inside = Window.partitionBy("suspect_id", "stretch").orderBy("change_time")
    across = Window.partitionBy("suspect_id").orderBy("stretch")
    parts = (rows.groupBy("suspect_id", "stretch")
             .agg(F.max_by("now", "change_time").alias("last"), F.min("change_time").alias("first"), F.count(F.lit(1)).alias("n"))
             .select("suspect_id", "stretch", F.lag("last").over(across).alias("last"), F.lead("first").over(across).alias("next"),
                     (F.sum("n").over(across) - F.col("n")).alias("earlier")))
    placed = rows.join(parts, ["suspect_id", "stretch"]).select(
        "suspect_id", "change_time", "now", F.coalesce(F.lag("now").over(inside), "last").alias("before"),
        F.coalesce(F.lead("change_time").over(inside), "next").alias("until"),
        (F.col("earlier") + F.row_number().over(inside)).alias("versions"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in columns]))
    return placed.select("suspect_id", "change_time", "until", "versions",
                         F.when(F.col("before").isNotNull(), changed).alias("changed_columns"))


def suspect_changes(outages: DataFrame, arcs: DataFrame, changes: DataFrame, cfg: Config) -> DataFrame:
    """Last change, before each open outage began, of the failing entity and of all that feeds it."""
    # at most one row per entity, read by the walk and twice after it
    down = materialize(outages.where(F.col("ended_at").isNull() & (F.col("last_failed_time") >= F.lit(cfg.failure_since_ts)))
                       .select(canonical_id("entity_kind", "entity_key").alias("id"), "started_at"))
    ids = down.select(F.col("id").alias("root"))
    upstream = hops(ids, arcs, cfg.incident_depth, reverse=True).select("root", "node", "hop")
    suspects = (ids.select("root", F.col("root").alias("node"), F.lit(0).alias("hop")).unionByName(upstream)
                .toDF("id", "suspect_id", "hop").join(down, "id").withColumn("stretch", _stretch(F.col("started_at"))))
    # a version is listed in every stretch in which it was the current one
    end = F.least(F.coalesce("until", F.lit(cfg.as_of)), F.lit(cfg.as_of))
    current = changes.where(F.col("change_time") <= F.lit(cfg.as_of)).withColumn(
        "stretch", F.explode(F.sequence(_stretch(F.col("change_time")), _stretch(end))))
    return (suspects.join(current, ["suspect_id", "stretch"])
            .where((F.col("change_time") <= F.col("started_at")) & (F.col("until").isNull() | (F.col("until") > F.col("started_at"))))
            .select("id", "suspect_id", "hop", "started_at", F.col("change_time").alias("last_change"), "versions",
                    "changed_columns"))
