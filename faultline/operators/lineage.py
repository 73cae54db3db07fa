"""Scoped lineage, workload resolution and table fan-out.

Scoping is a narrow filter over the largest input; the workspace and date
bounds are literals so the Parquet scan receives them as pushed filters.
Reads, writes and owners are derived from one scan in `rollups`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.config import Config
from faultline.functions.entities import entity_key, entity_kind


def lineage_direct_window(lineage: DataFrame, cfg: Config) -> DataFrame:
    """Rows of one workspace inside the look-back date window with direct access."""
    return lineage.filter(
        (F.col("workspace_id") == F.lit(cfg.workspace_id))
        & (F.col("event_date") >= F.lit(cfg.lineage_since_date))
        & (F.col("direct_access") == F.lit(True))
    )


def resolve_entities(lineage: DataFrame, cfg: Config) -> DataFrame:
    """Scoped rows resolved to (entity_kind, entity_key) by metadata precedence.

    Rows with no workload, or of a kind outside JOB/PIPELINE and the
    configured consumer kinds, are dropped. Repeats are kept.
    """
    scoped = lineage_direct_window(lineage, cfg)
    return (
        scoped.select(
            entity_kind().alias("entity_kind"),
            entity_key().alias("entity_key"),
            "created_by",
            "source_table_full_name",
            "target_table_full_name",
        )
        .filter(F.col("entity_kind").isin(*cfg.allowed_kinds))
    )


def table_fanout(writes: DataFrame, cfg: Config) -> DataFrame:
    """Distinct writers per table; `is_shared` when above the fan-out cap.

    `writes` is already distinct per (kind, key, table), so a plain count is
    the distinct-writer count and aggregates map-side even for a hot table.
    """
    return (
        writes.groupBy("table_full_name")
        .agg(F.count(F.lit(1)).alias("writer_count"))
        .withColumn("is_shared", F.col("writer_count") > F.lit(cfg.max_table_fanout))
    )


def shared_tables(fanout: DataFrame) -> DataFrame:
    """Wide-write sinks excluded from dependency edges."""
    return fanout.filter("is_shared").select("table_full_name", "writer_count")


def capped_writes(writes: DataFrame, fanout: DataFrame) -> DataFrame:
    """Writes of tables at or under the cap (the only ones that make edges)."""
    capped = fanout.filter(~F.col("is_shared")).select("table_full_name")
    return writes.join(capped, "table_full_name", "left_semi")
