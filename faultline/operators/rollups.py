"""Single-pass rollups of the two large inputs.

Lineage is scanned once into distinct (entity, role, table) rows that carry
the greatest created_by seen, from which reads, writes and owners all
derive. The pipeline-update timeline is scanned once into one row per
update carrying both the refresh-only outcome and the all-types activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.config import PRODUCER_KINDS, REFRESH_UPDATE_TYPES, Config
from faultline.operators.lineage import resolve_entities
from faultline.operators.state import _since, _slice_time


def entity_tables(lineage: DataFrame, cfg: Config) -> DataFrame:
    """Distinct (entity_kind, entity_key, role, table_full_name) with max created_by.

    role is 'R' (table read), 'W' (table written) or 'O' (row touches no
    named table; kept so its created_by still counts for the owner).
    """
    r = resolve_entities(lineage, cfg)
    read, written = F.col("source_table_full_name"), F.col("target_table_full_name")
    entries = F.array(
        F.struct(F.lit("R").alias("role"), read.alias("t")),
        F.struct(F.lit("W").alias("role"), written.alias("t")),
        F.struct(F.when(read.isNull() & written.isNull(), F.lit("O")).alias("role"), F.lit(None).cast("string").alias("t")))
    return (r.select("entity_kind", "entity_key", "created_by", F.explode(entries).alias("e"))
            .where(F.col("e.t").isNotNull() | (F.col("e.role") == "O"))
            .groupBy("entity_kind", "entity_key", F.col("e.role").alias("role"),
                     F.col("e.t").alias("table_full_name"))
            .agg(F.max("created_by").alias("created_by")))


def writes_from(et: DataFrame) -> DataFrame:
    return (et.filter((F.col("role") == "W") & F.col("entity_kind").isin(*PRODUCER_KINDS))
            .select("entity_kind", "entity_key", "table_full_name"))


def reads_from(et: DataFrame) -> DataFrame:
    return et.filter(F.col("role") == "R").select("entity_kind", "entity_key", "table_full_name")


def owners_from(et: DataFrame) -> DataFrame:
    return et.groupBy("entity_kind", "entity_key").agg(F.max("created_by").alias("lineage_created_by"))


def update_rollup(timeline: DataFrame, cfg: Config) -> DataFrame:
    """One row per (pipeline_id, update_id) seen in the failure window.

    Refresh columns consider only REFRESH/FULL_REFRESH slices; `active_time`
    considers every update type.
    """
    t = _slice_time()
    refresh = F.col("update_type").isin(*REFRESH_UPDATE_TYPES)

    def last(col: str):
        return F.max(F.when(refresh & F.col(col).isNotNull(), F.struct(t.alias("t"), F.col(col).alias("v"))))["v"]

    return (timeline.filter((F.col("workspace_id") == F.lit(cfg.workspace_id)) & _since(cfg.failure_since_ts))
            .groupBy("pipeline_id", "update_id")
            .agg(F.max(F.when(refresh, t)).alias("update_time"),
                 last("result_state").alias("result_state"),
                 last("update_type").alias("update_type"),
                 F.max(t).alias("active_time")))


def dlt_updates_from(rollup: DataFrame) -> DataFrame:
    return (rollup.filter(F.col("update_time").isNotNull())
            .select("pipeline_id", "update_id", "update_time", "result_state", "update_type"))


def pipeline_activity_from(rollup: DataFrame) -> DataFrame:
    return (rollup.groupBy("pipeline_id").agg(F.max("active_time").alias("last_activity_time"))
            .select(F.lit("PIPELINE").alias("entity_kind"), F.col("pipeline_id").alias("entity_key"),
                    "last_activity_time"))
