"""Producer -> consumer edges from three kinds of evidence.

DEPENDENCY     a producer writes a table that the consumer reads
TRIGGER        a job task started a pipeline update
TABLE_TRIGGER  a producer writes a table whose update starts a job

Wide-write tables (more writers than the cap) never link writers to readers:
they would multiply into a near-cartesian edge set and carry no causal signal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.config import Config

PAIR = ["producer_kind", "producer_key", "consumer_kind", "consumer_key"]
def _empty_tables():
    return F.array().cast(T.ArrayType(T.StringType()))


def _dependency_rows(writes_capped: DataFrame, reads: DataFrame) -> DataFrame:
    """(pair, table) rows: writer and reader share a capped table."""
    w = writes_capped.select(
        F.col("entity_kind").alias("producer_kind"),
        F.col("entity_key").alias("producer_key"),
        "table_full_name")
    r = reads.select(
        F.col("entity_kind").alias("consumer_kind"),
        F.col("entity_key").alias("consumer_key"),
        "table_full_name")
    return (
        w.join(r, "table_full_name")
        .filter(~((F.col("producer_kind") == F.col("consumer_kind"))
                  & (F.col("producer_key") == F.col("consumer_key"))))
    )


def dependency_edges(writes_capped: DataFrame, reads: DataFrame) -> DataFrame:
    """One DEPENDENCY edge per (writer, reader) of a common capped table."""
    return (
        _dependency_rows(writes_capped, reads)
        .groupBy(*PAIR)
        .agg(F.sort_array(F.collect_set("table_full_name")).alias("edge_tables"))
        .select(*PAIR, F.lit("DEPENDENCY").alias("edge_kind"), "edge_tables")
    )


def _trigger_pairs(updates: DataFrame, cfg: Config) -> DataFrame:
    job_id = F.col("trigger_details.job_task.job_id")
    since = F.lit(cfg.lineage_since_ts)
    end, start = F.col("period_end_time"), F.col("period_start_time")
    return (
        updates.filter(
            (F.col("workspace_id") == F.lit(cfg.workspace_id))
            # coalesce(end, start) >= since, written so the scan can push it
            & ((end >= since) | (end.isNull() & (start >= since)))
            # numeric job ids only: drops sentinels such as SQL_SCHEDULE
            & job_id.rlike(r"\A[0-9]+\z"))
        .select(job_id.alias("producer_key"), F.col("pipeline_id").alias("consumer_key"))
        .distinct()
    )


def trigger_edges(updates: DataFrame, cfg: Config) -> DataFrame:
    """JOB -> PIPELINE orchestration edges from updates started by a job task."""
    return _trigger_pairs(updates, cfg).select(
        F.lit("JOB").alias("producer_kind"), "producer_key",
        F.lit("PIPELINE").alias("consumer_kind"), "consumer_key",
        F.lit("TRIGGER").alias("edge_kind"), _empty_tables().alias("edge_tables"))


def declared_trigger_tables(latest_job_rows: DataFrame) -> DataFrame:
    """(job_id, table) for every table-update trigger of a live job definition."""
    return (
        latest_job_rows.filter(F.col("delete_time").isNull())
        .select("job_id", F.explode(F.col("trigger.table_update.table_names")).alias("table_full_name"))
        .filter(F.col("table_full_name").isNotNull())
        .distinct()
    )


def _table_trigger_rows(latest_job_rows: DataFrame, writes_capped: DataFrame) -> DataFrame:
    triggers = declared_trigger_tables(latest_job_rows)
    return (
        writes_capped.join(triggers, "table_full_name")
        .filter(~((F.col("entity_kind") == F.lit("JOB")) & (F.col("entity_key") == F.col("job_id"))))
        .select(
            F.col("entity_kind").alias("producer_kind"),
            F.col("entity_key").alias("producer_key"),
            F.lit("JOB").alias("consumer_kind"),
            F.col("job_id").alias("consumer_key"),
            "table_full_name")
    )


def table_trigger_edges(latest_job_rows: DataFrame, writes_capped: DataFrame) -> DataFrame:
    """TABLE_TRIGGER edges: writer of a capped table -> job started by its update."""
    return (
        _table_trigger_rows(latest_job_rows, writes_capped)
        .groupBy(*PAIR)
        .agg(F.sort_array(F.collect_set("table_full_name")).alias("edge_tables"))
        .select(*PAIR, F.lit("TABLE_TRIGGER").alias("edge_kind"), "edge_tables")
    )


def merged_edges(writes_capped: DataFrame, reads: DataFrame, updates: DataFrame,
                 latest_job_rows: DataFrame, cfg: Config) -> DataFrame:
    """One edge per producer-consumer pair with all of its evidence.

    The three evidence kinds are unioned as (pair, kind, table) rows and
    grouped once, so the merge costs a single shuffle on the pair.
    """
    dep = _dependency_rows(writes_capped, reads).select(
        *PAIR, F.lit("DEPENDENCY").alias("edge_kind"), "table_full_name")
    tt = _table_trigger_rows(latest_job_rows, writes_capped).select(
        *PAIR, F.lit("TABLE_TRIGGER").alias("edge_kind"), "table_full_name")
    trg = _trigger_pairs(updates, cfg).select(
        F.lit("JOB").alias("producer_kind"), "producer_key",
        F.lit("PIPELINE").alias("consumer_kind"), "consumer_key",
        F.lit("TRIGGER").alias("edge_kind"),
        F.lit(None).cast("string").alias("table_full_name"))
    return (
        dep.unionByName(tt).unionByName(trg)
        .groupBy(*PAIR)
        .agg(F.sort_array(F.collect_set("edge_kind")).alias("edge_kinds"),
             F.sort_array(F.collect_set("table_full_name")).alias("edge_tables"))
        .withColumn("edge_table_count", F.size("edge_tables"))
    )


def edge_snapshot(merged: DataFrame, owners: DataFrame, shared: DataFrame) -> DataFrame:
    """The persisted edge table: EDGE rows with endpoint owners + SHARED_TABLE rows."""
    po = owners.select(F.col("entity_kind").alias("producer_kind"),
                       F.col("entity_key").alias("producer_key"),
                       F.col("lineage_created_by").alias("producer_lineage_owner"))
    co = owners.select(F.col("entity_kind").alias("consumer_kind"),
                       F.col("entity_key").alias("consumer_key"),
                       F.col("lineage_created_by").alias("consumer_lineage_owner"))
    edges = (
        merged.join(po, ["producer_kind", "producer_key"], "left")
        .join(co, ["consumer_kind", "consumer_key"], "left")
        .select(F.lit("EDGE").alias("result_type"), *PAIR, "edge_kinds", "edge_tables",
                "edge_table_count", "producer_lineage_owner", "consumer_lineage_owner",
                F.lit(None).cast("string").alias("table_full_name"),
                F.lit(None).cast("bigint").alias("writer_count"))
    )
    shared_rows = shared.select(
        F.lit("SHARED_TABLE").alias("result_type"),
        *[F.lit(None).cast("string").alias(c) for c in PAIR],
        F.lit(None).cast("array<string>").alias("edge_kinds"),
        F.lit(None).cast("array<string>").alias("edge_tables"),
        F.lit(None).cast("int").alias("edge_table_count"),
        F.lit(None).cast("string").alias("producer_lineage_owner"),
        F.lit(None).cast("string").alias("consumer_lineage_owner"),
        "table_full_name", F.col("writer_count").cast("bigint"))
    return edges.unionByName(shared_rows)


def endpoint_owners(snapshot_edges: DataFrame) -> DataFrame:
    """Owner of every edge endpoint as recorded on the EDGE rows."""
    p = snapshot_edges.select(F.col("producer_kind").alias("entity_kind"),
                              F.col("producer_key").alias("entity_key"),
                              F.col("producer_lineage_owner").alias("owner"))
    c = snapshot_edges.select(F.col("consumer_kind").alias("entity_kind"),
                              F.col("consumer_key").alias("entity_key"),
                              F.col("consumer_lineage_owner").alias("owner"))
    return p.unionByName(c).groupBy("entity_kind", "entity_key").agg(F.max("owner").alias("owner"))
