"""Graph nodes: the candidate universe and its three node families.

Candidates are every entity that is failing, recently active or touches an
edge. JOB and PIPELINE candidates with a usable current definition become
registered nodes; everything else (leaf consumers, entities without
metadata, deleted-and-healthy or monitoring-tagged ones) becomes an
unregistered node, so no edge ever loses an endpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.entities import canonical_id, deleted_suffix, short_fallback_name, fallback_name

NODE_COLUMNS = [
    "id", "entity_id", "type", "subtype", "name", "description", "creator_email", "run_as_email",
    "is_failed", "last_failed_time", "first_failed_time", "failure_count", "failure_detail",
    "last_activity_time", "created_time",
]
KEY = ["entity_kind", "entity_key"]


def candidate_entities(failures: DataFrame, activity: DataFrame, merged: DataFrame) -> DataFrame:
    """Distinct (kind, key) over open failures, recent activity and edge endpoints."""
    parts = [
        failures.select(*KEY),
        activity.select(*KEY),
        merged.select(F.col("producer_kind").alias("entity_kind"), F.col("producer_key").alias("entity_key")),
        merged.select(F.col("consumer_kind").alias("entity_kind"), F.col("consumer_key").alias("entity_key")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().select(canonical_id("entity_kind", "entity_key").alias("id"), *KEY)


def candidate_state(candidates: DataFrame, failures: DataFrame, activity: DataFrame,
                    edge_owner: DataFrame) -> DataFrame:
    """Candidates with failure, activity and edge-owner columns attached once."""
    return (candidates.join(failures, KEY, "left").join(activity, KEY, "left")
            .join(edge_owner, KEY, "left")
            .withColumn("is_failed", F.col("last_failed_time").isNotNull()))


def node_table(state: DataFrame, jobs_latest: DataFrame, dlt_latest: DataFrame) -> DataFrame:
    """All graph nodes in one pass, with `family` = JOB, PIPELINE or UNREGISTERED.

    A JOB/PIPELINE candidate is registered when it has a current definition
    that is not deleted, or is deleted but still failing. Every other
    candidate (leaf consumers, entities without usable metadata, deleted and
    healthy or monitoring-tagged ones) is an unregistered node.
    """
    j = jobs_latest.select(
        F.lit("JOB").alias("entity_kind"), F.col("job_id").alias("entity_key"), F.lit(True).alias("_j"),
        F.col("name").alias("j_name"), F.col("description").alias("j_desc"),
        F.col("delete_time").alias("j_deleted"),
        F.coalesce("creator_user_name", "creator_id").alias("j_creator"),
        F.coalesce("run_as_user_name", "run_as").alias("j_run_as"),
        F.coalesce("create_time", "change_time").alias("j_created"))
    p = dlt_latest.select(
        F.lit("PIPELINE").alias("entity_kind"), F.col("pipeline_id").alias("entity_key"), F.lit(True).alias("_p"),
        F.col("name").alias("p_name"), F.col("pipeline_type").alias("p_type"),
        F.concat_ws(" · ", F.col("pipeline_type"),
                    F.when(F.col("settings.serverless"), F.lit("serverless")),
                    F.when(F.col("settings.continuous"), F.lit("continuous"))).alias("p_desc"),
        F.col("delete_time").alias("p_deleted"), F.col("created_by").alias("p_creator"),
        F.col("run_as").alias("p_run_as"), F.coalesce("create_time", "change_time").alias("p_created"))
    x = state.join(j, KEY, "left").join(p, KEY, "left")
    kind, key = F.col("entity_kind"), F.col("entity_key")
    is_job = F.coalesce("_j", F.lit(False)) & (F.col("j_deleted").isNull() | F.col("is_failed"))
    is_pipe = F.coalesce("_p", F.lit(False)) & (F.col("p_deleted").isNull() | F.col("is_failed"))
    producer = kind.isin("JOB", "PIPELINE")
    family = F.when(is_job, F.lit("JOB")).when(is_pipe, F.lit("PIPELINE")).otherwise(F.lit("UNREGISTERED"))
    x = x.withColumn("family", family)
    fam = F.col("family")

    def pick(job_col, pipe_col, other):
        return F.when(fam == "JOB", job_col).when(fam == "PIPELINE", pipe_col).otherwise(other)

    return x.select(
        "id", key.alias("entity_id"),
        pick(F.lit("job"), F.lit("pipeline"), F.lower(kind)).alias("type"),
        pick(F.lit(None).cast("string"), F.col("p_type"),
             F.when(producer, F.lit("UNREGISTERED"))).alias("subtype"),
        pick(deleted_suffix(F.col("j_name"), F.col("j_deleted")), deleted_suffix(F.col("p_name"), F.col("p_deleted")),
             F.when(producer, fallback_name(kind, key)).otherwise(short_fallback_name(kind, key))).alias("name"),
        pick(F.col("j_desc"), F.col("p_desc"),
             F.when(producer, F.lit("Seen in lineage only (no current metadata row)"))).alias("description"),
        pick(F.col("j_creator"), F.col("p_creator"), F.col("owner")).alias("creator_email"),
        pick(F.col("j_run_as"), F.col("p_run_as"), F.col("owner")).alias("run_as_email"),
        "is_failed", "last_failed_time", "first_failed_time",
        F.coalesce("failure_count", F.lit(0)).cast("bigint").alias("failure_count"),
        "failure_detail", "last_activity_time",
        pick(F.col("j_created"), F.col("p_created"), F.lit(None).cast("timestamp")).alias("created_time"),
        "family")


def job_nodes(nodes: DataFrame) -> DataFrame:
    """JOB candidates with a current definition (deleted ones only while failing)."""
    return nodes.filter(F.col("family") == "JOB").select(*NODE_COLUMNS)


def dlt_nodes(nodes: DataFrame) -> DataFrame:
    """PIPELINE candidates with a current definition (deleted ones only while failing)."""
    return nodes.filter(F.col("family") == "PIPELINE").select(*NODE_COLUMNS)


def unregistered_nodes(nodes: DataFrame) -> DataFrame:
    """Candidates without a job or pipeline node."""
    return nodes.filter(F.col("family") == "UNREGISTERED").select(*NODE_COLUMNS)


def arcs(merged: DataFrame) -> DataFrame:
    """Merged edges as (src, dst) canonical-id arcs with their evidence."""
    return merged.select(
        canonical_id("producer_kind", "producer_key").alias("src"),
        canonical_id("consumer_kind", "consumer_key").alias("dst"),
        "edge_kinds", "edge_tables", "edge_table_count")


def degrees(candidates: DataFrame, arc: DataFrame) -> DataFrame:
    """In- and out-degree of every candidate (0 when none)."""
    out_d = arc.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = arc.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (candidates.select("id").join(in_d, "id", "left").join(out_d, "id", "left")
            .select("id", F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).alias("out_degree")))
