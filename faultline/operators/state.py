"""Current definitions and failure state of jobs and pipelines.

Change histories collapse to their latest version per id; run and update
timelines (several hourly slices per run) collapse to one row per run, then
to the latest *finished* run per entity. An entity is an open failure when
that latest finished run failed. Every step is a map-side-combined
aggregation (max/min over structs), so a hot job with millions of slices is
reduced before the shuffle instead of being buffered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.config import (JOB_FAILED_STATES, MONITORING_TAG, PIPELINE_FAILED_STATES,
                              REFRESH_UPDATE_TYPES, Config)
from faultline.functions.entities import deleted_suffix


def _slice_time() -> Column:
    return F.coalesce(F.col("period_end_time"), F.col("period_start_time"))


def _since(ts) -> Column:
    """coalesce(end, start) >= ts in a form Parquet can push down."""
    end, start, lit = F.col("period_end_time"), F.col("period_start_time"), F.lit(ts)
    return (end >= lit) | (end.isNull() & (start >= lit))


def latest_rows(history: DataFrame, key: str, cfg: Config) -> DataFrame:
    """Latest version per `key` of a change history in the workspace.

    Rows equal in (workspace, key, change_time) are identical, so the pick is
    unambiguous. `max_by` over a struct aggregates map-side.
    """
    cols = [c for c in history.columns if c not in ("workspace_id", key)]
    return (
        history.filter(F.col("workspace_id") == F.lit(cfg.workspace_id))
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col("change_time")).alias("r"))
        .select(key, *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def _not_monitoring(df: DataFrame) -> DataFrame:
    return df.filter(~F.coalesce(F.map_contains_key("tags", F.lit(MONITORING_TAG)), F.lit(False)))


def latest_jobs(jobs: DataFrame, cfg: Config) -> DataFrame:
    """Current job definitions, managed-monitoring jobs removed (deleted kept)."""
    return _not_monitoring(latest_rows(jobs, "job_id", cfg))


def latest_dlt_definitions(pipelines: DataFrame, cfg: Config) -> DataFrame:
    """Current pipeline definitions, managed-monitoring pipelines removed."""
    return _not_monitoring(latest_rows(pipelines, "pipeline_id", cfg))


def _last_non_null(value: str) -> Column:
    """Value of the slice with the greatest time among slices where it is set."""
    return F.max(F.when(F.col(value).isNotNull(), F.struct(_slice_time().alias("t"), F.col(value).alias("v"))))["v"]


def job_runs(timeline: DataFrame, cfg: Config, whole: bool = False) -> DataFrame:
    """One row per job run in the failure window: time, outcome, failure code.

    With `whole`, runs of any age."""
    return (
        timeline.filter((F.col("workspace_id") == F.lit(cfg.workspace_id))
                        & (F.col("run_type") == F.lit("JOB_RUN"))
                        & (F.lit(whole) | _since(cfg.failure_since_ts)))
        .groupBy("job_id", "run_id")
        .agg(F.max(_slice_time()).alias("run_time"),
             _last_non_null("result_state").alias("result_state"),
             _last_non_null("termination_code").alias("failure_detail"))
    )


def dlt_updates(timeline: DataFrame, cfg: Config, whole: bool = False) -> DataFrame:
    """One row per refresh update in the failure window, or of any age with `whole`."""
    return (
        timeline.filter((F.col("workspace_id") == F.lit(cfg.workspace_id))
                        & F.col("update_type").isin(*REFRESH_UPDATE_TYPES)
                        & (F.lit(whole) | _since(cfg.failure_since_ts)))
        .groupBy("pipeline_id", "update_id")
        .agg(F.max(_slice_time()).alias("update_time"),
             _last_non_null("result_state").alias("result_state"),
             _last_non_null("update_type").alias("update_type"))
    )


def failure_history(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """First failure time and number of failed runs/updates per entity."""
    jobs = (runs.filter(F.col("result_state").isin(*JOB_FAILED_STATES))
            .groupBy("job_id")
            .agg(F.min("run_time").alias("first_failed_time"), F.count(F.lit(1)).alias("failure_count"))
            .select(F.lit("JOB").alias("entity_kind"), F.col("job_id").alias("entity_key"),
                    "first_failed_time", "failure_count"))
    pipes = (updates.filter(F.col("result_state").isin(*PIPELINE_FAILED_STATES))
             .groupBy("pipeline_id")
             .agg(F.min("update_time").alias("first_failed_time"), F.count(F.lit(1)).alias("failure_count"))
             .select(F.lit("PIPELINE").alias("entity_kind"), F.col("pipeline_id").alias("entity_key"),
                     "first_failed_time", "failure_count"))
    return jobs.unionByName(pipes)


def latest_job_outcome(runs: DataFrame) -> DataFrame:
    """Latest finished run per job (ties: greatest run_id)."""
    last = F.max(F.struct("run_time", "run_id", "result_state", "failure_detail")).alias("r")
    return (runs.filter(F.col("result_state").isNotNull()).groupBy("job_id").agg(last)
            .select("job_id", "r.run_id", "r.run_time", "r.result_state", "r.failure_detail"))


def latest_dlt_outcome(updates: DataFrame) -> DataFrame:
    """Latest finished refresh update per pipeline (ties: greatest update_id)."""
    last = F.max(F.struct("update_time", "update_id", "result_state", "update_type")).alias("r")
    return (updates.filter(F.col("result_state").isNotNull()).groupBy("pipeline_id").agg(last)
            .select("pipeline_id", "r.update_id", "r.update_time", "r.result_state", "r.update_type"))


def recent_activity(runs: DataFrame, updates_timeline: DataFrame, cfg: Config) -> DataFrame:
    """Latest activity per job (JOB_RUN runs) and per pipeline (any update type)."""
    jobs = runs.groupBy("job_id").agg(F.max("run_time").alias("last_activity_time")).select(
        F.lit("JOB").alias("entity_kind"), F.col("job_id").alias("entity_key"), "last_activity_time")
    pipes = (updates_timeline.filter((F.col("workspace_id") == F.lit(cfg.workspace_id))
                                     & _since(cfg.failure_since_ts))
             .groupBy("pipeline_id").agg(F.max(_slice_time()).alias("last_activity_time"))
             .select(F.lit("PIPELINE").alias("entity_kind"), F.col("pipeline_id").alias("entity_key"),
                     "last_activity_time"))
    return jobs.unionByName(pipes)


def open_job_failures(outcome: DataFrame, history: DataFrame) -> DataFrame:
    """Jobs whose latest finished run failed."""
    h = history.filter(F.col("entity_kind") == "JOB").select(
        F.col("entity_key").alias("job_id"), "first_failed_time", "failure_count")
    return (outcome.filter(F.col("result_state").isin(*JOB_FAILED_STATES))
            .join(h, "job_id", "left")
            .select("job_id", F.col("run_time").alias("last_failed_time"), "first_failed_time",
                    "failure_count", "failure_detail"))


def open_dlt_failures(outcome: DataFrame, history: DataFrame) -> DataFrame:
    """Pipelines whose latest finished refresh update failed."""
    h = history.filter(F.col("entity_kind") == "PIPELINE").select(
        F.col("entity_key").alias("pipeline_id"), "first_failed_time", "failure_count")
    detail = F.concat(F.lit("update_type="), F.col("update_type"), F.lit(", update_id="), F.col("update_id"))
    return (outcome.filter(F.col("result_state").isin(*PIPELINE_FAILED_STATES))
            .join(h, "pipeline_id", "left")
            .select("pipeline_id", F.col("update_time").alias("last_failed_time"), "first_failed_time",
                    "failure_count", detail.alias("failure_detail")))


def open_failures(job_failures: DataFrame, dlt_failures: DataFrame) -> DataFrame:
    """Both families as (entity_kind, entity_key, ...) rows."""
    cols = ["last_failed_time", "first_failed_time", "failure_count", "failure_detail"]
    return (job_failures.select(F.lit("JOB").alias("entity_kind"), F.col("job_id").alias("entity_key"), *cols)
            .unionByName(dlt_failures.select(F.lit("PIPELINE").alias("entity_kind"),
                                             F.col("pipeline_id").alias("entity_key"), *cols)))


def failed_entities(job_failures: DataFrame, dlt_failures: DataFrame, jobs_latest: DataFrame,
                    dlt_latest: DataFrame, edge_owner: DataFrame) -> DataFrame:
    """Roster of open failures with display name and owners.

    Owners fall back to the owner observed in lineage for edge endpoints.
    """
    jo = edge_owner.filter(F.col("entity_kind") == "JOB").select(
        F.col("entity_key").alias("job_id"), F.col("owner").alias("o"))
    po = edge_owner.filter(F.col("entity_kind") == "PIPELINE").select(
        F.col("entity_key").alias("pipeline_id"), F.col("owner").alias("o"))
    jobs = (
        job_failures.join(jobs_latest.select("job_id", "name", "delete_time", "creator_user_name",
                                             "creator_id", "run_as_user_name", "run_as"), "job_id", "left")
        .join(jo, "job_id", "left")
        .select(F.lit("JOB").alias("entity_kind"), F.col("job_id").alias("entity_key"),
                F.coalesce(deleted_suffix(F.col("name"), F.col("delete_time")),
                           F.concat(F.lit("Job "), F.col("job_id"), F.lit(" [UNREGISTERED]"))).alias("entity_name"),
                "last_failed_time", "failure_count", "failure_detail",
                F.coalesce("creator_user_name", "creator_id", "o").alias("creator_email"),
                F.coalesce("run_as_user_name", "run_as", "o").alias("run_as_email"))
    )
    pipes = (
        dlt_failures.join(dlt_latest.select("pipeline_id", "name", "delete_time", "created_by", "run_as"),
                          "pipeline_id", "left")
        .join(po, "pipeline_id", "left")
        .select(F.lit("PIPELINE").alias("entity_kind"), F.col("pipeline_id").alias("entity_key"),
                F.coalesce(deleted_suffix(F.col("name"), F.col("delete_time")),
                           F.concat(F.lit("Pipeline "), F.col("pipeline_id"), F.lit(" [UNREGISTERED]"))).alias("entity_name"),
                "last_failed_time", "failure_count", "failure_detail",
                F.coalesce("created_by", "o").alias("creator_email"),
                F.coalesce("run_as", "o").alias("run_as_email"))
    )
    return jobs.unionByName(pipes)
