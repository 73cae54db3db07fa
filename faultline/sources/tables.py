"""Declared schemas of the raw inputs and a loader for a folder of Parquet files.

Inputs are read with their schema declared up front (no inference), so a
drifted file fails loudly at the boundary instead of deep inside a join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, TS, B = T.StringType(), T.TimestampType(), T.BooleanType()

ENTITY_METADATA = T.StructType([
    T.StructField("alert_id", S),
    T.StructField("genie_space_id", S),
    T.StructField("dashboard_id", S),
    T.StructField("job_info", T.StructType([T.StructField("job_id", S)])),
    T.StructField("dlt_pipeline_info", T.StructType([T.StructField("dlt_pipeline_id", S)])),
    T.StructField("sql_query_id", S),
])

TABLE_LINEAGE = T.StructType([
    T.StructField("workspace_id", S),
    T.StructField("event_time", TS),
    T.StructField("event_date", T.DateType()),
    T.StructField("direct_access", B),
    T.StructField("created_by", S),
    T.StructField("source_table_full_name", S),
    T.StructField("source_type", S),
    T.StructField("target_table_full_name", S),
    T.StructField("target_type", S),
    T.StructField("entity_metadata", ENTITY_METADATA),
])

TAGS = T.MapType(S, S)

JOBS = T.StructType([
    T.StructField("workspace_id", S),
    T.StructField("job_id", S),
    T.StructField("name", S),
    T.StructField("description", S),
    T.StructField("creator_id", S),
    T.StructField("creator_user_name", S),
    T.StructField("run_as", S),
    T.StructField("run_as_user_name", S),
    T.StructField("tags", TAGS),
    T.StructField("trigger", T.StructType([
        T.StructField("table_update", T.StructType([
            T.StructField("table_names", T.ArrayType(S))]))])),
    T.StructField("create_time", TS),
    T.StructField("change_time", TS),
    T.StructField("delete_time", TS),
])

PIPELINES = T.StructType([
    T.StructField("workspace_id", S),
    T.StructField("pipeline_id", S),
    T.StructField("name", S),
    T.StructField("pipeline_type", S),
    T.StructField("created_by", S),
    T.StructField("run_as", S),
    T.StructField("tags", TAGS),
    T.StructField("settings", T.StructType([
        T.StructField("serverless", B),
        T.StructField("continuous", B),
        T.StructField("photon", B),
        T.StructField("edition", S),
        T.StructField("channel", S),
    ])),
    T.StructField("create_time", TS),
    T.StructField("change_time", TS),
    T.StructField("delete_time", TS),
])

JOB_RUN_TIMELINE = T.StructType([
    T.StructField("workspace_id", S),
    T.StructField("job_id", S),
    T.StructField("run_id", S),
    T.StructField("period_start_time", TS),
    T.StructField("period_end_time", TS),
    T.StructField("trigger_type", S),
    T.StructField("run_type", S),
    T.StructField("result_state", S),
    T.StructField("termination_code", S),
])

PIPELINE_UPDATE_TIMELINE = T.StructType([
    T.StructField("workspace_id", S),
    T.StructField("pipeline_id", S),
    T.StructField("update_id", S),
    T.StructField("update_type", S),
    T.StructField("period_start_time", TS),
    T.StructField("period_end_time", TS),
    T.StructField("result_state", S),
    T.StructField("trigger_details", T.StructType([
        T.StructField("job_task", T.StructType([
            T.StructField("job_id", S),
            T.StructField("job_run_id", S)]))])),
])

SCHEMAS = {
    "table_lineage": TABLE_LINEAGE,
    "jobs": JOBS,
    "pipelines": PIPELINES,
    "job_run_timeline": JOB_RUN_TIMELINE,
    "pipeline_update_timeline": PIPELINE_UPDATE_TIMELINE,
}


@dataclass(frozen=True)
class Inputs:
    """The five raw system tables of a workspace export."""

    table_lineage: DataFrame
    jobs: DataFrame
    pipelines: DataFrame
    job_run_timeline: DataFrame
    pipeline_update_timeline: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Read `<folder>/<table>.parquet` for the five system tables."""
    return Inputs(**{name: read_table(spark, folder, name) for name in SCHEMAS})


def rows_before(inputs: Inputs, time: dt.datetime) -> Inputs:
    """The tables as they were at `time`: without rows about anything at or after it."""
    at = F.lit(time)
    slices = F.coalesce("period_end_time", "period_start_time") < at
    return Inputs(table_lineage=inputs.table_lineage.where(F.col("event_time") < at),
                  jobs=inputs.jobs.where(F.col("change_time") < at), pipelines=inputs.pipelines.where(F.col("change_time") < at),
                  job_run_timeline=inputs.job_run_timeline.where(slices),
                  pipeline_update_timeline=inputs.pipeline_update_timeline.where(slices))
