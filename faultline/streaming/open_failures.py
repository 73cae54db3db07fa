"""Open job and pipeline failures maintained from streamed run/update timelines.

Both timelines are read as file streams with declared schemas and scoped to
the workspace and failure window. Every micro-batch collapses its slices to
one partial summary per run (latest time; time and value of the last set
result state, failure code and update type) with a map-side-combined
aggregation, and writes them to its own folder of the summary store,
`<store>/runs`. The current summary of a run is the maximum over all batches,
an associative and idempotent merge, so slices may arrive in any order and in
several batches, repeats change nothing, and a replayed batch simply rewrites
its folder.

`<store>/current` holds the open failures. Both are partitioned by a hash of the
entity; a batch rereads the summaries of the partitions that it touches, derives
their open failures with the operators of the batch build, and replaces them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.config import REFRESH_UPDATE_TYPES, Config
from faultline.operators import state as S
from faultline.sources.tables import SCHEMAS

KEYS = ["entity_kind", "entity_key"]
BUCKETS = 64
_VALUE = "struct<t: bigint, v: string>"
RUN_SCHEMA = (f"entity_kind string, entity_key string, run_id string, t_max bigint, state {_VALUE}, code {_VALUE}, "
              f"utype {_VALUE}, batch_id bigint, bucket int")
CURRENT_SCHEMA = ("entity_kind string, entity_key string, last_failed_time timestamp, first_failed_time timestamp, "
                  "failure_count bigint, failure_detail string, bucket int")


def bucket_of(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)).cast("int").alias("bucket")


def read_store(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored rows; none where nothing was written yet."""
    return spark.read.schema(schema).parquet(path) if is_folder(spark, path) else spark.createDataFrame([], schema)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder in the file system, local or remote, that it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(p) and files.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, **options: str) -> DataFrame:
    """A system table read as a file stream with its declared schema.

    `<folder>/<name>/` is a landing folder whose new Parquet files are picked up
    as they arrive. Without it, `<folder>/<name>.parquet` is read, be it one
    file or a folder of part files. `options` go to the stream reader.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    landing = f"{folder.rstrip('/')}/{name}"
    for path in (landing, f"{landing}.parquet"):
        if is_folder(spark, path):
            return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _slice_time():
    return F.coalesce(F.col("period_end_time"), F.col("period_start_time"))


def slices(job_stream: DataFrame, update_stream: DataFrame, cfg: Config) -> DataFrame:
    """Scoped slices of both timelines in one shape keyed by entity."""
    since = F.lit(cfg.failure_since_ts)
    jobs = (job_stream.filter((F.col("workspace_id") == F.lit(cfg.workspace_id))
                              & (F.col("run_type") == "JOB_RUN") & (_slice_time() >= since))
            .select(F.lit("JOB").alias("entity_kind"), F.col("job_id").alias("entity_key"), "run_id",
                    F.unix_micros(_slice_time()).alias("t"), "result_state",
                    F.col("termination_code").alias("code"), F.lit(None).cast("string").alias("update_type")))
    pipes = (update_stream.filter((F.col("workspace_id") == F.lit(cfg.workspace_id))
                                  & F.col("update_type").isin(*REFRESH_UPDATE_TYPES) & (_slice_time() >= since))
             .select(F.lit("PIPELINE").alias("entity_kind"), F.col("pipeline_id").alias("entity_key"),
                     F.col("update_id").alias("run_id"), F.unix_micros(_slice_time()).alias("t"), "result_state",
                     F.lit(None).cast("string").alias("code"), "update_type"))
    return jobs.unionByName(pipes)


def _last(col: str):
    """(time, value) of the latest slice where `col` is set; null when never set."""
    return F.max(F.when(F.col(col).isNotNull(), F.struct(F.col("t").alias("t"), F.col(col).alias("v"))))


def _store_writer(store: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partial = (batch.groupBy(*KEYS, "run_id")
                   .agg(F.max("t").alias("t_max"), _last("result_state").alias("state"),
                        _last("code").alias("code"), _last("update_type").alias("utype"))
                   .withColumn("bucket", bucket_of(*KEYS)).hint("rebalance", "bucket"))
        partial.write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/runs/batch_id={batch_id}")
        runs = read_store(spark, f"{store}/runs", RUN_SCHEMA)
        # at most BUCKETS rows
        touched = runs.where(F.col("batch_id") == batch_id).select("bucket").distinct()
        buckets = [r["bucket"] for r in touched.collect()]
        if buckets:
            now = _derived(runs.where(F.col("bucket").isin(buckets))).withColumn("bucket", bucket_of(*KEYS))
            # a row without a key replaces a partition in which every failure is over
            marks = spark.createDataFrame([(b,) for b in buckets], "bucket int")
            (now.unionByName(marks, allowMissingColumns=True).hint("rebalance", "bucket")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket")
             .parquet(f"{store}/current"))
    return write


def start(spark: SparkSession, folder: str, cfg: Config, store: str, checkpoint: str,
          available_now: bool = True):
    """Start the stream that maintains the open failures under `store`; returns the StreamingQuery."""
    s = slices(stream_table(spark, folder, "job_run_timeline"),
               stream_table(spark, folder, "pipeline_update_timeline"), cfg)
    w = s.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_store_writer(store.rstrip("/")))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _derived(partial: DataFrame) -> DataFrame:
    """Open failures of the entities in `partial`, the run summaries of all batches."""
    runs = partial.groupBy(*KEYS, "run_id").agg(F.max("t_max").alias("t_max"), F.max("state").alias("state"),
                                                F.max("code").alias("code"), F.max("utype").alias("utype"))
    ts = F.timestamp_micros
    jobs = (runs.filter(F.col("entity_kind") == "JOB")
            .select(F.col("entity_key").alias("job_id"), "run_id", ts("t_max").alias("run_time"),
                    F.col("state.v").alias("result_state"), F.col("code.v").alias("failure_detail")))
    pipes = (runs.filter(F.col("entity_kind") == "PIPELINE")
             .select(F.col("entity_key").alias("pipeline_id"), F.col("run_id").alias("update_id"),
                     ts("t_max").alias("update_time"), F.col("state.v").alias("result_state"),
                     F.col("utype.v").alias("update_type")))
    history = S.failure_history(jobs, pipes)
    return S.open_failures(S.open_job_failures(S.latest_job_outcome(jobs), history),
                           S.open_dlt_failures(S.latest_dlt_outcome(pipes), history))


def open_failures(spark: SparkSession, store: str) -> DataFrame:
    """The open failures that the stream has stored so far."""
    return read_store(spark, f"{store.rstrip('/')}/current", CURRENT_SCHEMA).where("entity_kind is not null").drop("bucket")
