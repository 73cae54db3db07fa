"""Merged producer -> consumer edges maintained from streamed lineage.

Lineage rows are scoped and resolved per row into (table, role, entity)
facts with the latest day on which each was seen. Every micro-batch
deduplicates its facts (a map-side-combined aggregation, so a hot table or job
costs no single task), removes those already stored for the same or a later day
and appends the rest to `<store>/facts`, one folder per batch, partitioned by a
hash of the table; only the partitions that a batch touches are read again. A
replayed batch ignores its own earlier folder and rewrites it, so a restart
neither loses nor duplicates facts.

Edges follow from the stored facts plus the trigger evidence of the jobs and
update-timeline tables with the same operators as the batch build. After each
batch with new facts the edge table is published as a whole: changed edges are
replaced, and edges that disappear (a table crosses the fan-out cap, or a fact
leaves the look-back window) are gone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.config import PRODUCER_KINDS, Config
from faultline.functions.entities import entity_key, entity_kind
from faultline.operators import edges as E
from faultline.operators import lineage as L
from faultline.operators import state as S
from faultline.session import materialize
from faultline.sources.sinks import replace_table
from faultline.sources.tables import read_table
from faultline.streaming.open_failures import bucket_of, read_store, stream_table

FACT_KEYS = ["table_full_name", "role", "entity_kind", "entity_key"]
FACT_SCHEMA = ("table_full_name string, role string, entity_kind string, entity_key string, event_date date, "
               "batch_id bigint, bucket int")


def table_facts(lineage_stream: DataFrame, cfg: Config) -> DataFrame:
    """(table_full_name, role, entity_kind, entity_key, event_date) facts of scoped, resolved rows."""
    r = (lineage_stream.filter((F.col("workspace_id") == F.lit(cfg.workspace_id))
                               & (F.col("event_date") >= F.lit(cfg.lineage_since_date))
                               & (F.col("direct_access") == F.lit(True)))
         .select(entity_kind().alias("entity_kind"), entity_key().alias("entity_key"),
                 "source_table_full_name", "target_table_full_name", "event_date")
         .filter(F.col("entity_kind").isin(*cfg.allowed_kinds)))
    writes = r.filter(F.col("entity_kind").isin(*PRODUCER_KINDS) & F.col("target_table_full_name").isNotNull()) \
        .select(F.col("target_table_full_name").alias("table_full_name"), F.lit("W").alias("role"),
                "entity_kind", "entity_key", "event_date")
    reads = r.filter(F.col("source_table_full_name").isNotNull()) \
        .select(F.col("source_table_full_name").alias("table_full_name"), F.lit("R").alias("role"),
                "entity_kind", "entity_key", "event_date")
    return writes.unionByName(reads)


def _store_writer(store: str, publish: Callable[[], None] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = materialize(batch.groupBy(*FACT_KEYS).agg(F.max("event_date").alias("event_date"))
                            .withColumn("bucket", bucket_of("table_full_name")))
        buckets = [r["bucket"] for r in found.select("bucket").distinct().collect()]  # at most BUCKETS rows
        known = (read_store(spark, f"{store}/facts", FACT_SCHEMA)
                 .where((F.col("batch_id") < batch_id) & F.col("bucket").isin(buckets))
                 .groupBy(*FACT_KEYS).agg(F.max("event_date").alias("known_date")))
        new = (found.join(known, FACT_KEYS, "left").where("known_date is null or known_date < event_date")
               .select(*FACT_KEYS, "event_date", "bucket"))
        (new.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{store}/facts/batch_id={batch_id}"))
        if publish:
            publish()
    return write


def start(spark: SparkSession, folder: str, cfg: Config, store: str, checkpoint: str,
          available_now: bool = True, edge_table: str | None = None):
    """Start the stream that maintains the facts under `store`; returns the StreamingQuery.

    With `edge_table`, a catalog table name, the merged edges are published
    there after each batch; jobs and updates are read from `folder` as they are then.
    """
    def publish() -> None:
        jobs, updates = (read_table(spark, folder, t) for t in ("jobs", "pipeline_update_timeline"))
        replace_table(merged_edges(spark, store, jobs, updates, cfg), edge_table)

    facts = table_facts(stream_table(spark, folder, "table_lineage"), cfg)
    w = facts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _store_writer(store.rstrip("/"), publish if edge_table else None))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def merged_edges(spark: SparkSession, store: str, jobs: DataFrame, updates: DataFrame, cfg: Config) -> DataFrame:
    """Current merged edges from the stored facts inside the look-back window plus trigger evidence."""
    facts = (read_store(spark, f"{store.rstrip('/')}/facts", FACT_SCHEMA)
             .where(F.col("event_date") >= F.lit(cfg.lineage_since_date)).select(*FACT_KEYS).distinct())
    writes = facts.filter(F.col("role") == "W").select("entity_kind", "entity_key", "table_full_name")
    reads = facts.filter(F.col("role") == "R").select("entity_kind", "entity_key", "table_full_name")
    capped = L.capped_writes(writes, L.table_fanout(writes, cfg))
    return E.merged_edges(capped, reads, updates, S.latest_rows(jobs, "job_id", cfg), cfg)
