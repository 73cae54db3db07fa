"""Streamed maintenance equals the batch result, across restarts and repeats."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from faultline.plans import catalog
from compare import spark_rows
from faultline.sources.tables import SCHEMAS, read_table
from faultline.streaming import open_failures as OF


def _deliver(df, landing, tag):
    """Write `df` as one new Parquet file in a table's landing folder."""
    tmp = tempfile.mkdtemp(prefix="faultline-delivery-")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(tmp, "d"))
    [f] = [x for x in os.listdir(os.path.join(tmp, "d")) if x.endswith(".parquet")]
    os.makedirs(landing, exist_ok=True)
    os.replace(os.path.join(tmp, "d", f), os.path.join(landing, f"{tag}.parquet"))


def test_open_failures_stream_restart_equals_batch(spark):
    folder = data_dir("sf0.001")
    cfg = catalog.default_config()
    work = tempfile.mkdtemp(prefix="faultline-stream-")
    src = os.path.join(work, "in")
    runs = read_table(spark, folder, "job_run_timeline")
    ups = read_table(spark, folder, "pipeline_update_timeline")
    part = F.abs(F.hash("run_id", "period_start_time")) % 2
    first, rest = runs.filter(part == 0), runs.filter(part == 1)
    # first delivery: half of the slices, some of them twice; all updates
    _deliver(first.unionByName(first.limit(25)), os.path.join(src, "job_run_timeline"), "a")
    _deliver(ups, os.path.join(src, "pipeline_update_timeline"), "a")
    log, ck = os.path.join(work, "log"), os.path.join(work, "ck")
    OF.start(spark, src, cfg, log, ck).awaitTermination()
    # after a stop, the other half arrives; the restarted query resumes
    _deliver(rest, os.path.join(src, "job_run_timeline"), "b")
    OF.start(spark, src, cfg, log, ck).awaitTermination()
    got = spark_rows(OF.open_failures(spark, log))[1]
    m = catalog.model(spark, folder)
    want = spark_rows(m.failures.select("entity_kind", "entity_key", "last_failed_time", "first_failed_time",
                                        "failure_count", "failure_detail"))[1]
    assert got == want


def test_lineage_edges_stream_equals_batch(spark):
    folder = data_dir("sf0.001")
    df = catalog.lineage_edges_stream(spark, folder)
    assert spark_rows(df)[1] == spark_rows(catalog.merged_edges(spark, folder))[1]


def test_lineage_edges_stream_restart_with_repeats_equals_batch(spark):
    from faultline.streaming import lineage_edges as LE
    folder = data_dir("sf0.001")
    cfg = catalog.default_config()
    work = tempfile.mkdtemp(prefix="faultline-edges-")
    src = os.path.join(work, "in")
    lineage = read_table(spark, folder, "table_lineage")
    part = F.abs(F.hash("event_time", "created_by", "source_table_full_name", "target_table_full_name")) % 3
    # three deliveries with a stop in between; the last one repeats rows of the first
    _deliver(lineage.filter(part == 0), os.path.join(src, "table_lineage"), "a")
    store, ck = os.path.join(work, "facts"), os.path.join(work, "ck")
    for name in ("jobs", "pipeline_update_timeline"):
        read_table(spark, folder, name).write.parquet(os.path.join(src, f"{name}.parquet"))
    LE.start(spark, src, cfg, store, ck, edge_table="stream_t.edges").awaitTermination()
    before = spark.table("stream_t.edges").count()
    _deliver(lineage.filter(part == 1), os.path.join(src, "table_lineage"), "b")
    _deliver(lineage.filter(part != 1), os.path.join(src, "table_lineage"), "c")
    LE.start(spark, src, cfg, store, ck, edge_table="stream_t.edges").awaitTermination()
    facts = spark.read.parquet(f"{store}/facts").drop("batch_id")
    assert facts.count() == facts.distinct().count()
    got = LE.merged_edges(spark, store, read_table(spark, folder, "jobs"),
                          read_table(spark, folder, "pipeline_update_timeline"), cfg)
    assert spark_rows(got)[1] == spark_rows(catalog.merged_edges(spark, folder))[1]
    assert spark_rows(spark.table("stream_t.edges"))[1] == spark_rows(got)[1]
    assert 0 < before != got.count()


def _run(job, hour, state):
    end = dt.datetime(2025, 12, 31, hour, tzinfo=dt.timezone.utc)
    return {f.name: None for f in SCHEMAS["job_run_timeline"].fields} | {
        "workspace_id": catalog.DEFAULT_WORKSPACE, "job_id": job, "run_id": f"{job}-{hour}", "run_type": "JOB_RUN",
        "period_start_time": end, "period_end_time": end, "result_state": state}


def test_a_later_success_removes_the_stored_failure(spark, tmp_path):
    src, store, ck = (str(tmp_path / n) for n in ("in", "store", "ck"))
    cfg = catalog.default_config()
    assert OF.open_failures(spark, store).count() == 0
    empty = spark.createDataFrame([], SCHEMAS["pipeline_update_timeline"])
    _deliver(empty, os.path.join(src, "pipeline_update_timeline"), "a")
    left = []
    for tag, rows in (("a", [_run("1", 9, "FAILED"), _run("2", 9, "FAILED")]), ("b", [_run("1", 10, "SUCCEEDED")])):
        _deliver(spark.createDataFrame(rows, SCHEMAS["job_run_timeline"]), os.path.join(src, "job_run_timeline"), tag)
        OF.start(spark, src, cfg, store, ck).awaitTermination()
        left.append(sorted(r["entity_key"] for r in OF.open_failures(spark, store).collect()))
    assert left == [["1", "2"], ["2"]]
