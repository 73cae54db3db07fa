"""Edges, failures, impact and triage of a workspace small enough to work out by hand.

Job 1 writes `raw`, job 2 reads it and writes `clean`, dashboard d reads
`clean`. Job 1 failed at 10:00 and job 2 at 11:00; job 3 is fine.
"""

import datetime as dt

import pytest

from faultline.operators import rollups
from faultline.plans import catalog
from faultline.sources.tables import SCHEMAS

NOON = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
W = catalog.DEFAULT_WORKSPACE


def _lineage(job=None, dashboard=None, source=None, target=None, by="ann@example.com"):
    when = NOON - dt.timedelta(days=1)
    entity = {"job_info": {"job_id": job} if job else None, "dashboard_id": dashboard}
    return {"workspace_id": W, "event_time": when, "event_date": when.date(), "direct_access": True,
            "created_by": by, "source_table_full_name": source, "target_table_full_name": target,
            "entity_metadata": entity}


def _run(job, hour, state):
    start = NOON - dt.timedelta(days=1) + dt.timedelta(hours=hour - 1)
    return {"workspace_id": W, "job_id": job, "run_id": f"r{job}", "period_start_time": start,
            "period_end_time": start + dt.timedelta(hours=1), "run_type": "JOB_RUN", "result_state": state,
            "termination_code": "BROKEN" if state == "FAILED" else None}


def write_tables(spark, folder, lineage):
    rows = {
        "table_lineage": lineage,
        "jobs": [{"workspace_id": W, "job_id": j, "name": f"job {j}", "run_as_user_name": "ann@example.com",
                  "change_time": NOON - dt.timedelta(days=9)} for j in "123"],
        "pipelines": [], "pipeline_update_timeline": [],
        "job_run_timeline": [_run("1", 10, "FAILED"), _run("2", 11, "FAILED"), _run("3", 12, "SUCCEEDED")],
    }
    for name, found in rows.items():
        full = [{f.name: r.get(f.name) for f in SCHEMAS[name].fields} for r in found]
        spark.createDataFrame(full, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


CHAIN = [_lineage(job="1", target="m.s.raw"), _lineage(job="2", source="m.s.raw"),
         _lineage(job="2", target="m.s.clean"), _lineage(dashboard="d", source="m.s.clean", by=None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("workspace"))
    write_tables(spark, path, CHAIN)
    return path


def test_edges(spark, folder):
    got = {(r["producer_key"], r["consumer_key"], *r["edge_tables"])
           for r in catalog.merged_edges(spark, folder).collect()}
    assert got == {("1", "2", "m.s.raw"), ("2", "d", "m.s.clean")}


def test_impact(spark, folder):
    got = {(r["failed_name"], r["affected_id"], r["hop_distance"]) for r in
           catalog.impact_pairs(spark, folder).collect()}
    assert {g for g in got if g[1]} == {("job 1", "2", 1), ("job 1", "d", 2), ("job 2", "d", 1)}


def test_triage(spark, folder):
    pairs = [tuple(r) for r in catalog.failed_pairs(spark, folder).collect()]
    assert pairs == [("JOB:1", "JOB:2", 1)]
    labels = {r["id"]: r["classification"] for r in catalog.incident_classification(spark, folder).collect()}
    assert labels == {"JOB:1": "LIKELY ROOT", "JOB:2": "LIKELY CASCADE"}
    reach = {r["id"]: r["reach"] for r in catalog.incident_reach(spark, folder).collect()}
    assert reach == {"JOB:1": 2, "JOB:2": 1}
    tables = {(r["id"] if "id" in r else r[0], r["table_full_name"], r["exposed_assets"])
              for r in catalog.critical_tables(spark, folder).collect()}
    assert ("JOB:1", "m.s.raw", 2) in tables


def test_queue(spark, folder):
    queue = [(r["queue_position"], r["id"], r["reach"], r["label"])
             for r in catalog.incident_queue(spark, folder).orderBy("queue_position").collect()]
    assert queue == [(1, "JOB:1", 2, "job 1  ·  likely root  ·  2 downstream"),
                     (2, "JOB:2", 1, "job 2  ·  likely cascade  ·  1 downstream")]
    assert tuple(catalog.incident_kpis(spark, folder).first()) == (2, 1, 2, 0)


def test_subgraph(spark, folder):
    rows = catalog.incident_subgraph(spark, folder).collect()
    everything = {"JOB:1", "JOB:2", "DASHBOARD:d"}
    arcs = {("JOB:1", "JOB:2"), ("JOB:2", "DASHBOARD:d")}
    for root in ("JOB:1", "JOB:2"):  # the second one's subgraph holds its producer, the first
        assert {r["id"] for r in rows if r["root"] == root and r["record_type"] == "NODE"} == everything
        assert {(r["source_id"], r["target_id"]) for r in rows
                if r["root"] == root and r["record_type"] == "EDGE"} == arcs
    assert len(rows) == 10


def test_pipeline_definitions_keep_their_column_order(spark, folder):
    assert catalog.latest_dlt_definitions(spark, folder).columns[:3] == ["pipeline_id", "name", "pipeline_type"]


def test_brief(spark, folder):
    briefs = {r["id"]: r["brief"].split("\n") for r in catalog.incident_briefs(spark, folder).collect()}
    assert briefs["JOB:1"] == [
        "job 1 failed at 2025-12-31 10:00 UTC with BROKEN", "2 assets depend on it within 3 steps",
        "dashboard: 1 showing old data (no owner x1)", "job: 1 waiting for input (ann@example.com x1)",
        "1 of them have no known owner"]


def test_new_files_give_new_results_and_streams_read_folders(spark, tmp_path):
    folder = f"file://{tmp_path}"
    write_tables(spark, folder, CHAIN[:2])
    assert catalog.merged_edges(spark, folder).count() == 1
    write_tables(spark, folder, CHAIN)
    assert catalog.merged_edges(spark, folder).count() == 2
    assert catalog.lineage_edges_stream(spark, folder).count() == 2
    assert {r["entity_key"] for r in catalog.open_failures_stream(spark, folder).collect()} == {"1", "2"}


def test_lineage_roles_take_no_function_call_per_row(spark, tmp_path):
    rows = [*CHAIN, _lineage(job="1", source="m.s.in", target="m.s.raw", by="zoe@example.com"), _lineage(job="3", by="bob@example.com")]
    write_tables(spark, str(tmp_path), rows * 2)
    m = catalog.model(spark, str(tmp_path))
    found = rollups.entity_tables(m.inputs.table_lineage, m.cfg)
    assert sorted((r["entity_key"], r["role"], r["table_full_name"] or "", r["created_by"]) for r in found.collect()) == [
        ("1", "R", "m.s.in", "zoe@example.com"), ("1", "W", "m.s.raw", "zoe@example.com"), ("2", "R", "m.s.raw", "ann@example.com"),
        ("2", "W", "m.s.clean", "ann@example.com"), ("3", "O", "", "bob@example.com"), ("d", "R", "m.s.clean", None)]
    assert "lambda" not in found._jdf.queryExecution().sparkPlan().toString()
