"""Values of the edge, node, owner and dashboard reports for a workspace worked out by hand.

Job 1 writes `raw`, which job 2 reads and whose update starts job 3. Job 2 writes and
rereads `clean`, read by dashboard d, Genie space g and pipeline p. Job 3 starts p, and
p writes `gold`, read by job 4. Twenty-two jobs write `audit`, which d reads too. Jobs 1
and 6 failed. Job 4 has no definition, jobs 5 and 6 are deleted, job 7 only monitors.
"""

import datetime as dt

import pytest
from faultline.plans import catalog, jobs
from faultline.sources.tables import SCHEMAS

END = catalog.DEFAULT_AS_OF
W = catalog.DEFAULT_WORKSPACE
ANN, BOB, CY, GUS, ZED = (f"{n}@example.com" for n in ("ann", "bob", "cy", "gus", "zed"))


def _used(entity, source=None, target=None, by=None, direct=True, days=2, workspace=W):
    kind, key = entity
    field = {"job": {"job_info": {"job_id": key}}, "pipeline": {"dlt_pipeline_info": {"dlt_pipeline_id": key}},
             "dashboard": {"dashboard_id": key}, "genie": {"genie_space_id": key}}[kind]
    when = END - dt.timedelta(days=days)
    return {"workspace_id": workspace, "event_time": when, "event_date": when.date(), "direct_access": direct,
            "created_by": by, "source_table_full_name": source, "target_table_full_name": target, "entity_metadata": field}


def _run(job, hours_ago, state, code=None):
    end = END - dt.timedelta(hours=hours_ago)
    return {"workspace_id": W, "job_id": job, "run_id": f"r{job}{hours_ago}", "period_start_time": end - dt.timedelta(hours=1),
            "period_end_time": end, "run_type": "JOB_RUN", "result_state": state, "termination_code": code}


def _update(update, started_by):
    end = END - dt.timedelta(hours=3)
    return {"workspace_id": W, "pipeline_id": "p", "update_id": update, "update_type": "REFRESH", "period_end_time": end,
            "period_start_time": end - dt.timedelta(hours=1), "result_state": "COMPLETED",
            "trigger_details": {"job_task": {"job_id": started_by}}}


def _job(job, **more):
    return {"workspace_id": W, "job_id": job, "name": f"job {job}", "change_time": END - dt.timedelta(days=9)} | more


D, G, P = ("dashboard", "d"), ("genie", "g"), ("pipeline", "p")
J = {k: ("job", k) for k in "12346789"}
ROWS = {
    "table_lineage": [
        _used(J["1"], target="raw", by=ANN), _used(J["1"], target="raw", by=ANN), _used(J["2"], "raw", "clean", BOB),
        _used(J["2"], "clean"), _used(D, "clean"), _used(G, "clean", by=GUS), _used(P, "clean", "gold", CY),
        _used(J["4"], "gold", by=BOB), _used(J["4"], by=ZED), _used(D, "audit"),
        *[_used(("job", str(100 + k)), target="audit") for k in range(22)],
        _used(J["8"], "raw", direct=None), _used(J["8"], "raw", days=40), _used(J["9"], "raw", workspace="other")],
    "jobs": [_job("1", run_as_user_name=ANN), _job("2", creator_user_name=BOB), _job("7", tags={"LakehouseMonitoringAnomalyDetection": "1"}),
             _job("3", trigger={"table_update": {"table_names": ["raw", "Clean"]}}),
             _job("5", delete_time=END - dt.timedelta(days=1)), _job("6", delete_time=END - dt.timedelta(days=1), run_as="id-6")],
    "pipelines": [{"workspace_id": W, "pipeline_id": "p", "name": "pipe", "pipeline_type": "WORKSPACE", "created_by": CY,
                   "settings": {"serverless": True}, "change_time": END - dt.timedelta(days=9)}],
    "job_run_timeline": [_run("1", 14, "FAILED", "BROKEN"), _run("1", 20, "FAILED"), _run("1", 30, "SUCCEEDED"),
                         _run("2", 12, "SUCCEEDED"), _run("5", 5, "SUCCEEDED"), _run("6", 50, "TIMED_OUT"), _run("7", 4, "SUCCEEDED")],
    "pipeline_update_timeline": [_update("u1", "3"), _update("u2", "SQL_SCHEDULE")],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Rows of a report as tuples of the named columns, all from one model."""
    folder = str(tmp_path_factory.mktemp("mixed"))
    for name, rows in ROWS.items():
        full = [{f.name: r.get(f.name) for f in SCHEMAS[name].fields} for r in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    shared = catalog.model(spark, folder)
    patch = pytest.MonkeyPatch()
    patch.setattr(catalog, "model", lambda *_: shared)
    yield lambda name, *columns: sorted((tuple(r[c] for c in columns) for r in getattr(catalog, name)(spark, folder).collect()), key=str)
    patch.undo()


def _at(hours):
    return (END - dt.timedelta(hours=hours)).replace(tzinfo=None)


def test_tables_written_too_widely_make_no_edges(report):
    assert report("table_fanout", "table_full_name", "writer_count", "is_shared") == [
        ("audit", 22, True), ("clean", 1, False), ("gold", 1, False), ("raw", 1, False)]
    assert report("shared_tables_ranked", "table_full_name", "writer_count", "position") == [("audit", 22, 1)]
    assert report("graph_shared_tables", "id", "description") == [("TABLE:audit", "22 distinct producers write this table")]


def test_edges_of_all_three_kinds(report):
    pair = ["producer_key", "consumer_key", "edge_tables"]
    assert report("trigger_edges", *pair) == [("3", "p", [])]  # the scheduler's mark is no job
    assert report("table_trigger_edges", *pair) == [("1", "3", ["raw"])]  # table names match exactly
    assert report("merged_edges", *pair, "edge_kinds") == [
        ("1", "2", ["raw"], ["DEPENDENCY"]), ("1", "3", ["raw"], ["TABLE_TRIGGER"]), ("2", "d", ["clean"], ["DEPENDENCY"]),
        ("2", "g", ["clean"], ["DEPENDENCY"]), ("2", "p", ["clean"], ["DEPENDENCY"]), ("3", "p", [], ["TRIGGER"]),
        ("p", "4", ["gold"], ["DEPENDENCY"])]
    assert ("JOB:3->PIPELINE:p", "trigger", "3 -> p", "Orchestration edge") in report(
        "graph_edges", "id", "type", "name", "description")


def test_owners_seen_in_lineage(report):
    owners = dict(report("lineage_owners", "entity_key", "lineage_created_by"))
    assert (owners["1"], owners["4"], owners["d"], owners["100"]) == (ANN, ZED, None, None)  # the greatest of several
    ends = report("lineage_edges_snapshot", "producer_key", "consumer_key", "producer_lineage_owner", "consumer_lineage_owner")
    assert {("1", "3", ANN, None), ("p", "4", CY, ZED), (None, None, None, None)} <= set(ends)
    assert report("consumer_fallback_owner", "consumer_key", "name", "owner") == [
        ("d", "Dashboard d", None), ("g", "Genie g", GUS)]


def test_nodes_by_definition(report):
    assert report("candidate_entities", "id") == [(i,) for i in (
        "DASHBOARD:d", "GENIE:g", *(f"JOB:{k}" for k in range(1, 8)), "PIPELINE:p")]
    shown = ["id", "name", "creator_email", "run_as_email", "is_failed"]
    assert report("job_nodes", *shown) == [
        ("JOB:1", "job 1", None, ANN, True), ("JOB:2", "job 2", BOB, None, False), ("JOB:3", "job 3", None, None, False),
        ("JOB:6", "job 6 [DELETED]", None, "id-6", True)]
    assert report("dlt_nodes", *shown, "description") == [("PIPELINE:p", "pipe", CY, None, False, "WORKSPACE · serverless")]
    assert report("unregistered_nodes", *shown[:4], "subtype") == [  # deleted and healthy, or only monitoring, or unknown
        ("DASHBOARD:d", "Dashboard d", None, None, None), ("GENIE:g", "Genie g", GUS, GUS, None),
        ("JOB:4", "Job 4", ZED, ZED, "UNREGISTERED"), ("JOB:5", "Job 5", None, None, "UNREGISTERED"),
        ("JOB:7", "Job 7", None, None, "UNREGISTERED")]
    assert report("failed_entities", "entity_name", "last_failed_time", "failure_count", "failure_detail", "run_as_email") == [
        ("job 1", _at(14), 2, "BROKEN", ANN), ("job 6 [DELETED]", _at(50), 1, None, "id-6")]


def test_ranks_and_top_lists(report):
    ranks = report("graph_nodes", "hub_rank", "id", "downstream_reach", "in_degree", "out_degree", "authority_rank")
    assert sorted(ranks)[:5] == [(1, "JOB:1", 6, 0, 2, 7), (2, "JOB:2", 4, 1, 3, 2), (3, "JOB:3", 2, 1, 1, 3),
                                 (4, "PIPELINE:p", 1, 2, 1, 1), (5, "DASHBOARD:d", 0, 1, 0, 4)]
    for name, rank in (("top_hubs", "hub_rank"), ("top_critical", "criticality_rank")):
        assert sorted(report(name, rank, "id"))[:4] == [(1, "JOB:1"), (2, "JOB:2"), (3, "JOB:3"), (4, "PIPELINE:p")]
    assert sorted(report("top_authorities", "authority_rank", "id"))[:2] == [(1, "PIPELINE:p"), (2, "JOB:2")]
    assert ("JOB:2", 1, 4, 3) in report("position_map", "id", "x", "y", "size")


def test_totals(report):
    assert report("snapshot_stats", "total_nodes", "total_edges", "shared_tables", "failed_nodes", "terminal_consumers",
                  "owners_unresolved") == [(10, 7, 1, 2, 2, 4)]
    assert report("coverage_by_type", "type", "subtype", "entities", "failed") == [
        ("dashboard", "-", 1, 0), ("genie", "-", 1, 0), ("job", "-", 4, 2), ("job", "UNREGISTERED", 3, 0),
        ("pipeline", "WORKSPACE", 1, 0)]


def test_impact_dashboard(report):
    rows = report("impact_pairs", "failed_name", "affected_id", "hop_distance", "affected_tables")
    assert rows == [("job 1", "2", 1, "raw"), ("job 1", "3", 1, "raw"), ("job 1", "4", 3, "clean, gold, raw"),
                    ("job 1", "d", 2, "clean, raw"), ("job 1", "g", 2, "clean, raw"), ("job 1", "p", 2, "clean, raw"),
                    ("job 6 [DELETED]", None, None, None)]  # a failure that nothing depends on stays listed
    assert report("impact_kpis", "failed_assets", "affected_assets", "affected_owners", "last_failure") == [(1, 6, 3, _at(14))]
    assert report("impact_timeline", "minute", "failed_assets", "affected_assets") == [(_at(14), 1, 6)]
    assert report("impact_date_count", "minute", "rows", "in_range") == [(_at(50), 1, 0), (_at(14), 6, 6)]
    assert [r[0] for r in report("impact_detail", "affected_id")] == ["2", "3", "4", "d", "g", "p"]


def test_who_to_notify(report):
    assert report("impact_owners", "root", "owners", "owner_count") == [("JOB:1", [BOB, CY, GUS, ZED], 4)]
    assert report("owners_by_kind", "type", "owners") == [("genie", [GUS]), ("job", [BOB, ZED]), ("pipeline", [CY])]
    assert report("owner_gaps", "scope", "gap_count") == [("INCIDENT", 2), ("QUEUE", 0), ("WORKSPACE", 4)]
    assert sorted(report("affected_list", "position", "id")) == [
        (1, "JOB:2"), (2, "JOB:3"), (3, "DASHBOARD:d"), (4, "GENIE:g"), (5, "PIPELINE:p"), (6, "JOB:4")]


def test_incident_headers(report):
    assert report("incident_headers", "id", "exposure", "details", "link") == [
        ("JOB:1", "HIGH EXPOSURE", "Last failed 14h ago · 2 failures in 7 days · BROKEN",
         "https://workspace.example.com/jobs/1")]


def test_old_failures_close_with_their_window(report):
    assert [r for r in report("failed_window_status", "id", "is_failed", "status") if r[1]] == [("JOB:1", True, "FAILED")]
    assert report("upstream_neighbors", "id", "member") == []


def test_stored_impact_order(spark):
    rows = [(1, "a", 1, "x"), (2, "b", 1, "y"), (2, "a", 2, "w"), (2, "a", 1, "z")]
    table = spark.createDataFrame(rows, "last_failed_time long, failed_id string, hop_distance int, affected_id string")
    assert [r["affected_id"] for r in table.orderBy(*jobs.impact_order()).collect()] == ["z", "w", "y", "x"]
