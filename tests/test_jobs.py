"""Scheduled snapshot jobs write whole tables; reruns give the same rows."""

import dataclasses
import datetime as dt

import pytest

from conftest import data_dir
from faultline.config import Config
from faultline.operators import graph as G
from faultline.plans import catalog, jobs
from faultline.plans.model import StoredEdgesModel, StoredGraphModel
from compare import spark_rows


def test_refresh_writes_three_snapshots_and_rerun_is_identical(spark):
    m = catalog.model(spark, data_dir("sf0.001"))
    jobs.snapshot_refresh(m, "ops_t.edges", "ops_t.graph", "ops_t.impact")
    first = {t: spark_rows(spark.table(f"ops_t.{t}"))[1] for t in ("edges", "graph", "impact")}
    jobs.snapshot_refresh(m, "ops_t.edges", "ops_t.graph", "ops_t.impact")
    again = {t: spark_rows(spark.table(f"ops_t.{t}"))[1] for t in ("edges", "graph", "impact")}
    assert first == again
    assert first["impact"] == spark_rows(jobs.build_impact_table(m))[1]
    nodes, edges = G.load_graph(spark.table("ops_t.graph"))
    assert nodes.count() == m.nodes.count()
    assert edges.count() == m.merged.count()


def test_builds_from_stored_snapshots_equal_raw_builds(spark):
    m = catalog.model(spark, data_dir("sf0.01"))
    jobs.write_edge_snapshot(m, "ops_s.edges")
    without_lineage = dataclasses.replace(m.inputs, table_lineage=None)
    edges = StoredEdgesModel(spark, without_lineage, m.cfg, spark.table("ops_s.edges"))
    assert spark_rows(jobs.build_impact_table(edges)) == spark_rows(jobs.build_impact_table(m))
    assert spark_rows(edges.nodes) == spark_rows(m.nodes)
    jobs.write_graph_snapshot(edges, "ops_s.graph")
    graph = StoredGraphModel(spark, None, m.cfg, spark.table("ops_s.edges"), spark.table("ops_s.graph"))
    report = spark_rows(jobs.build_incident_report(graph))
    assert report[1] and report == spark_rows(jobs.build_incident_report(m))


@pytest.mark.parametrize("report, table, build", [
    (catalog.lineage_edges_snapshot, "edges", jobs.build_edge_snapshot),
    (catalog.impact_snapshot, "impact", jobs.build_impact_table),
    (catalog.graph_snapshot, "graph", jobs.build_graph_snapshot),
    (catalog.incident_report, "incident_report", jobs.build_incident_report)])
def test_scheduled_reports_replace_their_table(spark, report, table, build):
    report(spark, data_dir("sf0.001"), schema="ops_q")
    got = report(spark, data_dir("sf0.01"), schema="ops_q")
    want = build(catalog.model(spark, data_dir("sf0.01")))
    assert spark_rows(got) == spark_rows(want)
    assert spark_rows(spark.table(f"ops_q.{table}").select(want.columns)) == spark_rows(want)


def test_edge_stream_keeps_its_table_current(spark):
    got = catalog.lineage_edges_stream(spark, data_dir("sf0.001"), schema="ops_q")
    assert spark_rows(got) == spark_rows(catalog.merged_edges(spark, data_dir("sf0.001")))


def test_shift_handover_reads_two_stored_snapshots(spark):
    m = catalog.model(spark, data_dir("sf0.01"))
    rows = {r["id"]: r for r in jobs.shift_handover(m, "ops_h.before", "ops_h.now").collect()}
    assert {r["change"] for r in rows.values()} == {"OPENED", "CLEARED", "ONGOING"}
    assert {i for i, r in rows.items() if r["change"] != "CLEARED"} == {r["id"] for r in m.nodes.where("is_failed").collect()}
    assert all(r["reach_now"] - r["reach_before"] == r["newly_affected"] - r["no_longer_affected"] for r in rows.values())


def test_incident_report_agrees_with_its_parts(spark):
    m = catalog.model(spark, data_dir("sf0.01"))
    rep = {r["id"]: r for r in jobs.build_incident_report(m).collect()}
    reach = {r["id"]: r["reach"] for r in catalog.incident_reach(spark, data_dir("sf0.01")).collect()}
    assert set(rep) == {r["id"] for r in m.incidents().collect()}
    for i, r in rep.items():
        assert r["reach"] == reach.get(i, 0) == r["affected_count"]
        assert r["score"] == r["affected_count"] + 2 * r["terminal_count"]
    assert sorted(r["queue_position"] for r in rep.values()) == list(range(1, len(rep) + 1))


def test_every_edge_endpoint_is_a_node(spark):
    m = catalog.model(spark, data_dir("odd"))
    ids = m.nodes.select("id")
    assert G.closed_edges(G.graph_edges(m.merged), ids).count() == m.merged.count()
    assert m.nodes.select("id").distinct().count() == m.nodes.count()


def test_failed_count_agrees_between_graph_and_impact(spark):
    m = catalog.model(spark, data_dir("sf0.01"))
    failed_nodes = m.nodes.filter("is_failed").count()
    impact = jobs.build_impact_table(m)
    assert impact.select("failed_type", "failed_id").distinct().count() == failed_nodes


@pytest.mark.parametrize("kw", [dict(workspace_id=""), dict(max_table_fanout=0), dict(lineage_days=-1),
                                dict(impact_depth=0)])
def test_config_rejects_bad_parameters(kw):
    base = dict(workspace_id="1", as_of=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    base.update(kw)
    with pytest.raises(ValueError):
        Config(**base)


def test_consumer_kinds_are_trimmed_and_upper_cased():
    cfg = Config(workspace_id="1", as_of=dt.datetime(2026, 1, 1), consumer_kinds=" dashboard, query ,,")
    assert cfg.consumer_kinds == ("DASHBOARD", "QUERY")
    assert cfg.allowed_kinds == ("JOB", "PIPELINE", "DASHBOARD", "QUERY")


def test_graph_snapshot_shape(spark):
    from faultline.operators.graph import SNAPSHOT_COLUMNS
    m = catalog.model(spark, data_dir("sf0.001"))
    snap = jobs.build_graph_snapshot(m)
    assert [(f.name, f.dataType.simpleString()) for f in snap.schema.fields] == SNAPSHOT_COLUMNS
    counts = {r["result_type"]: r["count"] for r in snap.groupBy("result_type").count().collect()}
    assert counts == {"NODES": m.nodes.count(), "EDGES": m.merged.count(), "SHARED_TABLES": m.shared.count()}


def test_reading_one_shape_prunes_partitions(spark):
    m = catalog.model(spark, data_dir("sf0.001"))
    jobs.write_graph_snapshot(m, "ops_t.graph_pruned")
    plan = G.read_shape(spark.table("ops_t.graph_pruned"), "EDGES")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "result_type" in plan.split("PartitionFilters")[1].split("]")[0]
