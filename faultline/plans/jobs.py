"""Scheduled snapshot jobs.

Refresh order: the edge snapshot first, then the graph and impact snapshots,
which read the stored edges and the raw metadata. Failure state is computed
once inside the model and shared by the graph and impact builds. Each sink
is replaced as a whole, so a rerun after a stop rebuilds the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.config import reach_depth
from faultline.operators import graph as G
from faultline.operators import impact as I
from faultline.operators import incidents as X
from faultline.operators.changes import incident_changes
from faultline.plans.model import IncidentModel, StoredEdgesModel
from faultline.session import materialize
from faultline.sources.sinks import replace_table
from faultline.sources.tables import rows_before


def impact_order() -> list:
    """Stored order of the impact table: latest failure first, then failed id, hop, affected id."""
    return [F.col("last_failed_time").desc(), F.col("failed_id"), F.col("hop_distance"), F.col("affected_id")]


def build_edge_snapshot(m: IncidentModel) -> DataFrame:
    return m.edge_snapshot


def build_graph_snapshot(m: IncidentModel) -> DataFrame:
    return G.graph_snapshot(G.graph_nodes(m.node_metrics, m.cfg.as_of), G.graph_edges(m.merged),
                            G.graph_shared_tables(m.shared), m.cfg.as_of)


def build_impact_table(m: IncidentModel) -> DataFrame:
    meta = materialize(I.affected_meta(m.jobs_latest, m.dlt_latest, m.edge_snapshot))
    trav = I.impact_traversal_view(m.impact_traversal(about=I.columns_of_ends(m.failed_entities, meta)))
    return I.impact_pairs(m.failed_entities, trav, meta).select(*I.IMPACT_COLUMNS)


def build_incident_report(m: IncidentModel) -> DataFrame:
    """One triage row per open incident, all incidents in one plan."""
    inc, aff = m.incidents(), m.affected()
    d = reach_depth(m.cfg.incident_depth)
    pairs = X.failed_pairs(aff, inc)
    cls = X.incident_classification(inc, pairs, d)
    reach = X.incident_reach(aff)
    queue = X.incident_queue(inc, reach, cls)
    sev = X.incident_severity(X.incident_terminals(inc, aff, m.nodes))
    owners = X.impact_owners(inc, aff, m.nodes).select(F.col("root").alias("id"), "owner_count")
    gaps = (X.owner_gaps(m.nodes, inc, aff).filter(F.col("scope") == "INCIDENT")
            .select(F.col("root").alias("id"), F.col("gap_count").alias("owner_gap_count")))
    return (queue.join(sev, "id", "left").join(owners, "id", "left").join(gaps, "id", "left")
            .select("id", "name", "last_failed_time", "queue_position", "classification", "reach",
                    "affected_count", "terminal_count", "score", "severity", "owner_count", "owner_gap_count"))


def _stored(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    replace_table(df, table, partition_by=partition_by)
    return df.sparkSession.table(table).select(df.columns)


def write_edge_snapshot(m: IncidentModel, table: str) -> DataFrame:
    """Replace the stored edge snapshot; return the stored rows."""
    return _stored(build_edge_snapshot(m), table, ["result_type"])


def write_graph_snapshot(m: IncidentModel, table: str) -> DataFrame:
    """Replace the stored graph snapshot; return the stored rows."""
    return _stored(build_graph_snapshot(m), table, ["result_type"])


def write_impact_snapshot(m: IncidentModel, table: str) -> DataFrame:
    """Replace the stored impact table, in the order of `impact_order`; return the stored rows."""
    return _stored(build_impact_table(m).orderBy(*impact_order()), table)


def write_incident_report(m: IncidentModel, table: str) -> DataFrame:
    """Replace the stored triage report; return the stored rows."""
    return _stored(build_incident_report(m), table)


def refresh_impact(m: IncidentModel, edge_table: str, impact_table: str) -> DataFrame:
    """Store the edge snapshot, then the impact table built from the stored edges; return the latter."""
    edges = write_edge_snapshot(m, edge_table)
    return write_impact_snapshot(StoredEdgesModel(m.spark, m.inputs, m.cfg, edges), impact_table)


def shift_handover(m: IncidentModel, before_table: str, now_table: str, hours: int = 24) -> DataFrame:
    """Store the graph snapshot of `hours` ago, built from what was known then, and
    today's, and return what changed between the two tables."""
    then = m.cfg.with_(as_of=m.cfg.as_of - dt.timedelta(hours=hours))
    write_graph_snapshot(IncidentModel(m.spark, rows_before(m.inputs, then.as_of), then), before_table)
    write_graph_snapshot(m, now_table)
    return incident_changes(m.spark.table(before_table), m.spark.table(now_table), reach_depth(m.cfg.incident_depth))


def refresh_summary(spark: SparkSession, edge_table: str, graph_table: str, impact_table: str) -> DataFrame:
    """Stored rows per snapshot and shape."""
    stored = {"edges": (edge_table, F.col("result_type")), "graph": (graph_table, F.col("result_type")),
              "impact": (impact_table, F.lit("IMPACT"))}
    counts = [spark.table(table).groupBy(F.lit(name).alias("snapshot"), shape.alias("result_type"))
              .agg(F.count(F.lit(1)).alias("rows")) for name, (table, shape) in stored.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def snapshot_refresh(m: IncidentModel, edge_table: str, graph_table: str, impact_table: str) -> DataFrame:
    """The 30-minute refresh: the edge snapshot, then the graph and impact
    snapshots built from the stored edges. Returns the stored rows by shape."""
    write_edge_snapshot(m, edge_table)
    stored = StoredEdgesModel(m.spark, m.inputs, m.cfg, m.spark.table(edge_table))
    write_graph_snapshot(stored, graph_table)
    write_impact_snapshot(stored, impact_table)
    return (refresh_summary(m.spark, edge_table, graph_table, impact_table)
            .withColumn("snapshot_time", F.lit(m.cfg.as_of)))
