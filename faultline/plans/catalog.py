"""Every report of the library as a function of (spark, folder).

`folder` holds the five system tables as `<name>.parquet`. Each function
builds an `IncidentModel` with the default parameters below and returns a
lazy DataFrame; callers that need other parameters build the model
themselves with their own `Config`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.config import UTC, Config, reach_depth
from faultline.functions.entities import canonical_id
from faultline.operators import edges as E
from faultline.operators import exposure as EX
from faultline.operators import graph as G
from faultline.operators import impact as I
from faultline.operators import incidents as X
from faultline.operators import lineage as L
from faultline.operators import outages as O
from faultline.operators import recovery as RC
from faultline.operators import reports as RP
from faultline.operators import staleness as ST
from faultline.operators import suspects as SU
from faultline.operators import traverse as TR
from faultline.operators import trend as TD
from faultline.operators import usage as U
from faultline.plans.model import IncidentModel
from faultline.session import materialize
from faultline.sources.tables import load_inputs

# Parameters of the registered reports: the workspace holding most activity in
# the sample export and the end of its lineage log as the snapshot time.
DEFAULT_WORKSPACE = "5801937264118043"
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=UTC)


def default_config(**overrides) -> Config:
    return Config(workspace_id=DEFAULT_WORKSPACE, as_of=DEFAULT_AS_OF, **overrides)


def model(spark: SparkSession, folder: str, cfg: Config | None = None) -> IncidentModel:
    """A new model of the tables in `folder`. Callers that need several reports
    hold one model themselves and so share its intermediates."""
    return IncidentModel(spark, load_inputs(spark, folder), cfg or default_config())


# ----------------------------------------------------------------- lineage
def lineage_direct_window(spark, folder):
    """Lineage rows of the workspace inside the look-back date window with direct access."""
    m = model(spark, folder)
    return L.lineage_direct_window(m.inputs.table_lineage, m.cfg)


def resolve_entities(spark, folder):
    """Scoped lineage rows resolved to the workload kind and key that produced them."""
    m = model(spark, folder)
    return L.resolve_entities(m.inputs.table_lineage, m.cfg)


def lineage_owners(spark, folder):
    """One lineage-observed owner (created_by) per entity."""
    return model(spark, folder).owners


def entity_writes(spark, folder):
    """Distinct (producer, table written) pairs; only jobs and pipelines write."""
    return model(spark, folder).writes


def entity_reads(spark, folder):
    """Distinct (entity, table read) pairs for every allowed kind."""
    return model(spark, folder).reads


def table_fanout(spark, folder):
    """Distinct writers per table and whether the table exceeds the fan-out cap."""
    return model(spark, folder).fanout


def shared_tables(spark, folder):
    """Wide-write tables excluded from dependency edges."""
    return model(spark, folder).shared


def dependency_edges(spark, folder):
    """Writer -> reader edges through common tables at or under the cap."""
    m = model(spark, folder)
    return E.dependency_edges(m.writes_capped, m.reads)


def trigger_edges(spark, folder):
    """Job -> pipeline edges from pipeline updates started by a job task."""
    m = model(spark, folder)
    return E.trigger_edges(m.inputs.pipeline_update_timeline, m.cfg)


def table_trigger_edges(spark, folder):
    """Writer -> job edges for jobs started when a table they watch is updated."""
    m = model(spark, folder)
    return E.table_trigger_edges(m.job_rows, m.writes_capped)


def merged_edges(spark, folder):
    """One edge per producer-consumer pair with all of its evidence kinds and tables."""
    return model(spark, folder).merged


def lineage_edges_snapshot(spark, folder, schema="faultline"):
    """Replace the stored edge snapshot (edges with owners, shared tables) and return its rows."""
    from faultline.plans import jobs
    return jobs.write_edge_snapshot(model(spark, folder), f"{schema}.edges")


# ------------------------------------------------------------------- state
def latest_jobs(spark, folder):
    """Current job definitions (managed-monitoring jobs removed)."""
    return model(spark, folder).jobs_latest


def latest_dlt_definitions(spark, folder):
    """Current pipeline definitions (managed-monitoring pipelines removed)."""
    return model(spark, folder).dlt_latest


def job_runs(spark, folder):
    """One row per job run in the failure window with time, outcome and failure code."""
    return model(spark, folder).job_runs


def dlt_updates(spark, folder):
    """One row per refresh update in the failure window with time, outcome and type."""
    return model(spark, folder).dlt_updates


def failure_history(spark, folder):
    """First failure time and number of failed runs/updates per entity."""
    return model(spark, folder).failure_history


def latest_job_outcome(spark, folder):
    """Latest finished run of each job in the failure window."""
    return model(spark, folder).job_outcome


def latest_dlt_outcome(spark, folder):
    """Latest finished refresh update of each pipeline in the failure window."""
    return model(spark, folder).dlt_outcome


def recent_activity(spark, folder):
    """Latest activity time per job and per pipeline in the failure window."""
    return model(spark, folder).activity


def open_job_failures(spark, folder):
    """Jobs whose latest finished run failed."""
    return model(spark, folder).open_job_failures


def open_dlt_failures(spark, folder):
    """Pipelines whose latest finished refresh update failed."""
    return model(spark, folder).open_dlt_failures


def failed_entities(spark, folder):
    """Roster of open failures with display name and owners."""
    return model(spark, folder).failed_entities


# ------------------------------------------------------------------- nodes
def candidate_entities(spark, folder):
    """The node universe: failing, recently active and edge-connected entities."""
    return model(spark, folder).candidates


def job_nodes(spark, folder):
    """Graph nodes of jobs with a usable current definition."""
    return model(spark, folder).job_nodes


def dlt_nodes(spark, folder):
    """Graph nodes of pipelines with a usable current definition."""
    return model(spark, folder).dlt_nodes


def unregistered_nodes(spark, folder):
    """Graph nodes of leaf consumers and entities without usable metadata."""
    u = model(spark, folder).unregistered_nodes
    return u.select("id", "type", "subtype", "name", "description", "creator_email", "run_as_email", "is_failed",
                    "last_failed_time", "failure_count", "last_activity_time", "created_time")


def degrees(spark, folder):
    """In- and out-degree of every graph node."""
    return model(spark, folder).degrees


def downstream_reach(spark, folder):
    """Distinct nodes reachable downstream of every node within 5 hops."""
    return model(spark, folder).reach5


def approx_downstream_reach(spark, folder):
    """Bounded downstream reach estimated from propagated HLL sketches."""
    m = model(spark, folder)
    return TR.approx_reach(m.nodes, m.arcs, reach_depth(5))


def hub_rank(spark, folder):
    """Hub (and criticality) rank: reach, then out-degree, then id."""
    return G.hub_rank(model(spark, folder).node_metrics)


def authority_rank(spark, folder):
    """Authority rank: in-degree, then reach, then id."""
    return G.authority_rank(model(spark, folder).node_metrics)


def graph_nodes(spark, folder):
    """NODES shape of the graph snapshot: attributes, failure state, degrees, reach, ranks."""
    m = model(spark, folder)
    return G.graph_nodes(m.node_metrics, m.cfg.as_of)


def graph_edges(spark, folder):
    """EDGES shape of the graph snapshot: one display row per merged edge."""
    return G.graph_edges(model(spark, folder).merged)


def graph_shared_tables(spark, folder):
    """SHARED_TABLES shape of the graph snapshot."""
    return G.graph_shared_tables(model(spark, folder).shared)


def graph_snapshot(spark, folder, schema="faultline"):
    """Replace the stored graph snapshot (nodes, edges and shared tables in 30 columns) and return its rows."""
    from faultline.plans import jobs
    return jobs.write_graph_snapshot(model(spark, folder), f"{schema}.graph")


def closed_edges(spark, folder):
    """Edges whose two endpoints are both graph nodes."""
    m = model(spark, folder)
    return G.closed_edges(G.graph_edges(m.merged), m.candidates)


# ------------------------------------------------------------------ impact
def impact_traversal(spark, folder):
    """Every entity downstream of each failure within the impact depth, with evidence."""
    m = model(spark, folder)
    return I.impact_traversal_view(m.impact_traversal())


def impact_pairs(spark, folder):
    """The impact table: failed x affected with names, owners, hop, tables and path."""
    m = model(spark, folder)
    return _impact(m)


def _impact(m: IncidentModel) -> DataFrame:
    meta = materialize(I.affected_meta(m.jobs_latest, m.dlt_latest, m.edge_snapshot))
    trav = I.impact_traversal_view(m.impact_traversal(about=I.columns_of_ends(m.failed_entities, meta)))
    return I.impact_pairs(m.failed_entities, trav, meta)


def impact_snapshot(spark, folder, schema="faultline"):
    """Replace the stored impact table, built from the stored edges, and return its rows."""
    from faultline.plans import jobs
    return jobs.refresh_impact(model(spark, folder), f"{schema}.edges", f"{schema}.impact")


def impact_kpis(spark, folder):
    """Dashboard counters over the impact table in the default date range."""
    m = model(spark, folder)
    return I.impact_kpis(_impact(m), *I.default_range(m.cfg.as_of))


def impact_timeline(spark, folder):
    """Per-minute distinct failing and affected assets in the default date range."""
    m = model(spark, folder)
    return I.impact_timeline(_impact(m), *I.default_range(m.cfg.as_of))


def impact_detail(spark, folder):
    """Impact rows shown in the dashboard detail table for the default date range."""
    m = model(spark, folder)
    return I.impact_detail(_impact(m), *I.default_range(m.cfg.as_of))


def impact_date_count(spark, folder):
    """Impact rows per minute of failure and how many fall in the date range."""
    m = model(spark, folder)
    return I.impact_date_count(_impact(m), *I.default_range(m.cfg.as_of))


def consumer_fallback_owner(spark, folder):
    """Display name, description and lineage owner of leaf consumers."""
    return I.consumer_fallback_owner(model(spark, folder).edge_snapshot)


# --------------------------------------------------------------- traversal
def _failed_roots(m: IncidentModel) -> DataFrame:
    return m.failed_entities.select(canonical_id("entity_kind", "entity_key").alias("root"))


def downstream_hops(spark, folder):
    """Shortest hop from each failing entity to every node downstream within 3 hops."""
    m = model(spark, folder)
    return TR.hops(_failed_roots(m), m.arcs, 3)


def upstream_hops(spark, folder):
    """Shortest hop from each failing entity to every node upstream within 3 hops."""
    m = model(spark, folder)
    return TR.hops(_failed_roots(m), m.arcs, 3, reverse=True)


def causal_paths(spark, folder):
    """One shortest path per failing entity and downstream node, with per-hop evidence."""
    m = model(spark, folder)
    p = TR.shortest_paths(_failed_roots(m), m.arcs, 3)
    return p.select("root", "node", "hop", "node_path", "hop_tables", "hop_kinds")


def upstream_neighbors(spark, folder):
    """Direct producers of the failing entities that are not failing themselves."""
    m = model(spark, folder)
    return G.upstream_neighbors(m.arcs, _failed_roots(m).withColumnRenamed("root", "id"))


def _top_hub_roots(m: IncidentModel, n: int = 10) -> DataFrame:
    return m.node_metrics.filter(F.col("hub_rank") <= n).select(F.col("id").alias("root"))


def ego_graph(spark, folder):
    """Neighbourhood of the top hubs within 3 hops both ways, with induced edges."""
    m = model(spark, folder)
    return G.ego_graph(_top_hub_roots(m), m.arcs, 3, "both")


def explorer_roles(spark, folder):
    """Display role of every node in the neighbourhoods of the top hubs."""
    m = model(spark, folder)
    return G.explorer_roles(_top_hub_roots(m), m.arcs, m.nodes, 3, "both")


# --------------------------------------------------------------- incidents
def _incident_ctx(m: IncidentModel):
    inc = m.incidents()
    aff = m.affected()
    return inc, aff


def open_incidents_window(spark, folder):
    """Open incidents: failing nodes whose last failure is inside the hour window."""
    return X.open_incidents(model(spark, folder).incidents())


def failed_window_status(spark, folder):
    """Failed flag and status of every node for the hour window."""
    m = model(spark, folder)
    return X.failed_window_status(m.nodes, m.cfg.window_start(), m.cfg.as_of)


def incident_reach(spark, folder):
    """Downstream reach of every open incident within the incident depth."""
    m = model(spark, folder)
    return X.incident_reach(m.affected())


def failed_pairs(spark, folder):
    """Pairs of open incidents where one lies downstream of the other."""
    m = model(spark, folder)
    inc, aff = _incident_ctx(m)
    return X.failed_pairs(aff, inc)


def _classification(m: IncidentModel) -> DataFrame:
    inc, aff = _incident_ctx(m)
    return X.incident_classification(inc, X.failed_pairs(aff, inc), reach_depth(m.cfg.incident_depth))


def incident_classification(spark, folder):
    """Likely root or likely cascade for every open incident."""
    return _classification(model(spark, folder))


def _subgraph(m: IncidentModel):
    inc, aff = _incident_ctx(m)
    members = X.subgraph_nodes(inc, aff, m.arcs)
    return members, X.subgraph_edges(members, m.arcs)


def incident_subgraph(spark, folder):
    """Per incident: root, downstream nodes, direct producers and the edges among them."""
    m = model(spark, folder)
    members, edges = _subgraph(m)
    return X.incident_subgraph(members, edges)


def critical_tables(spark, folder):
    """Per incident, the ten tables exposing the most affected assets."""
    m = model(spark, folder)
    inc, aff = _incident_ctx(m)
    _, edges = _subgraph(m)
    return X.critical_tables(inc, aff, edges)


def incident_terminals(spark, folder):
    """Affected assets and business surfaces among them per incident."""
    m = model(spark, folder)
    inc, aff = _incident_ctx(m)
    return X.incident_terminals(inc, aff, m.nodes)


def incident_severity(spark, folder):
    """Exposure grade of every incident from reach and business surfaces."""
    m = model(spark, folder)
    inc, aff = _incident_ctx(m)
    return X.incident_severity(X.incident_terminals(inc, aff, m.nodes))


def incident_headers(spark, folder, host="https://workspace.example.com"):
    """Header of every open incident: exposure, failures in words and a link to the asset."""
    m = model(spark, folder)
    inc, aff = _incident_ctx(m)
    return X.incident_headers(inc, X.incident_severity(X.incident_terminals(inc, aff, m.nodes)), m.cfg.as_of,
                              m.cfg.failure_days, host)


def incident_queue(spark, folder):
    """Open incidents in triage order with classification and label."""
    m = model(spark, folder)
    inc, aff = _incident_ctx(m)
    return X.incident_queue(inc, X.incident_reach(aff), _classification(m))


def incident_groups(spark, folder):
    """One ticket per group of connected incidents, with the one to mend first."""
    m = model(spark, folder)
    inc, aff = _incident_ctx(m)
    queue = X.incident_queue(inc, X.incident_reach(aff), _classification(m))
    return X.incident_groups(queue, X.failed_pairs(aff, inc), aff, m.nodes)


def impact_owners(spark, folder):
    """Distinct owners to notify for each incident's affected assets."""
    m = model(spark, folder)
    inc, aff = _incident_ctx(m)
    return X.impact_owners(inc, aff, m.nodes)


def owners_by_kind(spark, folder):
    """Owners of each incident's affected assets grouped by asset type."""
    m = model(spark, folder)
    return X.owners_by_kind(m.affected(), m.nodes)


def owner_exposure(spark, folder):
    """Per owner: incidents reaching their assets, assets affected and closest hop."""
    m = model(spark, folder)
    return X.owner_exposure(m.affected(), m.nodes)


def owner_gaps(spark, folder):
    """Assets without a resolvable owner: workspace, queue and per incident."""
    m = model(spark, folder)
    inc, aff = _incident_ctx(m)
    return X.owner_gaps(m.nodes, inc, aff)


def incident_kpis(spark, folder):
    """Headline numbers of the incident queue."""
    m = model(spark, folder)
    inc, aff = _incident_ctx(m)
    return X.incident_kpis(inc, _classification(m), X.incident_reach(aff))


def impact_mix(spark, folder):
    """Composition of each incident's affected assets by type with a display share."""
    m = model(spark, folder)
    return X.impact_mix(m.affected(), m.nodes)


def affected_list(spark, folder):
    """Each incident's affected assets in display order."""
    m = model(spark, folder)
    return X.affected_list(m.affected(), m.nodes)


def _window_status(m: IncidentModel) -> DataFrame:
    return X.failed_window_status(m.nodes, m.cfg.window_start(), m.cfg.as_of)


def node_roles(spark, folder):
    """Display role of every node of every incident subgraph."""
    m = model(spark, folder)
    members, _ = _subgraph(m)
    return X.node_roles(members, _window_status(m), m.affected())


def _evidence_paths(m: IncidentModel) -> DataFrame:
    names = m.nodes.select(F.col("id").alias("dst"), F.coalesce("name", "id").alias("dst_name"))
    arc = m.arcs.join(names, "dst", "left")
    first_table = F.when(F.size("edge_tables") > 0, F.element_at(F.array_sort("edge_tables"), 1)) \
        .otherwise(F.lit("orchestration trigger"))
    step = F.concat(F.lit(" → "), first_table, F.lit(" → "), F.coalesce("dst_name", "dst"))
    roots = m.incidents().select(F.col("id").alias("root"), F.coalesce("name", "id").alias("root_text"))
    return TR.shortest_paths(roots, arc, reach_depth(m.cfg.incident_depth), step_text=step, root_text=roots)


def incident_evidence(spark, folder):
    """Evidence rows for every affected asset: hop, state, owner, causal path."""
    m = model(spark, folder)
    return X.incident_evidence(_evidence_paths(m), m.nodes, _window_status(m))


def incident_briefs(spark, folder):
    """One plain-text notification per open incident."""
    m = model(spark, folder)
    inc, aff = _incident_ctx(m)
    owners = X.impact_owners(inc, aff, m.nodes)
    return X.incident_briefs(inc, aff, m.nodes, owners, reach_depth(m.cfg.incident_depth))


def incident_report(spark, folder, schema="faultline"):
    """Replace the stored triage report, one row per open incident, and return its rows."""
    from faultline.plans import jobs
    return jobs.write_incident_report(model(spark, folder), f"{schema}.incident_report")


def table_exposure(spark, folder):
    """Per table written by open incidents, the assets and owners exposed through it."""
    m = model(spark, folder)
    return EX.table_exposure(m.incidents(), m.writes, m.shared, m.arcs, m.nodes, reach_depth(m.cfg.incident_depth))


# ------------------------------------------------------- history and recovery
def incident_history(spark, folder):
    """Every outage of every job and pipeline with start, end, length and failed runs."""
    return model(spark, folder).outages


def shared_downtime(spark, folder):
    """How often and how long both ends of each dependency were down together."""
    m = model(spark, folder)
    return O.shared_downtime(m.merged, m.outages, m.cfg.as_of)


def failure_breakdown(spark, folder):
    """Weekly reliability report: runs by day, type and owner with all subtotals."""
    m = model(spark, folder)
    return O.failure_breakdown(O.finished_runs(m.job_runs, m.dlt_updates), m.nodes)


def recovery_plan(spark, folder):
    """Jobs and pipelines to run again after the causes are fixed, in waves."""
    m = model(spark, folder)
    failed = m.nodes.where("is_failed").select("id")
    return RC.recovery_plan(RC.affected_producers(failed, m.nodes, m.arcs, m.cfg.impact_depth), m.arcs)


def failure_risk(spark, folder):
    """Failure rate of jobs and pipelines, weighted by the use of the surfaces they feed."""
    m = model(spark, folder)
    return EX.failure_risk(m.candidates, m.arcs, O.finished_runs(m.job_runs, m.dlt_updates),
                           U.active_days(m.inputs.table_lineage, m.cfg), reach_depth(m.cfg.impact_depth))


def dependency_history(spark, folder):
    """When and how often each producer-consumer link was used over the whole lineage log."""
    m = model(spark, folder)
    return U.dependency_history(m.inputs.table_lineage, m.shared, E.dependency_edges(m.writes_capped, m.reads), m.cfg)


def suspect_changes(spark, folder):
    """What changed before a failure: last definition changes of failing producers and their upstream."""
    m = model(spark, folder)
    changes = SU.definition_changes(m.inputs.jobs, "JOB", "job_id", m.cfg).unionByName(
        SU.definition_changes(m.inputs.pipelines, "PIPELINE", "pipeline_id", m.cfg))
    return SU.suspect_changes(m.outages, m.arcs, changes, m.cfg)


def stale_reads(spark, folder):
    """Real damage of outages: who read a failing producer's tables while they were out of date."""
    m = model(spark, folder)
    return ST.stale_reads(ST.stale_tables(m.outages, m.table_events, m.shared, m.cfg.as_of), m.table_events)


def overdue_tables(spark, folder):
    """Silent failures: tables unwritten for longer than ever before, and how many read them."""
    m = model(spark, folder)
    return ST.overdue_tables(m.table_events, m.shared, m.failed_entities, m.cfg.as_of)


def exposure_trend(spark, folder):
    """Failing producers and exposed assets for every half hour of the failure window."""
    m = model(spark, folder)
    down = TD.down_ticks(m.finished, m.cfg.as_of, m.cfg.failure_days)
    return TD.exposure_trend(down, m.arcs, m.cfg.as_of, m.cfg.failure_days, m.cfg.incident_depth)


def incident_changes(spark, folder, schema="faultline", hours=24):
    """Shift handover: store the graph of now and of `hours` ago, and compare the two tables."""
    from faultline.plans import jobs
    return jobs.shift_handover(model(spark, folder), f"{schema}.graph_before", f"{schema}.graph_now", hours)


# ----------------------------------------------------------------- reports
def snapshot_stats(spark, folder):
    """Workspace totals of the graph snapshot for the header."""
    m = model(spark, folder)
    return RP.snapshot_stats(m.nodes, m.merged, m.shared, m.cfg.as_of)


def coverage_by_type(spark, folder):
    """Entity and failure counts by node type and subtype."""
    return RP.coverage_by_type(model(spark, folder).nodes)


def top_critical(spark, folder):
    """The 50 most critical graph nodes with their metrics."""
    return RP.top_critical(model(spark, folder).node_metrics, 50)


def top_hubs(spark, folder):
    """The top 10 nodes by hub rank."""
    return RP.top_hubs(model(spark, folder).node_metrics, 10)


def top_authorities(spark, folder):
    """The top 10 nodes by authority rank."""
    return RP.top_authorities(model(spark, folder).node_metrics, 10)


def position_map(spark, folder):
    """Points of the positioning chart for the 50 most critical nodes."""
    return RP.position_map(RP.top_critical(model(spark, folder).node_metrics, 50))


def shared_tables_ranked(spark, folder):
    """Shared tables ordered by number of writers."""
    return RP.shared_tables_ranked(model(spark, folder).shared)


def snapshot_freshness(spark, folder):
    """Age of the graph snapshot and whether it is stale."""
    m = model(spark, folder)
    # degrees, reach and ranks do not matter for the time
    snap = G.graph_snapshot(G.graph_nodes(m.nodes, m.cfg.as_of), G.graph_edges(m.merged),
                            G.graph_shared_tables(m.shared), m.cfg.as_of)
    return RP.snapshot_freshness_of(snap, m.cfg.as_of)


def edge_captions(spark, folder):
    """Short display caption of every graph edge."""
    return RP.edge_captions(G.graph_edges(model(spark, folder).merged))


def coerce_nodes(spark, folder):
    """Stored node rows normalised on read."""
    m = model(spark, folder)
    stored = G.graph_nodes(m.node_metrics, m.cfg.as_of).select(
        "id", "is_failed", "last_failed_time", "failure_count", "downstream_reach", "hub_rank")
    return RP.coerce_nodes(stored)


def coerce_edges(spark, folder):
    """Stored edge rows normalised on read."""
    return RP.coerce_edges(G.graph_edges(model(spark, folder).merged).select(
        "id", "type", "source_id", "target_id", "connecting_tables", "edge_table_count", "edge_kinds"))


def snapshot_refresh(spark, folder, schema="faultline"):
    """Run the scheduled refresh into tables of `schema`; return the stored rows per shape."""
    from faultline.plans import jobs
    return jobs.snapshot_refresh(model(spark, folder), *(f"{schema}.{t}" for t in ("edges", "graph", "impact")))


# --------------------------------------------------------------- streaming
def _stream_folder(spark, name: str) -> str:
    import uuid
    from faultline.session import ensure_checkpoint_dir
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/faultline-streams/{name}-{uuid.uuid4().hex}"


def open_failures_stream(spark, folder):
    """Run the open-failure stream over the timelines to the end; return the current set."""
    from faultline.streaming import open_failures as OF
    cfg = default_config()
    root = _stream_folder(spark, "open_failures")
    q = OF.start(spark, folder, cfg, f"{root}/failures", f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    return OF.open_failures(spark, f"{root}/failures")


def lineage_edges_stream(spark, folder, schema="faultline"):
    """Run the lineage edge stream to the end; return the edge table that it keeps current."""
    from faultline.streaming import lineage_edges as LE
    root = _stream_folder(spark, "lineage_edges")
    q = LE.start(spark, folder, default_config(), f"{root}/lineage", f"{root}/checkpoint", available_now=True,
                 edge_table=f"{schema}.live_edges")
    q.awaitTermination()
    return spark.table(f"{schema}.live_edges")
