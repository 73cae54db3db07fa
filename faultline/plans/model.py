"""The incident model of one workspace at one `as_of`.

`IncidentModel` wires the operators together and decides where a result is
computed once and reused: the lineage rollup, the collapsed run/update
histories, the merged edges and the node table are checkpointed, because
many downstream views read them and the traversal loop joins the arcs on
every level. Everything else stays a lazy DataFrame for Catalyst to prune.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.config import Config, reach_depth
from faultline.functions.entities import canonical_id, fallback_name
from faultline.operators import bitsets
from faultline.operators import edges as E
from faultline.operators import incidents as X
from faultline.operators import lineage as L
from faultline.operators import nodes as N
from faultline.operators import outages as O
from faultline.operators import rollups as R
from faultline.operators import staleness as ST
from faultline.operators import state as S
from faultline.operators import traverse as TR
from faultline.operators.graph import load_graph, ranked_nodes, read_shape
from faultline.session import apply_recommended_conf, materialize
from faultline.sources.tables import Inputs, load_inputs


class IncidentModel:
    def __init__(self, spark: SparkSession, inputs: Inputs, cfg: Config):
        self.spark = spark
        self.inputs = inputs
        self.cfg = cfg
        apply_recommended_conf(spark)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, cfg: Config) -> "IncidentModel":
        return cls(spark, load_inputs(spark, folder), cfg)

    # ------------------------------------------------------------------ edges
    @cached_property
    def entity_tables(self) -> DataFrame:
        return materialize(R.entity_tables(self.inputs.table_lineage, self.cfg))

    @cached_property
    def writes(self) -> DataFrame:
        return R.writes_from(self.entity_tables)

    @cached_property
    def reads(self) -> DataFrame:
        return R.reads_from(self.entity_tables)

    @cached_property
    def owners(self) -> DataFrame:
        return R.owners_from(self.entity_tables)

    @cached_property
    def fanout(self) -> DataFrame:
        return L.table_fanout(self.writes, self.cfg)

    @cached_property
    def shared(self) -> DataFrame:
        return L.shared_tables(self.fanout)

    @cached_property
    def writes_capped(self) -> DataFrame:
        return L.capped_writes(self.writes, self.fanout)

    @cached_property
    def job_rows(self) -> DataFrame:
        """Latest job definition rows before the monitoring-tag filter."""
        return S.latest_rows(self.inputs.jobs, "job_id", self.cfg)

    @cached_property
    def merged(self) -> DataFrame:
        return materialize(E.merged_edges(self.writes_capped, self.reads, self.inputs.pipeline_update_timeline,
                                          self.job_rows, self.cfg))

    @cached_property
    def edge_snapshot(self) -> DataFrame:
        return E.edge_snapshot(self.merged, self.owners, self.shared)

    @cached_property
    def edge_owner(self) -> DataFrame:
        """Owner of each edge endpoint (entities that touch no edge have none)."""
        ends = (self.merged.select(F.col("producer_kind").alias("entity_kind"), F.col("producer_key").alias("entity_key"))
                .unionByName(self.merged.select(F.col("consumer_kind").alias("entity_kind"),
                                                F.col("consumer_key").alias("entity_key")))
                .distinct())
        return (ends.join(self.owners, ["entity_kind", "entity_key"], "left")
                .select("entity_kind", "entity_key", F.col("lineage_created_by").alias("owner")))

    @cached_property
    def arcs(self) -> DataFrame:
        return N.arcs(self.merged)

    # ------------------------------------------------------------ definitions
    @cached_property
    def jobs_latest(self) -> DataFrame:
        return S.latest_jobs(self.inputs.jobs, self.cfg)

    @cached_property
    def dlt_latest(self) -> DataFrame:
        return S.latest_dlt_definitions(self.inputs.pipelines, self.cfg)

    # ------------------------------------------------------------ run history
    @cached_property
    def job_runs(self) -> DataFrame:
        return materialize(S.job_runs(self.inputs.job_run_timeline, self.cfg))

    @cached_property
    def update_rollup(self) -> DataFrame:
        return materialize(R.update_rollup(self.inputs.pipeline_update_timeline, self.cfg))

    @cached_property
    def dlt_updates(self) -> DataFrame:
        return R.dlt_updates_from(self.update_rollup)

    @cached_property
    def failure_history(self) -> DataFrame:
        return S.failure_history(self.job_runs, self.dlt_updates)

    @cached_property
    def job_outcome(self) -> DataFrame:
        return S.latest_job_outcome(self.job_runs)

    @cached_property
    def dlt_outcome(self) -> DataFrame:
        return S.latest_dlt_outcome(self.dlt_updates)

    @cached_property
    def finished(self) -> DataFrame:
        """Every run and update with a result in the whole timelines."""
        return materialize(O.finished_runs(S.job_runs(self.inputs.job_run_timeline, self.cfg, whole=True),
                                           S.dlt_updates(self.inputs.pipeline_update_timeline, self.cfg, whole=True)))

    @cached_property
    def outages(self) -> DataFrame:
        """Every outage in the whole timelines."""
        return O.incident_history(self.finished, self.cfg.as_of)

    @cached_property
    def table_events(self) -> DataFrame:
        """Every time at which an entity read or wrote a table."""
        return materialize(ST.table_events(self.inputs.table_lineage, self.cfg))

    @cached_property
    def activity(self) -> DataFrame:
        jobs = self.job_runs.groupBy("job_id").agg(F.max("run_time").alias("last_activity_time")).select(
            F.lit("JOB").alias("entity_kind"), F.col("job_id").alias("entity_key"), "last_activity_time")
        return jobs.unionByName(R.pipeline_activity_from(self.update_rollup))

    @cached_property
    def open_job_failures(self) -> DataFrame:
        return S.open_job_failures(self.job_outcome, self.failure_history)

    @cached_property
    def open_dlt_failures(self) -> DataFrame:
        return S.open_dlt_failures(self.dlt_outcome, self.failure_history)

    @cached_property
    def failures(self) -> DataFrame:
        return materialize(S.open_failures(self.open_job_failures, self.open_dlt_failures))

    @cached_property
    def failed_entities(self) -> DataFrame:
        return materialize(S.failed_entities(self.open_job_failures, self.open_dlt_failures, self.jobs_latest,
                                             self.dlt_latest, self.edge_owner))

    # ------------------------------------------------------------------ nodes
    @cached_property
    def candidates(self) -> DataFrame:
        return N.candidate_entities(self.failures, self.activity, self.merged)

    @cached_property
    def node_table(self) -> DataFrame:
        """All nodes with their `family`; checkpointed, read by every graph view."""
        state = N.candidate_state(self.candidates, self.failures, self.activity, self.edge_owner)
        return materialize(N.node_table(state, self.jobs_latest, self.dlt_latest))

    @cached_property
    def job_nodes(self) -> DataFrame:
        return N.job_nodes(self.node_table)

    @cached_property
    def dlt_nodes(self) -> DataFrame:
        return N.dlt_nodes(self.node_table)

    @cached_property
    def unregistered_nodes(self) -> DataFrame:
        return N.unregistered_nodes(self.node_table)

    @cached_property
    def nodes(self) -> DataFrame:
        return self.node_table.select(*N.NODE_COLUMNS)

    @cached_property
    def degrees(self) -> DataFrame:
        return N.degrees(self.nodes.select("id"), self.arcs)

    def downstream_reach(self, depth: int = 5) -> DataFrame:
        """Number of nodes that each node reaches within `depth` arcs."""
        return bitsets.reach_counts(self.arcs, bitsets.numbered(self.nodes, self.arcs), reach_depth(depth))

    @cached_property
    def reach5(self) -> DataFrame:
        return materialize(self.downstream_reach(5))

    @cached_property
    def node_metrics(self) -> DataFrame:
        """Nodes with degrees, reach (depth 5) and the three ranks."""
        return materialize(ranked_nodes(self.nodes, self.degrees, self.reach5))

    # ----------------------------------------------------------------- impact
    @cached_property
    def path_names(self) -> DataFrame:
        """(id, name) used inside impact paths: live definition name, else kind + full key."""
        live_jobs = self.jobs_latest.filter(F.col("delete_time").isNull() & F.col("name").isNotNull()).select(
            canonical_id(F.lit("JOB"), F.col("job_id")).alias("id"), "name")
        live_dlt = self.dlt_latest.filter(F.col("delete_time").isNull() & F.col("name").isNotNull()).select(
            canonical_id(F.lit("PIPELINE"), F.col("pipeline_id")).alias("id"), "name")
        return live_jobs.unionByName(live_dlt)

    def impact_traversal(self, depth: int | None = None, about: Sequence[DataFrame] = ()) -> DataFrame:
        d = self.cfg.impact_depth if depth is None else depth
        named = (self.merged.join(
            self.path_names.withColumnRenamed("id", "dst_id").withColumnRenamed("name", "dst_name"),
            canonical_id("consumer_kind", "consumer_key") == F.col("dst_id"), "left")
            .select(canonical_id("producer_kind", "producer_key").alias("src"),
                    canonical_id("consumer_kind", "consumer_key").alias("dst"),
                    "edge_tables", "edge_kinds",
                    F.coalesce("dst_name", fallback_name(F.col("consumer_kind"), F.col("consumer_key"))).alias("dst_name")))
        roots = self.failed_entities.select(canonical_id("entity_kind", "entity_key").alias("root"),
                                            F.col("entity_name").alias("root_name"))
        return TR.impact_evidence(roots, named, d, about)

    # -------------------------------------------------------------- incidents
    def incidents(self, window_hours: int | None = None) -> DataFrame:
        since = self.cfg.window_start(window_hours)
        return self.nodes.filter(F.col("is_failed") & (F.col("last_failed_time") >= F.lit(since)))

    def affected(self, window_hours: int | None = None, depth: int | None = None) -> DataFrame:
        """(root, node, hop) for every open incident within the incident depth, with what
        the triage views need to know of the node (`X.NODE_COLUMNS`)."""
        key = (window_hours, depth)
        cache = self.__dict__.setdefault("_affected", {})
        if key not in cache:
            d = reach_depth(self.cfg.incident_depth if depth is None else depth)
            incidents = self.incidents(window_hours).select("id")
            about = X.node_columns(self.nodes, incidents)
            cache[key] = TR.hops(incidents.withColumnRenamed("id", "root"), self.arcs, d, about=[materialize(about)])
        return cache[key]


class StoredEdgesModel(IncidentModel):
    """The same model, with edges, owners and shared tables read from a stored
    edge snapshot, so that no build after it scans the lineage again."""

    def __init__(self, spark: SparkSession, inputs: Inputs, cfg: Config, edges: DataFrame):
        super().__init__(spark, inputs, cfg)
        self._edges = edges

    @cached_property
    def merged(self) -> DataFrame:
        return read_shape(self._edges, "EDGE").select(*E.PAIR, "edge_kinds", "edge_tables", "edge_table_count")

    @cached_property
    def shared(self) -> DataFrame:
        return read_shape(self._edges, "SHARED_TABLE").select("table_full_name", "writer_count")

    @cached_property
    def edge_snapshot(self) -> DataFrame:
        return self._edges

    @cached_property
    def edge_owner(self) -> DataFrame:
        return E.endpoint_owners(read_shape(self._edges, "EDGE"))


class StoredGraphModel(StoredEdgesModel):
    """Triage from stored snapshots alone: nodes with their failure state and
    ranks come from the graph snapshot, arcs from the edge snapshot."""

    def __init__(self, spark: SparkSession, inputs: Inputs, cfg: Config, edges: DataFrame, graph: DataFrame):
        super().__init__(spark, inputs, cfg, edges)
        self._graph = graph

    @cached_property
    def node_metrics(self) -> DataFrame:
        return load_graph(self._graph)[0]

    @cached_property
    def nodes(self) -> DataFrame:
        return self.node_metrics.select(*N.NODE_COLUMNS)
