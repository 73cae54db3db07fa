"""Graph snapshot shapes, ranks and neighbourhood views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.rank import global_rank
from faultline.operators.traverse import hops

SNAPSHOT_COLUMNS = [
    ("result_type", "string"), ("id", "string"), ("entity_id", "string"), ("type", "string"),
    ("subtype", "string"), ("name", "string"), ("description", "string"), ("creator_email", "string"),
    ("run_as_email", "string"), ("is_failed", "boolean"), ("last_failed_time", "timestamp"),
    ("first_failed_time", "timestamp"), ("failure_count", "bigint"), ("failure_detail", "string"),
    ("last_activity_time", "timestamp"), ("created_time", "timestamp"), ("status", "string"),
    ("snapshot_time", "timestamp"), ("in_degree", "bigint"), ("out_degree", "bigint"),
    ("downstream_reach", "bigint"), ("criticality_rank", "int"), ("hub_rank", "int"),
    ("authority_rank", "int"), ("source_id", "string"), ("target_id", "string"),
    ("connecting_tables", "string"), ("edge_table_count", "int"), ("edge_kinds", "array<string>"),
    ("writer_count", "bigint"),
]


def hub_order():
    return [F.col("downstream_reach").desc(), F.col("out_degree").desc(), F.col("id").asc()]


def authority_order():
    return [F.col("in_degree").desc(), F.col("downstream_reach").desc(), F.col("id").asc()]


def ranked_nodes(nodes: DataFrame, degrees: DataFrame, reach: DataFrame) -> DataFrame:
    """Nodes with in/out degree, downstream reach and hub, criticality, authority ranks."""
    m = nodes.join(degrees, "id", "left").join(reach, "id", "left").select(
        *[c for c in nodes.columns],
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("downstream_reach", F.lit(0)).cast("bigint").alias("downstream_reach"))
    m = global_rank(m, hub_order(), "hub_rank")
    m = global_rank(m, authority_order(), "authority_rank")
    return m.withColumn("criticality_rank", F.col("hub_rank"))


def hub_rank(metrics: DataFrame) -> DataFrame:
    return metrics.select("id", "downstream_reach", "out_degree", "hub_rank", "criticality_rank")


def authority_rank(metrics: DataFrame) -> DataFrame:
    return metrics.select("id", "in_degree", "downstream_reach", "authority_rank")


def graph_edges(merged: DataFrame) -> DataFrame:
    """EDGES shape: one display row per merged edge."""
    src = F.concat("producer_kind", F.lit(":"), "producer_key")
    dst = F.concat("consumer_kind", F.lit(":"), "consumer_key")
    return merged.select(
        F.concat(src, F.lit("->"), dst).alias("id"),
        F.lower(F.concat_ws("+", "edge_kinds")).alias("type"),
        F.concat("producer_key", F.lit(" -> "), "consumer_key").alias("name"),
        F.when(F.size("edge_tables") == 0, F.lit("Orchestration edge"))
        .otherwise(F.concat(F.lit("Tables: "), F.concat_ws(", ", "edge_tables"))).alias("description"),
        F.lit("ACTIVE").alias("status"),
        src.alias("source_id"), dst.alias("target_id"),
        F.concat_ws(", ", "edge_tables").alias("connecting_tables"),
        "edge_table_count", "edge_kinds")


def graph_shared_tables(shared: DataFrame) -> DataFrame:
    """SHARED_TABLES shape: one display row per wide-write table."""
    return shared.select(
        F.concat(F.lit("TABLE:"), "table_full_name").alias("id"),
        F.col("table_full_name").alias("entity_id"),
        F.lit("table").alias("type"),
        F.col("table_full_name").alias("name"),
        F.concat(F.col("writer_count").cast("string"), F.lit(" distinct producers write this table")).alias("description"),
        F.lit("SHARED").alias("status"),
        "writer_count")


def graph_nodes(metrics: DataFrame, snapshot_time) -> DataFrame:
    """NODES shape: node attributes, failure state, degrees, reach and ranks."""
    return metrics.withColumn("status", F.when(F.col("is_failed"), F.lit("FAILED")).otherwise(F.lit("HEALTHY"))) \
        .withColumn("snapshot_time", F.lit(snapshot_time))


def _conform(df: DataFrame, result_type: str, snapshot_time) -> DataFrame:
    cols = []
    for name, dtype in SNAPSHOT_COLUMNS:
        if name == "result_type":
            cols.append(F.lit(result_type).alias(name))
        elif name == "snapshot_time":
            cols.append(F.lit(snapshot_time).alias(name))
        elif name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def graph_snapshot(node_shape: DataFrame, edge_shape: DataFrame, shared_shape: DataFrame,
                   snapshot_time) -> DataFrame:
    """NODES + EDGES + SHARED_TABLES as one 30-column table."""
    return (_conform(node_shape, "NODES", snapshot_time)
            .unionByName(_conform(edge_shape, "EDGES", snapshot_time))
            .unionByName(_conform(shared_shape, "SHARED_TABLES", snapshot_time)))


def closed_edges(edge_shape: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Edges whose source and target are both in `node_ids` (column id)."""
    ids = node_ids.select("id").distinct()
    return (edge_shape.select("id", "source_id", "target_id")
            .join(ids.withColumnRenamed("id", "source_id"), "source_id", "left_semi")
            .join(ids.withColumnRenamed("id", "target_id"), "target_id", "left_semi")
            .select("id", "source_id", "target_id"))


def upstream_neighbors(arc: DataFrame, members: DataFrame) -> DataFrame:
    """Direct producers of a node set that are not in it; member = least fed member."""
    m = members.select(F.col("id").alias("dst")).distinct()
    return (arc.select("src", "dst").join(m, "dst")
            .join(m.withColumnRenamed("dst", "src"), "src", "left_anti")
            .groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("member")))


def neighbourhood(roots: DataFrame, arc: DataFrame, depth: int, direction: str) -> DataFrame:
    """(root, node, hop, side) for roots (hop 0) and nodes within depth per direction."""
    if direction not in ("both", "downstream", "upstream"):
        raise ValueError("direction must be 'both', 'downstream' or 'upstream'")
    r = roots.select("root").distinct()
    parts = [r.select("root", F.col("root").alias("node"), F.lit(0).alias("hop"), F.lit("ROOT").alias("side"))]
    if direction in ("both", "downstream"):
        parts.append(hops(r, arc, depth).withColumn("side", F.lit("DOWN")))
    if direction in ("both", "upstream"):
        parts.append(hops(r, arc, depth, reverse=True).withColumn("side", F.lit("UP")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ego_graph(roots: DataFrame, arc: DataFrame, depth: int, direction: str = "both") -> DataFrame:
    """NODE rows (least hop over roots and directions) plus induced EDGE rows."""
    nb = neighbourhood(roots, arc, depth, direction)
    node_rows = nb.groupBy(F.col("node").alias("id")).agg(F.min("hop").alias("hop"))
    ids = node_rows.select("id")
    edge_rows = (arc.select(F.col("src").alias("source_id"), F.col("dst").alias("target_id"))
                 .join(ids.withColumnRenamed("id", "source_id"), "source_id", "left_semi")
                 .join(ids.withColumnRenamed("id", "target_id"), "target_id", "left_semi"))
    return (node_rows.select(F.lit("NODE").alias("record_type"), "id", "hop",
                             F.lit(None).cast("string").alias("source_id"),
                             F.lit(None).cast("string").alias("target_id"))
            .unionByName(edge_rows.select(F.lit("EDGE").alias("record_type"),
                                          F.lit(None).cast("string").alias("id"),
                                          F.lit(None).cast("int").alias("hop"),
                                          "source_id", "target_id")))


def explorer_roles(roots: DataFrame, arc: DataFrame, nodes: DataFrame, depth: int, direction: str = "both") -> DataFrame:
    """ROOT, FAILED (stored flag), CONTEXT (upstream, wins over downstream) or AFFECTED."""
    nb = neighbourhood(roots, arc, depth, direction)
    per = nb.groupBy("root", F.col("node").alias("id")).agg(
        F.max(F.col("side") == "ROOT").alias("is_root"),
        F.max(F.col("side") == "UP").alias("is_up"))
    failed = nodes.select("id", F.col("is_failed").alias("stored_failed"))
    return (per.join(failed, "id", "left")
            .select("root", "id",
                    F.when(F.col("is_root"), F.lit("ROOT"))
                    .when(F.coalesce("stored_failed", F.lit(False)), F.lit("FAILED"))
                    .when(F.col("is_up"), F.lit("CONTEXT"))
                    .otherwise(F.lit("AFFECTED")).alias("role")))


def read_shape(snapshot: DataFrame, result_type: str) -> DataFrame:
    """One shape of a stored snapshot (NODES, EDGES, SHARED_TABLES, EDGE, SHARED_TABLE).

    Snapshots are written partitioned by `result_type`, so this filter prunes
    the other shapes' files at the scan.
    """
    return snapshot.filter(F.col("result_type") == F.lit(result_type))


def load_graph(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and edges of a stored graph snapshot, normalised on read, lazily."""
    from faultline.operators.reports import coerce_edges, coerce_nodes
    nodes = coerce_nodes(read_shape(snapshot, "NODES").drop("result_type"))
    edges = coerce_edges(read_shape(snapshot, "EDGES").select(
        "id", "type", "source_id", "target_id", "connecting_tables", "edge_table_count", "edge_kinds"))
    return nodes, edges
