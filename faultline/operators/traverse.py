"""Bounded, cycle-safe graph traversal.

Every traversal is a breadth-first frontier loop: each level joins the
pairs first reached at the previous level with the arcs leaving them,
anti-joins the pairs already visited for that root (so cycles and longer
detours drop out and only shortest paths carry evidence forward), then
aggregates per (root, node) and is checkpointed. Work is proportional to
reached pairs times out-degree, never to the number of paths. AQE picks the join
from measured sizes and splits skewed hubs.

Why level-wise equals path enumeration: every prefix of a shortest path is a
shortest path, so the evidence on all shortest paths to a node at hop h is
the union, over its predecessors at hop h-1, of their evidence extended by
the connecting arc.

`_loop` checkpoints every level, so a deep hop limit builds no deep plan.

Walks from the roots stop at hubs (see `hubs`) and are joined with what lies
behind them, so pairs whose walks lead through a hub are made once, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.operators.hubs import behind_hubs, hubs
from faultline.session import materialize

PAIR = ["root", "node"]


def _union(levels: list[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), levels) if levels else empty


def _loop(seed: DataFrame, depth: int, step) -> DataFrame:
    """Run `step(frontier, hop)` for hop = 1..depth or until nothing new appears;
    return all new levels.

    `seed` holds the hop-0 rows (root == node). `step` returns candidate
    rows already aggregated per (root, node) among the pairs it is given;
    visited pairs are removed here before aggregation happens in `step`.
    """
    seed = materialize(seed)
    visited = seed.select(*PAIR)
    frontier = seed
    levels: list[DataFrame] = []
    for hop in range(1, depth + 1):
        new = materialize(step(frontier, hop, visited))
        if new.isEmpty():
            break
        levels.append(new)
        visited = visited.unionByName(new.select(*PAIR))
        frontier = new
    return _union(levels, step(seed.filter(F.lit(False)), 1, visited))


def _with_columns_of(rows: DataFrame, about: Sequence[DataFrame]) -> DataFrame:
    """Add the columns of every table in `about` whose key, `root` or `node`, is in `rows`."""
    for table in about:
        key = "root" if "root" in table.columns else "node"
        if key in rows.columns:
            rows = rows.join(table, key, "left")
    return rows


def _through_hubs(seed: DataFrame, a: DataFrame, depth: int, walks, start, joined, about: Sequence[DataFrame]) -> DataFrame:
    """(root, node, hop, ways): every pair once, with all of its shortest ways.

    `walks(seed, arcs)` walks from the hop-0 rows `seed` over arcs (node, next).
    Walks from the roots stop at hubs; what lies behind a hub is walked once,
    from `start(hubs)`. `joined(near, far)` gives the columns of a walk to a hub
    that goes on from there. A shortest walk through hubs is a shortest one to
    its first hub and a shortest one from there.

    Roots with equal distances to the same hubs form a group, and the nearest hubs
    before a node are chosen once for a group. Only the last join makes a row per pair,
    and no later step has to shuffle these: pairs that have a way past the hubs are
    left out there (`taken`), and the tables `about` are joined before it.
    """
    walk = F.struct(*[c for c in seed.columns if c not in PAIR])
    hub = hubs(a.select(F.col("node").alias("src"), F.col("next").alias("dst")).distinct())
    seed = materialize(seed)
    if depth < 2 or not 0 < hub.count() < seed.count():  # with few roots, walking on from the hubs would be more work
        return _with_columns_of(walks(seed, a).select(*PAIR, "hop", F.array(walk).alias("ways")), about)
    own = walks(seed, a.join(hub.withColumnRenamed("hub", "node"), "node", "left_anti"))
    far = walks(start(hub.withColumnRenamed("hub", "root")), a).select(F.col("root").alias("hub"), "node", "hop", walk.alias("far"))

    near = (own.unionByName(seed).join(hub.withColumnRenamed("hub", "node"), "node", "left_semi")
            .groupBy("root").agg(F.array_sort(F.collect_list(F.struct(F.col("node").alias("hub"), "hop"))).alias("hubs"),
                                 F.map_from_entries(F.collect_list(F.struct("node", walk))).alias("near")))
    near = materialize(near.withColumn("number", F.monotonically_increasing_id()))
    groups = materialize(near.groupBy("hubs").agg(F.min("number").alias("group")))
    near = materialize(near.join(groups, "hubs").drop("hubs"))
    total = F.col("_hop") + F.col("hop")
    behind = (behind_hubs(groups.select("group", F.explode("hubs").alias("_at")).select(
                  "group", "_at.hub", F.col("_at.hop").alias("_hop")), far)
              .where(total <= depth).groupBy("group", "node")
              .agg(F.min(total).alias("_hop"), F.collect_list(F.struct(total.alias("hop"), "hub", "far")).alias("_far"))
              .withColumn("_far", F.filter("_far", lambda w: w["hop"] == F.col("_hop"))))
    behind = materialize(behind)
    through = F.transform("_far", lambda w: joined(F.col("near")[w["hub"]], w["far"]))

    own = (own.join(near, "root", "left").join(behind, ["group", "node"], "left")
           .where(F.col("_hop").isNull() | (F.col("hop") <= F.col("_hop")))
           .select(*PAIR, "hop", "group", "number", F.col("_hop").isNotNull().alias("twice"),
                   F.when(F.col("hop") == F.col("_hop"), F.concat(F.array(walk), through)).otherwise(F.array(walk)).alias("ways")))
    own = materialize(own)
    taken = own.where("twice").groupBy("group", "node").agg(F.collect_list("number").alias("taken"))
    behind = materialize(behind.join(taken, ["group", "node"], "left"))
    pairs = (behind_hubs(_with_columns_of(near, about), _with_columns_of(behind, about), "group")
             .where((F.col("root") != F.col("node")) & ~F.coalesce(F.array_contains("taken", F.col("number")), F.lit(False)))
             .withColumn("hop", F.col("_hop")).withColumn("ways", through)
             .drop("group", "number", "near", "taken", "_hop", "_far"))
    return pairs.unionByName(_with_columns_of(own.drop("group", "number", "twice"), about))


def hops(roots: DataFrame, arc: DataFrame, depth: int, *, reverse: bool = False, about: Sequence[DataFrame] = ()) -> DataFrame:
    """(root, node, hop): nodes reachable from each root by 1..depth arcs.

    `roots` has a column `root`; `arc` has (src, dst). With `reverse` the
    arcs are walked backwards (upstream). hop is the fewest arcs; the root
    itself never appears. Columns of the tables `about`, which have a column
    `root` or `node`, are added.
    """
    a = materialize(arc.select(F.col("dst" if reverse else "src").alias("node"),
                               F.col("src" if reverse else "dst").alias("next")).distinct())

    def start(r: DataFrame) -> DataFrame:
        return r.select("root").distinct().withColumn("node", F.col("root")).withColumn("hop", F.lit(0))

    def walks(seed: DataFrame, a: DataFrame) -> DataFrame:
        def step(frontier: DataFrame, hop: int, visited: DataFrame) -> DataFrame:
            return (frontier.select(*PAIR).join(a, "node")
                    .select("root", F.col("next").alias("node"))
                    .distinct()
                    .join(visited, PAIR, "left_anti")
                    .withColumn("hop", F.lit(hop)))
        return _loop(seed, depth, step)

    return _through_hubs(start(roots), a, depth, walks, start,
                         lambda near, far: F.struct((near["hop"] + far["hop"]).alias("hop")), about).drop("ways")


def shortest_paths(roots: DataFrame, arc: DataFrame, depth: int, *, step_text: Column | None = None,
                   root_text: DataFrame | None = None, about: Sequence[DataFrame] = ()) -> DataFrame:
    """One shortest path per (root, node) with per-hop tables and kinds.

    Among equally short paths the one with the least node_path array is
    kept, so the choice is deterministic. If `step_text` (an expression over
    arc columns) is given, `path_text` concatenates the root text (column
    `root_text` of `root_text`, else the root id) and the step text of each
    arc of the chosen path.
    """
    a = materialize(arc.select(F.col("src").alias("node"), F.col("dst").alias("next"), "edge_tables",
                               "edge_kinds", (step_text if step_text is not None else F.lit("")).alias("step")))
    path = ["node_path", "hop_tables", "hop_kinds", "path_text"]

    def walks(seed: DataFrame, a: DataFrame) -> DataFrame:
        def step(frontier: DataFrame, hop: int, visited: DataFrame) -> DataFrame:
            cand = (frontier.join(a, "node")
                    .select("root", F.col("next").alias("node"),
                            F.struct(
                                F.concat("node_path", F.array("next")).alias("node_path"),
                                F.concat("hop_tables", F.array("edge_tables")).alias("hop_tables"),
                                F.concat("hop_kinds", F.array("edge_kinds")).alias("hop_kinds"),
                                F.concat("path_text", "step").alias("path_text")).alias("p"))
                    .join(visited, PAIR, "left_anti"))
            return (cand.groupBy(*PAIR).agg(F.min("p").alias("p"))
                    .select(*PAIR, F.lit(hop).alias("hop"), *[f"p.{c}" for c in path]))
        return _loop(seed, depth, step)

    def start(r: DataFrame, text: Column) -> DataFrame:
        return r.select(
            "root", F.col("root").alias("node"), F.lit(0).alias("hop"),
            F.array("root").alias("node_path"),
            F.array().cast("array<array<string>>").alias("hop_tables"),
            F.array().cast("array<array<string>>").alias("hop_kinds"),
            text.alias("path_text"))

    r = roots.select("root").distinct()
    if root_text is not None:
        r = r.join(root_text.select("root", F.col("root_text")), "root", "left")
    else:
        r = r.withColumn("root_text", F.col("root"))
    def joined(near: Column, far: Column) -> Column:
        return F.struct(
            (near["hop"] + far["hop"]).alias("hop"),
            F.concat(near["node_path"], F.slice(far["node_path"], 2, F.size(far["node_path"]))).alias("node_path"),
            *[F.concat(near[c], far[c]).alias(c) for c in path[1:]])

    pairs = _through_hubs(start(r, F.coalesce("root_text", "root")), a, depth, walks, lambda hub: start(hub, F.lit("")),
                          joined, about)
    return pairs.withColumn("p", F.array_min("ways")).select("*", *[f"p.{c}" for c in path]).drop("ways", "p")


def impact_evidence(roots: DataFrame, arc: DataFrame, depth: int, about: Sequence[DataFrame] = ()) -> DataFrame:
    """Shortest hop and the evidence of *all* shortest paths per (root, node).

    roots: (root, root_name). arc: (src, dst, edge_tables, edge_kinds, dst_name).
    Output: root, node, hop, tables (ascending distinct union of every arc's
    tables on any shortest path), via (distinct kinds of the last arcs) and
    path_text, the least text of the form
    `root_name -> tables-or-kinds -> name -> ...` over the shortest paths.
    """
    arc_text = F.when(F.size("edge_tables") > 0, F.concat_ws(", ", "edge_tables")) \
        .otherwise(F.concat_ws("+", "edge_kinds"))
    a = materialize(arc.select(F.col("src").alias("node"), F.col("dst").alias("next"), "edge_tables",
                               "edge_kinds",
                               F.concat(F.lit(" -> "), arc_text, F.lit(" -> "), F.col("dst_name")).alias("step")))

    def walks(seed: DataFrame, a: DataFrame) -> DataFrame:
        def step(frontier: DataFrame, hop: int, visited: DataFrame) -> DataFrame:
            cand = (frontier.join(a, "node")
                    .select("root", F.col("next").alias("node"),
                            F.array_union("tables", "edge_tables").alias("t"),
                            F.col("edge_kinds").alias("k"),
                            F.concat("path_text", "step").alias("x"))
                    .join(visited, PAIR, "left_anti"))
            return (cand.groupBy(*PAIR)
                    .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("t")))).alias("tables"),
                         F.array_sort(F.array_distinct(F.flatten(F.collect_set("k")))).alias("via"),
                         F.min("x").alias("path_text"))
                    .select(*PAIR, F.lit(hop).alias("hop"), "tables", "via", "path_text"))
        return _loop(seed, depth, step)

    def start(r: DataFrame, text: Column) -> DataFrame:
        return r.select(
            "root", F.col("root").alias("node"), F.lit(0).alias("hop"),
            F.array().cast("array<string>").alias("tables"),
            F.array().cast("array<string>").alias("via"),
            text.alias("path_text"))

    def joined(near: Column, far: Column) -> Column:
        return F.struct((near["hop"] + far["hop"]).alias("hop"), F.array_union(near["tables"], far["tables"]).alias("tables"),
                        far["via"].alias("via"), F.concat(near["path_text"], far["path_text"]).alias("path_text"))

    def of_all(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.transform("ways", lambda w: w[name])))).alias(name)

    # lazy, so that a report which only counts pairs never builds their evidence
    pairs = _through_hubs(start(roots, F.col("root_name")), a, depth, walks, lambda hub: start(hub, F.lit("")), joined, about)
    text = F.array_min(F.transform("ways", lambda w: w["path_text"])).alias("path_text")
    return pairs.select("*", of_all("tables"), of_all("via"), text).drop("ways")


def approx_reach(nodes: DataFrame, arc: DataFrame, depth: int, *, lg_k: int = 14) -> DataFrame:
    """Estimated bounded reach per node from propagated HLL sketches.

    S1(v) = sketch of v's direct consumers; Sd(v) = S1(v) united with
    S(d-1)(w) for every consumer w (walks of 1..d arcs). The node itself is
    forced into its final sketch and subtracted, so a cycle back to it never
    counts. Small sets are held exactly by the sketch; lg_k = 14 keeps the
    relative standard error near 0.8 %. Cost per level is one join and one
    aggregation over the arcs, independent of the number of reached pairs.
    """
    a = arc.select("src", "dst").distinct()
    s1 = a.groupBy("src").agg(F.hll_sketch_agg("dst", lg_k).alias("s"))
    s1 = materialize(s1)
    cur = s1
    for _ in range(2, depth + 1):
        nxt = (a.join(cur.withColumnRenamed("src", "dst").withColumnRenamed("s", "ws"), "dst")
               .groupBy("src").agg(F.hll_union_agg("ws", True).alias("u")))
        cur = materialize(
            s1.join(nxt, "src", "left")
            .select("src", F.when(F.col("u").isNull(), F.col("s"))
                    .otherwise(F.hll_union("s", "u", True)).alias("s")))
    self_sketch = F.hll_sketch_agg("id", lg_k)
    ids = nodes.select("id").distinct()
    selfs = ids.groupBy("id").agg(self_sketch.alias("me"))
    est = (selfs.join(cur.withColumnRenamed("src", "id"), "id", "left")
           .select("id", F.when(F.col("s").isNull(), F.lit(0.0))
                   .otherwise(F.round(F.hll_sketch_estimate(
                       # united with itself, a sketch gives one estimate for every order of its input
                       F.hll_union(F.hll_union("s", "me", True), F.hll_union("s", "me", True), True))) - F.lit(1.0))
                   .alias("reach_estimate")))
    return est
