"""Traversal operators on small graphs built here, against hand results and brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import arcs, roots
from faultline.operators import bitsets
from faultline.operators import graph as G
from faultline.operators import traverse as TR
from faultline.operators.rank import global_rank


def test_causal_path_records_tables_per_hop(spark):
    a = arcs(spark, [("JOB:1", "PIPELINE:2", ["main.silver.orders"]),
                     ("PIPELINE:2", "DASHBOARD:3", ["main.gold.revenue"])])
    p = TR.shortest_paths(roots(spark, ["JOB:1"]), a, 3).filter("node = 'DASHBOARD:3'").collect()
    assert len(p) == 1
    assert p[0]["hop"] == 2
    assert p[0]["node_path"] == ["JOB:1", "PIPELINE:2", "DASHBOARD:3"]
    assert p[0]["hop_tables"] == [["main.silver.orders"], ["main.gold.revenue"]]


def test_upstream_hops(spark):
    a = arcs(spark, [("JOB:1", "JOB:2", ["orders"]), ("JOB:2", "DASHBOARD:3", ["revenue"]),
                     ("JOB:2", "ALERT:4", ["revenue"])])
    got = {(r["node"], r["hop"]) for r in TR.hops(roots(spark, ["DASHBOARD:3"]), a, 2, reverse=True).collect()}
    assert got == {("JOB:2", 1), ("JOB:1", 2)}


def test_cycle_never_counts_root_and_keeps_shortest_hop(spark):
    a = arcs(spark, [("A", "B"), ("B", "C"), ("C", "A"), ("A", "C")])
    got = {(r["node"], r["hop"]) for r in TR.hops(roots(spark, ["A"]), a, 5).collect()}
    assert got == {("B", 1), ("C", 1)}


def _brute(edges, root, depth):
    """Enumerate every simple path from root up to depth (the expected result)."""
    out = {}
    stack = [(root, [root], [], [])]
    while stack:
        node, path, tables, texts = stack.pop()
        for (s, d, tb) in edges:
            if s != node or d in path or len(path) > depth:
                continue
            np_, nt = path + [d], tables + [tb]
            hop = len(np_) - 1
            best = out.get(d)
            if best is None or hop < best[0]:
                out[d] = (hop, set(x for t in nt for x in t))
            elif hop == best[0]:
                best[1].update(x for t in nt for x in t)
            if hop < depth:
                stack.append((d, np_, nt, texts))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_impact_evidence_equals_path_enumeration(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"N:{i}" for i in range(14)]
    edges = set()
    while len(edges) < 30:
        s, d = rnd.sample(nodes, 2)
        edges.add((s, d, tuple(sorted(rnd.sample(["t1", "t2", "t3", "t4"], rnd.randint(0, 2))))))
    edges = list({(s, d): (s, d, t) for s, d, t in edges}.values())
    a = arcs(spark, [(s, d, list(t)) for s, d, t in edges]).withColumn("dst_name", F.col("dst"))
    r = spark.createDataFrame([(n, n) for n in nodes[:4]], "root string, root_name string")
    got = {(x["root"], x["node"]): (x["hop"], set(x["tables"]))
           for x in TR.impact_evidence(r, a, 4).collect()}
    want = {}
    for root in nodes[:4]:
        for node, (hop, tables) in _brute(edges, root, 4).items():
            want[(root, node)] = (hop, tables)
    assert got == want


def test_reach_with_depth_one_equals_out_degree(spark):
    a = arcs(spark, [("A", "B"), ("A", "C"), ("B", "C"), ("C", "D")])
    nodes = spark.createDataFrame([(n,) for n in "ABCD"], "id string")
    reach = {r["id"]: r["downstream_reach"] for r in
             bitsets.reach_counts(a, bitsets.numbered(nodes), 1).collect()}
    assert reach == {"A": 2, "B": 1, "C": 1, "D": 0}


def test_approx_reach_is_exact_for_small_sets(spark):
    a = arcs(spark, [("A", "B"), ("B", "A"), ("B", "C"), ("C", "D"), ("E", "E2")])
    nodes = spark.createDataFrame([(n,) for n in ["A", "B", "C", "D", "E", "E2"]], "id string")
    est = {r["id"]: r["reach_estimate"] for r in TR.approx_reach(nodes, a, 5).collect()}
    assert est == {"A": 3.0, "B": 3.0, "C": 1.0, "D": 0.0, "E": 1.0, "E2": 0.0}


def test_global_rank_matches_single_window(spark):
    rnd = random.Random(7)
    rows = [(f"id{i:03d}", rnd.randint(0, 5), rnd.randint(0, 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "id string, reach bigint, outd bigint")
    order = [F.col("reach").desc(), F.col("outd").desc(), F.col("id").asc()]
    got = {r["id"]: r["rk"] for r in global_rank(df, order, "rk", partitions=6).collect()}
    want = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda x: (-x[1], -x[2], x[0])))}
    assert got == want


def test_ranks_of_a_diamond_with_a_tail(spark):
    """a feeds b and c, both feed d, d feeds e; f stands alone."""
    from faultline.operators.nodes import degrees
    a = arcs(spark, [("a", "b", ["t"]), ("a", "c", ["t"]), ("b", "d", ["u"]), ("c", "d", ["v"]), ("d", "e", ["w"])])
    nodes = spark.createDataFrame([(n,) for n in "abcdef"], "id string")
    reach = bitsets.reach_counts(a, bitsets.numbered(nodes, a), 5)
    got = {r["id"]: (r["in_degree"], r["out_degree"], r["downstream_reach"], r["hub_rank"], r["authority_rank"])
           for r in G.ranked_nodes(nodes, degrees(nodes, a), reach).collect()}
    assert got == {"a": (0, 2, 4, 1, 5), "b": (1, 1, 2, 2, 2), "c": (1, 1, 2, 3, 3), "d": (2, 1, 1, 4, 1),
                   "e": (1, 0, 0, 5, 4), "f": (0, 0, 0, 6, 6)}


def _incidents(spark, times):
    rows = [(i, t, None, None) for i, t in times.items()]
    return spark.createDataFrame(rows, "id string, last_failed_time timestamp, run_as_email string, creator_email string")


def test_closed_edges_drop_missing_endpoints(spark):
    edges = spark.createDataFrame([("a->b", "a", "b"), ("b->c", "b", "c")], "id string, source_id string, target_id string")
    ids = spark.createDataFrame([("a",), ("b",)], "id string")
    assert [r["id"] for r in G.closed_edges(edges, ids).collect()] == ["a->b"]


def test_approx_reach_does_not_depend_on_partitioning(spark):
    estimates = set()
    for parts in (1, 3, 7):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", parts)
        session.conf.set("spark.sql.adaptive.enabled", False)
        nodes = session.createDataFrame([("JOB:0",)], "id string")
        a = session.range(1, 30_001, 1, parts).selectExpr("'JOB:0' src", "concat('JOB:', id) dst")
        estimates.add(TR.approx_reach(nodes, a, 2).first()["reach_estimate"])
    assert len(estimates) == 1
    assert abs(estimates.pop() - 30_000) < 1_500
