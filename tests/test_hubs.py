"""Graphs in which most ways lead through one or two nodes."""

import random

import pytest
from pyspark.sql import functions as F

from helpers import arcs, roots
from faultline import session
from faultline.operators import bitsets, changes, hubs
from faultline.operators import traverse as TR


def _hub_graph(seed):
    """30 nodes before two linked hubs, 30 behind them, and some arcs past them and back."""
    rnd = random.Random(seed)
    before, behind = [f"A:{i}" for i in range(30)], [f"Z:{i}" for i in range(30)]
    pairs = {(a, "HUB:1") for a in before[:25]} | {("HUB:1", z) for z in behind[:20]} | {("HUB:1", "HUB:2")}
    pairs |= {(a, "HUB:2") for a in before[15:]} | {("HUB:2", z) for z in behind[10:]}
    pairs |= {tuple(rnd.sample(before + behind, 2)) for _ in range(40)}
    return [(s, d, rnd.sample(["t1", "t2", "t3"], rnd.randint(0, 2))) for s, d in sorted(pairs)]


def _distances(pairs, root, depth):
    found, last = {root: 0}, [root]
    for hop in range(1, depth + 1):
        last = [d for s, d in pairs if s in last and d not in found]
        found |= dict.fromkeys(last, hop)
    return {n: h for n, h in found.items() if n != root}


@pytest.mark.parametrize("seed, depth", [(1, 2), (2, 3), (3, 5)])
def test_reach_through_hubs_equals_plain_walks(spark, seed, depth):
    rows = _hub_graph(seed)
    pairs = [(s, d) for s, d, _ in rows]
    nodes = sorted({n for p in pairs for n in p})
    graph = arcs(spark, rows)
    assert {r["hub"] for r in hubs.hubs(graph).collect()} == {"HUB:1", "HUB:2"}
    want = {n: _distances(pairs, n, depth) for n in nodes}
    back = {n: _distances([(d, s) for s, d in pairs], n, depth) for n in nodes}
    for expected, reverse in ((want, False), (back, True)):
        got = TR.hops(roots(spark, nodes), graph, depth, reverse=reverse).collect()
        assert sorted((r["root"], r["node"], r["hop"]) for r in got) == sorted(
            (n, m, h) for n, to in expected.items() for m, h in to.items())
    ids = spark.createDataFrame([(n,) for n in nodes], "id string")
    counts = bitsets.reach_counts(graph, bitsets.numbered(ids, graph), depth).collect()
    assert {r["id"]: r["downstream_reach"] for r in counts} == {n: len(to) for n, to in want.items()}


@pytest.mark.parametrize("seed", [4, 5])
def test_evidence_through_hubs_equals_all_shortest_paths(spark, seed):
    rows = _hub_graph(seed)
    graph = arcs(spark, rows)
    tables = {(s, d): t for s, d, t in rows}
    starts = sorted({s for s, _ in tables})[:20]
    want = {}
    for root in starts:
        last = [[root]]
        near = _distances(list(tables), root, 4)
        for hop in range(1, 5):
            last = [[*p, d] for p in last for s, d in tables if s == p[-1] and near.get(d) == hop]
            for p in last:
                want.setdefault((root, p[-1]), []).append(p)
    steps = {k: list(zip(p, p[1:])) for k, ps in want.items() for p in [min(ps)]}
    got = {(r["root"], r["node"]): r for r in TR.shortest_paths(roots(spark, starts), graph, 4).collect()}
    assert {k: r["node_path"] for k, r in got.items()} == {k: min(ps) for k, ps in want.items()}
    assert {k: r["hop_tables"] for k, r in got.items()} == {k: [sorted(tables[x]) for x in s] for k, s in steps.items()}

    named = roots(spark, starts).withColumn("root_name", F.col("root"))
    found = TR.impact_evidence(named, graph.withColumn("dst_name", F.col("dst")), 4).collect()
    text = {k: min(p[0] + "".join(f" -> {', '.join(sorted(tables[x])) or 'TRIGGER'} -> {x[1]}" for x in zip(p, p[1:])) for p in ps)
            for k, ps in want.items()}
    assert {(r["root"], r["node"]): (r["hop"], r["tables"], r["via"], r["path_text"]) for r in found} == {
        k: (len(ps[0]) - 1, sorted({t for p in ps for x in zip(p, p[1:]) for t in tables[x]}),
            sorted({"DEPENDENCY" if tables[tuple(p[-2:])] else "TRIGGER" for p in ps}), text[k]) for k, ps in want.items()}


@pytest.fixture
def stored_rows(monkeypatch):
    """Number of rows of every intermediate result that is stored."""
    sizes = []

    def counted(df):
        out = session.materialize(df)
        sizes.append(out.count())
        return out

    for module in (TR, bitsets, hubs):
        monkeypatch.setattr(module, "materialize", counted)
    return sizes


def test_all_reach_counts_store_what_is_behind_a_hub_once(spark, stored_rows):
    pairs = [(f"A:{i}", "HUB:1") for i in range(400)] + [("HUB:1", f"Z:{i}") for i in range(150)]
    pairs += [(f"Z:{i}", f"Y:{i}-{k}") for i in range(150) for k in range(4)]
    ids = spark.createDataFrame([(n,) for n in sorted({n for p in pairs for n in p})], "id string")
    graph = arcs(spark, pairs)
    counts = bitsets.reach_counts(graph, bitsets.numbered(ids, graph), 5)
    assert counts.where(F.col("id").startswith("A:")).agg(F.min("downstream_reach"), F.max("downstream_reach")).first() == (751, 751)
    assert max(stored_rows) <= 2000  # 400 nodes with 12 blocks or more each otherwise


def _snapshot(spark, failed, pairs):
    rows = [("NODES", n, n, None, True, None, None) for n in failed] + [("EDGES", None, None, None, None, s, d) for s, d in pairs]
    return spark.createDataFrame(rows, "result_type string, id string, name string, last_failed_time timestamp, "
                                       "is_failed boolean, source_id string, target_id string")


def test_changes_behind_a_hub_are_compared_once(spark, stored_rows):
    before = [(f"A:{i}", "HUB:1") for i in range(400)] + [("HUB:1", f"Z:{i}") for i in range(800)]
    now = before[:-100] + [("HUB:1", "A:1"), ("A:0", "Z:799"), ("A:2", "Y:1")]
    failed = [f"A:{i}" for i in range(300)], [f"A:{i}" for i in range(100, 400)] + ["A:0", "A:1", "A:2", "Z:1"]
    got = changes.incident_changes(_snapshot(spark, failed[0], before), _snapshot(spark, failed[1], now), 3).collect()
    want = {}
    for n in {*failed[0], *failed[1]}:
        old, new = (set(_distances(pairs, n, 3)) if n in open_ else set() for pairs, open_ in zip((before, now), failed))
        want[n] = (len(old), len(new), len(new - old), len(old - new))
    assert {r["id"]: (r["reach_before"], r["reach_now"], r["newly_affected"], r["no_longer_affected"]) for r in got} == want
    assert max(stored_rows) <= 2500  # 400 nodes with 13 blocks each otherwise


def test_pairs_through_a_hub_are_not_stored_level_by_level(spark, stored_rows):
    pairs = [(f"A:{i}", "HUB:1") for i in range(100)] + [("HUB:1", f"Z:{i}") for i in range(100)]
    graph = arcs(spark, pairs).withColumn("dst_name", F.col("dst"))
    start = roots(spark, [f"A:{i}" for i in range(100)]).withColumn("root_name", F.col("root"))
    assert TR.impact_evidence(start, graph, 5).count() == 100 * 101
    assert TR.shortest_paths(start, graph, 3).count() == 100 * 101
    assert max(stored_rows) <= len(pairs)


def test_pairs_behind_one_hub_are_made_by_many_tasks(spark):
    far = spark.range(200).select(F.lit("HUB:1").alias("hub"), F.format_string("Z:%d", "id").alias("node")).coalesce(1)
    starts = spark.range(50).select(F.format_string("A:%d", "id").alias("root"), F.lit("HUB:1").alias("hub")).coalesce(1)
    pairs = hubs.behind_hubs(starts, far)
    assert pairs.distinct().count() == 50 * 200
    assert pairs.select(F.spark_partition_id()).distinct().count() > 8


def _before_first_join(df):
    """The last steps of a query, after its last join."""
    plan = df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString()
    return plan.split("Join")[0] + plan.split("AdaptiveSparkPlan")[1].split("Join")[0]
