"""Outages, dependency use, recovery, risk, exposure and handover, against plain Python
on small random graphs and series built here."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from faultline.config import Config
from faultline.operators import bitsets, changes, graph, outages, usage
from faultline.plans.catalog import DEFAULT_AS_OF, DEFAULT_WORKSPACE
from faultline.sources.tables import TABLE_LINEAGE
from helpers import arcs

CFG = Config(workspace_id=DEFAULT_WORKSPACE, as_of=DEFAULT_AS_OF)
START = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
FINISHED = "entity_kind string, entity_key string, time timestamp, run string, result_state string, failed boolean"
LETTERS = [f"JOB:{c}" for c in "abcdefghijklmnopqrst"]


def _random_arcs(rng, n=30, ids=LETTERS):
    return sorted({(a, b) for a, b in (rng.sample(ids, 2) for _ in range(n))})


def _reached(pairs, start, depth):
    found, level = set(), {start}
    for _ in range(depth):
        level = {b for a, b in pairs if a in level} - found
        found |= level
    return found


def _nodes(spark, ids):
    rows = [(i, i.lower(), i.split(":")[0].lower(), k % 3 == 0, f"own{k % 4}" if k % 5 else None, "")
            for k, i in enumerate(ids)]
    return spark.createDataFrame(rows, "id string, name string, type string, is_failed boolean, run_as_email string, "
                                       "creator_email string")


# ------------------------------------------------------------------- outages
@pytest.mark.parametrize("long", [pytest.param(1000, id="all series long"), pytest.param(3, id="some series long"),
                                  pytest.param(1, id="no series long")])
def test_outages_of_random_series(spark, monkeypatch, long):
    monkeypatch.setattr(outages, "LONG_SERIES", long)
    rng = random.Random(1)
    rows, want = [], []
    for kind, key in (("JOB", "1"), ("PIPELINE", "1"), ("JOB", "2"), ("JOB", "3")):
        series = []
        for k in range(0 if key == "3" else 80):  # many days, some with several runs, some at equal times
            time = START + dt.timedelta(hours=rng.choice([3, 11, 40]) * (k // 2))
            series.append((time, f"r{rng.randrange(10**6)}", rng.choice(["FAILED", "FAILED", "FAILED", "SUCCEEDED", "CANCELED"])))
        series = sorted(set(series))
        rows += [(kind, key, *r, r[2] == "FAILED") for r in series]
        number, begun = 0, None
        for k, (time, _, state) in enumerate(series):
            if state == "FAILED" and begun is None:
                begun, number = k, number + 1
            if begun is not None and (state != "FAILED" or k == len(series) - 1):
                over = state != "FAILED"
                last = k - 1 if over else k
                end = time if over else DEFAULT_AS_OF
                want.append((kind, key, number, series[begun][0], series[last][0], last - begun + 1, time if over else None,
                             state if over else None, max(0, int((end - series[begun][0]).total_seconds() // 60))))
                begun = None
    rows += [("JOB", None, START, "r", "FAILED", True), ("JOB", "1", None, "r", "FAILED", True)]  # belong to no outage
    finished = spark.createDataFrame(rows, FINISHED).repartition(5)

    def plain(t):
        return t and t.replace(tzinfo=None)

    got = sorted(tuple(r) for r in outages.incident_history(finished, DEFAULT_AS_OF).collect())
    assert got == sorted((*w[:3], plain(w[3]), plain(w[4]), w[5], plain(w[6]), *w[7:]) for w in want)


def test_outages_are_numbered_without_going_back_to_the_runs(spark):
    finished = spark.createDataFrame([("JOB", "1", START, "r", "FAILED", True)], FINISHED).crossJoin(spark.range(1)).drop("id")
    assert "Range (" in finished._jdf.queryExecution().optimizedPlan().toString()
    found = outages.incident_history(finished, DEFAULT_AS_OF)
    assert "Range (" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [r["outage_no"] for r in found.collect()] == [1]


def _plain_outages(spark, rows):
    """(kind, key, start hour, end hour or None)"""
    full = [(k, key, START + dt.timedelta(hours=a), None if b is None else START + dt.timedelta(hours=b)) for k, key, a, b in rows]
    return spark.createDataFrame(full, "entity_kind string, entity_key string, started_at timestamp, ended_at timestamp")


def test_shared_downtime(spark):
    rng = random.Random(2)
    rows = [("JOB", "p", 1, 5), ("JOB", "c", 2, 3), ("JOB", "c", 4.5, 6), ("JOB", "open", 3, None), ("JOB", "dot", 2, 2)]
    for key in "xyz":  # up to many days long, never touching
        marks = sorted(rng.sample(range(700), 12))
        rows += [("PIPELINE", key, a, b) for a, b in zip(marks[::2], marks[1::2])]
    ends = [("JOB", "p"), ("JOB", "c"), ("JOB", "open"), ("JOB", "dot"), ("PIPELINE", "x"), ("PIPELINE", "y"),
            ("PIPELINE", "z"), ("JOB", "fine")]
    pairs = [(*a, *b) for a in ends for b in ends if a != b]
    edges = spark.createDataFrame([*pairs, ("JOB", "p", "DASHBOARD", "d")], "producer_kind string, producer_key string, "
                                                                            "consumer_kind string, consumer_key string")
    as_of = START + dt.timedelta(hours=800, seconds=59)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in outages.shared_downtime(edges, _plain_outages(spark, rows), as_of).collect()}
    last = 800 + 59 / 3600
    want = {}
    for pair in pairs:
        own, other = ([(a, last if b is None else b) for k, key, a, b in rows if (k, key) == e] for e in (pair[:2], pair[2:]))
        both = [(a, c, min(b, d) - max(a, c)) for a, b in own for c, d in other if min(b, d) > max(a, c)]
        want[pair] = (len(both), sum(c >= a for a, c, _ in both), int(sum(x for *_, x in both) * 60 + 1e-6))
    assert got == want
    assert got["JOB", "p", "JOB", "c"] == (2, 2, 90)


def test_failure_breakdown_subtotals(spark):
    rng = random.Random(4)
    owner = {"JOB:a": "ann", "JOB:b": "bob", "PIPELINE:a": "ann", "PIPELINE:c": None}
    rows = [(*rng.choice(list(owner)).split(":"), START + dt.timedelta(hours=rng.randrange(80)), rng.random() < 0.3)
            for _ in range(60)]
    finished = spark.createDataFrame(rows, "entity_kind string, entity_key string, time timestamp, failed boolean")
    nodes = spark.createDataFrame([(i, o, None) for i, o in owner.items()], "id string, run_as_email string, creator_email string")
    want = defaultdict(list)
    for kind, key, time, failed in rows:
        full = {"day": time.date(), "type": kind.lower(), "owner": owner[f"{kind}:{key}"] or "Unresolved"}
        for n in range(8):
            kept = [c for k, c in enumerate(full) if n >> k & 1]
            want["+".join(kept), *(full[c] if c in kept else None for c in full)].append((kind + key, failed))
    want = {k: (len(v), sum(f for _, f in v), len({e for e, _ in v}), len({e for e, f in v if f})) for k, v in want.items()}
    assert {tuple(r)[:4]: tuple(r)[4:] for r in outages.failure_breakdown(finished, nodes).collect()} == want


# ------------------------------------------------------------------ recovery
def _waves(pairs, ids):
    reach = {i: _reached(pairs, i, len(ids)) for i in ids}
    group = {i: min([i, *(j for j in reach[i] if i in reach[j])]) for i in ids}

    def wave(g):
        return 1 + max((wave(group[a]) for a, b in pairs if group[b] == g != group[a]), default=0)

    return {i: (sum(g == group[i] for g in group.values()), wave(group[i])) for i in ids}


# ------------------------------------------------------------- sets as bits
@pytest.mark.parametrize("depth", [1, 3, None])
def test_reach_as_bits(spark, depth):
    rng = random.Random(3)
    ids = [f"n{k:03}" for k in range(150)]  # more than two blocks
    pairs = _random_arcs(rng, 200, ids)
    slots = bitsets.numbered(spark.createDataFrame([(i,) for i in ids], "id string"), arcs(spark, pairs))
    assert sorted(r["slot"] for r in slots.collect()) == list(range(150))
    got = defaultdict(set)
    for r in bitsets.members(bitsets.reach(arcs(spark, pairs), slots, depth), slots, ["node"]).collect():
        got[r["node"]].add(r["id"])
    assert got == {i: s for i in ids if (s := _reached(pairs, i, depth or len(ids)))}


# ------------------------------------------------------------- dependency use
def _lineage(spark, rng, n):
    rows = []
    for _ in range(n):
        time = START - dt.timedelta(days=rng.randrange(-30, 150), hours=5)
        entity = rng.choice([{"job_info": {"job_id": rng.choice("123")}}, {"dashboard_id": "d"}, None])
        rows.append({"workspace_id": rng.choice([DEFAULT_WORKSPACE] * 9 + ["other"]), "event_time": time,
                     "event_date": time.date(), "direct_access": rng.choice([True, True, True, None]),
                     "source_table_full_name": rng.choice(["t1", "t2", "t3", None]),
                     "target_table_full_name": rng.choice(["t1", "t2", "T3", None, "shared"]), "entity_metadata": entity})
    rows += rows[:20]
    return rows, spark.createDataFrame([{f.name: r.get(f.name) for f in TABLE_LINEAGE.fields} for r in rows], TABLE_LINEAGE)


def test_dependency_history(spark):
    rows, lineage = _lineage(spark, random.Random(9), 400)
    reads, writes = defaultdict(list), defaultdict(list)
    for r in rows:
        if r["workspace_id"] == DEFAULT_WORKSPACE and r["direct_access"] and r["entity_metadata"]:
            job = r["entity_metadata"].get("job_info")
            who = ("JOB", job["job_id"]) if job else ("DASHBOARD", "d")
            when = r["event_time"].replace(tzinfo=None)
            reads[who, r["source_table_full_name"]].append((when, r["event_date"]))
            if job:
                writes[who, r["target_table_full_name"]].append(when)
    want = {}
    for p in {w for w, _ in writes}:
        for c in {r for r, _ in reads} - {p}:
            common = sorted(t for w, t in writes if w == p and t not in (None, "shared") and (c, t) in reads)
            if common:
                seen = [x for t in common for x in reads[c, t]]
                want[(*p, *c)] = (common, min(seen)[0], max(seen)[0], len({d for _, d in seen}),
                                  max(x for t in common for x in writes[p, t]), (*p, *c) == ("JOB", "1", "JOB", "2"))
    shared = spark.createDataFrame([("shared", 21)], "table_full_name string, writer_count long")
    current = spark.createDataFrame([("JOB", "1", "JOB", "2")], "producer_kind string, producer_key string, "
                                                                "consumer_kind string, consumer_key string")
    got = usage.dependency_history(lineage, shared, current, CFG).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == want


def test_active_days(spark):
    rows, lineage = _lineage(spark, random.Random(11), 300)
    want = {r["event_date"] for r in rows if r["workspace_id"] == DEFAULT_WORKSPACE and r["direct_access"]
            and r["entity_metadata"] and "dashboard_id" in r["entity_metadata"] and r["event_date"] >= CFG.lineage_since_date}
    got = {r["entity_key"]: r["days"] for r in usage.active_days(lineage, CFG).collect()}
    assert got["d"] == len(want)


# ------------------------------------------------------------------- handover
def test_incident_changes(spark):
    rng = random.Random(13)
    snapshots, facts = [], []
    for _ in range(2):
        ids = rng.sample(LETTERS[:10], 8)
        pairs = _random_arcs(rng, 14, ids)
        failed = {i: START + dt.timedelta(hours=rng.randrange(99)) for i in ids[:5]}
        label = str(len(facts))
        nodes = spark.createDataFrame([(i, i + label, i in failed, failed.get(i)) for i in ids],
                                      "id string, name string, is_failed boolean, last_failed_time timestamp")
        edges = spark.createDataFrame(pairs, "source_id string, target_id string")
        snapshots.append(graph.graph_snapshot(nodes, edges, spark.createDataFrame([], "id string"), START))
        facts.append({i: (i + label, t.replace(tzinfo=None), _reached(pairs, i, 3) - {i}) for i, t in failed.items()})
    before, now = facts
    want = {}
    for i in {*before, *now}:
        name, time, _ = now.get(i) or before[i]
        a, b = (f[i][2] if i in f else set() for f in facts)
        change = "ONGOING" if i in before and i in now else "OPENED" if i in now else "CLEARED"
        want[i] = (name, change, time, len(a), len(b), len(b - a), len(a - b))
    assert {r[0]: tuple(r)[1:] for r in changes.incident_changes(*snapshots, 3).collect()} == want
