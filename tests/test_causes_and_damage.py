"""Changes before failures, stale and overdue tables and exposure over time, against
plain Python on small random rows built here."""

import datetime as dt
import random
from collections import defaultdict

from faultline.config import Config
from faultline.operators import staleness, suspects, trend
from faultline.sources.tables import JOBS, TABLE_LINEAGE
from helpers import arcs

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
CFG = Config(workspace_id="w", as_of=AS_OF)
START = dt.datetime(2025, 12, 20, tzinfo=dt.timezone.utc)
MINUTE = dt.timedelta(minutes=1)
PRODUCERS = [("JOB", "1"), ("JOB", "2"), ("PIPELINE", "1")]
READER = ("DASHBOARD", "1")
OUTAGES = ("entity_kind string, entity_key string, outage_no int, started_at timestamp, last_failed_time timestamp, "
           "ended_at timestamp")


def _plain(time):
    return time and time.replace(tzinfo=None)


def _events(spark, rng):
    """(entity, table read, table written, time) and the same as lineage rows, some of them twice."""
    fields = {"JOB": lambda k: {"job_info": {"job_id": k}}, "DASHBOARD": lambda k: {"dashboard_id": k},
              "PIPELINE": lambda k: {"dlt_pipeline_info": {"dlt_pipeline_id": k}}}
    events = []
    for _ in range(150):
        who = rng.choice([*PRODUCERS, READER])
        time = START + rng.randrange(12 * 1440 // 30) * 30 * MINUTE  # many at equal times
        events.append((who, rng.choice(["a", "b", "c", None]), rng.choice(["a", "b", "wide", None]), time))
    events.append((PRODUCERS[0], None, "once", START))
    rows = [{"workspace_id": "w", "event_time": time, "event_date": time.date(), "direct_access": True,
             "source_table_full_name": read, "target_table_full_name": written, "entity_metadata": fields[who[0]](who[1])}
            for who, read, written, time in events]
    rows += [*rows[:30], {**rows[0], "workspace_id": "other", "event_time": AS_OF - MINUTE},
             {**rows[0], "entity_metadata": None, "event_time": AS_OF - MINUTE}]
    full = [{f.name: r.get(f.name) for f in TABLE_LINEAGE.fields} for r in rows]
    return events, staleness.table_events(spark.createDataFrame(full, TABLE_LINEAGE), CFG)


def _writes(events, table):
    return sorted({time for who, _, written, time in events if written == table and who in PRODUCERS})


def test_overdue_tables(spark):
    events, found = _events(spark, random.Random(3))
    shared = spark.createDataFrame([("wide", 30)], "table_full_name string, writer_count long")
    failed = spark.createDataFrame([PRODUCERS[0]], "entity_kind string, entity_key string")
    want = {}
    for table in ("a", "b", "once"):
        times = _writes(events, table)
        gap = max((b - a for a, b in zip(times, times[1:])), default=None)
        writers = {who for who, _, written, _ in events if written == table}
        readers = {who for who, read, _, _ in events if read == table}
        want[table] = (_plain(times[-1]), gap and gap // MINUTE, (AS_OF - times[-1]) // MINUTE,
                       gap is not None and AS_OF - times[-1] > gap, PRODUCERS[0] in writers, len(readers - writers))
    got = {r[0]: tuple(r)[1:] for r in staleness.overdue_tables(found, shared, failed, AS_OF).collect()}
    assert got == want
    later = AS_OF + dt.timedelta(days=30)
    assert {r["table_full_name"] for r in staleness.overdue_tables(found, shared, failed, later).collect()
            if r["is_overdue"]} == {"a", "b"}


def test_stale_reads(spark):
    rng = random.Random(5)
    events, found = _events(spark, rng)
    outages = []
    for who in PRODUCERS:
        marks = sorted(rng.sample(range(12 * 48), 9))
        for n, (a, b) in enumerate(zip(marks[::2], [*marks[1::2], None]), 1):
            outages.append((*who, n, START + a * 30 * MINUTE, None, b and START + b * 30 * MINUTE))
    shared = spark.createDataFrame([("wide", 30)], "table_full_name string, writer_count long")
    want = defaultdict(set)
    for kind, key, n, began, _, ended in outages:
        for table in {written for who, _, written, _ in events if who == (kind, key)} - {None, "wide"}:
            over = min([ended or AS_OF, AS_OF, *(t for t in _writes(events, table) if t >= began)])
            for who, read, _, time in events:
                if read == table and began <= time < over and who != (kind, key):
                    want[kind, key, n, table, *who].add(_plain(time))
    stale = staleness.stale_tables(spark.createDataFrame(outages, OUTAGES), found, shared, AS_OF)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in staleness.stale_reads(stale, found).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()} and got


def test_suspect_changes(spark):
    rng = random.Random(6)
    history = []
    for job in "abcde":
        time = START - dt.timedelta(days=200)
        for _ in range(rng.randint(1, 9)):
            time += dt.timedelta(hours=rng.choice([1, 30, 900]))
            history.append({"workspace_id": "w", "job_id": job, "change_time": time, "name": rng.choice(["x", "y", None]),
                            "description": rng.choice(["x", None]),
                            "tags": rng.choice([None, {}, {"k": "1", "m": "2"}, {"m": "2", "k": "1"}]),
                            "trigger": rng.choice([None, {"table_update": None}, {"table_update": {"table_names": ["t"]}}])})
    rows = [{f.name: r.get(f.name) for f in JOBS.fields} for r in [*history, *history[:5], {**history[0], "workspace_id": "v"}]]
    changes = suspects.definition_changes(spark.createDataFrame(rows, JOBS), "JOB", "job_id", CFG)
    hops = {("e", "e"): 0, ("e", "d"): 1, ("e", "c"): 1, ("e", "b"): 2, ("e", "a"): 3, ("b", "b"): 0, ("b", "a"): 1}
    graph = arcs(spark, [(f"JOB:{a}", f"JOB:{b}") for a, b in ("ab", "bc", "bd", "ce", "de", "ef")] + [("JOB:0", "JOB:a")])
    began = {"e": START, "b": START - dt.timedelta(days=120), "c": START, "d": START}
    outages = [("JOB", k, 1, t, START - dt.timedelta(days=30) if k == "c" else AS_OF - MINUTE, AS_OF if k == "d" else None)
               for k, t in began.items()]
    want = {}
    for (failing, suspect), hop in hops.items():
        seen = [r for r in history if r["job_id"] == suspect and r["change_time"] <= began[failing]]
        if seen:
            now, before = seen[-1], seen[-2] if len(seen) > 1 else None
            changed = before and sorted(c for c in ("name", "description", "tags", "trigger") if now[c] != before[c])
            want[f"JOB:{failing}", f"JOB:{suspect}"] = (hop, _plain(began[failing]), _plain(now["change_time"]), len(seen), changed)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in suspects.suspect_changes(
        spark.createDataFrame(outages, OUTAGES), graph, changes, CFG).collect()}
    assert got == want


def test_suspect_changes_finds_outages_once(spark):
    changes = suspects.definition_changes(spark.createDataFrame([], JOBS), "JOB", "job_id", CFG)
    outages = spark.createDataFrame([("JOB", "b", 1, START, AS_OF - MINUTE, None)], OUTAGES).crossJoin(spark.range(1))
    assert "Range (" in outages._jdf.queryExecution().optimizedPlan().toString()
    found = suspects.suspect_changes(outages, arcs(spark, [("JOB:a", "JOB:b")]), changes, CFG)
    assert "Range (" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_exposure_trend(spark):
    rng = random.Random(7)
    days, depth = 2, 2
    ids = [("JOB", k) for k in "abcdefgh"] + [("DASHBOARD", "x"), ("ALERT", "y")]
    runs = [(*rng.choice(ids[:8]), AS_OF - rng.randrange(-20, 5 * 24 * 6) * 10 * MINUTE, f"r{k}", rng.random() < 0.4)
            for k in range(60)]
    pairs = {tuple(rng.sample(ids, 2)) for _ in range(14)}
    want = {}
    for k in range(days * 48 + 1):
        tick = AS_OF - dt.timedelta(days=days) + k * 30 * MINUTE
        last = {}
        for kind, key, time, run, failed in sorted(runs, key=lambda r: r[2:4]):
            if tick - dt.timedelta(days=days) <= time <= tick:
                last[kind, key] = failed
        down = {i for i, failed in last.items() if failed}
        level, reached = down, set()
        for _ in range(depth):
            level = {b for a, b in pairs if a in level}
            reached |= level
        reached -= down
        want[_plain(tick)] = (len(down), len(reached), sum(kind != "JOB" for kind, _ in reached))
    finished = spark.createDataFrame(runs, "entity_kind string, entity_key string, time timestamp, run string, failed boolean")
    graph = arcs(spark, [(":".join(a), ":".join(b)) for a, b in pairs])
    got = trend.exposure_trend(trend.down_ticks(finished, AS_OF, days), graph, AS_OF, days, depth).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
