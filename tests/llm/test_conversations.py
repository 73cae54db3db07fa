"""Shared openings and structure repair, against brute force on small made-up conversations."""

import hashlib
import itertools
import random
import re

import pytest

from faultline.llm import prefix_trie, structure_repair, turns
from faultline.llm.structure_repair import repair_conversations, repair_digests

SCHEMA = "conv_id long, turn long, role string, text string, depth string, position long"


def _table(spark, rows):
    return spark.createDataFrame([(*r, "other", 7) for r in rows], SCHEMA).repartition(7)


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _ordered(rows, missing=""):
    found = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            key = (turn is not None, turn or 0)
            found.setdefault(conv, []).append((key, missing if role is None else role, missing if text is None else text))
    return {c: sorted(v) for c, v in found.items()}


@pytest.fixture(scope="module")
def openings():
    rng = random.Random(1)
    rows = [(None, 1, "user", "belongs to nobody"), (90, None, None, None), (90, None, None, None), (91, 3, "user", "é")]
    for conv in range(60):
        for turn in range(rng.randrange(1, 7)):
            rows.append((conv, turn * 5000 if conv % 3 else turn, rng.choice(["user", "assistant"]), rng.choice("aaab")))
    return rows


@pytest.mark.parametrize("stretch, shards", [(4096, 1), (2, 13)])
def test_trie_equals_brute_force(spark, openings, monkeypatch, stretch, shards):
    monkeypatch.setattr(turns, "STRETCH", stretch)
    monkeypatch.setattr(prefix_trie, "CONVERSATIONS_A_PIECE", 4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(shards == 1))
    spark.conf.set("spark.sql.shuffle.partitions", str(shards))
    try:
        ids = spark.createDataFrame([(i,) for i in (5, 700, 701, None)], "conv_id long")
        got = {(r["conv_id"], r["depth"]): tuple(r)[2:]
               for r in prefix_trie.prefix_trie(_table(spark, openings), ids).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    paths = {c: tuple(t[1:] for t in rows) for c, rows in _ordered(openings).items()} | {700: (), 701: ()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    want = {}
    for node, found in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = sorted(c for c in found if paths[c] == node)
        want[min(found), len(node)] = (
            min(members[node[:-1]]) if node else None, len(found), sum(len(n) == len(node) + 1 for n in below),
            len(childless), saved, _sha(",".join(map(str, ends))))
    assert got == want


def test_parent_queue_spills_and_keeps_its_order():
    rng = random.Random(2)
    queue, want, got = prefix_trie.ParentQueue(entries=10), [], []
    for k in range(500):
        message = ((rng.randrange(50), k % 3), k)
        queue.push(message)
        want.append(message)
    got += queue.pop_up_to((20, 1))
    assert got == sorted(m for m in want if m[0] <= (20, 1))
    assert got + list(queue.pop_up_to(None)) == sorted(want)


def test_nothing_to_share_or_repair(spark):
    empty = _table(spark, [(1, 1, "user", "a")]).where("false")
    assert prefix_trie.prefix_trie(empty).count() == 0
    report, repaired = repair_conversations(empty)
    assert (report.count(), repaired.count(), repair_digests(repaired).count()) == (0, 0, 0)


def _cheapest(rows):
    """(cost, audit, repaired turns) by trying all edits; `rows` are (role, text, fault)."""
    blocks = []
    for role, text, fault in rows:
        stays = 5 * (fault == "truncated")
        own = [(2, "D", ())]
        if fault not in ("blank", "duplicate"):
            own += [(stays, "K", ((role, text),)), *[(stays + 1, "R", ((new, text),)) for new in ("user", "assistant")]]
        blocks += [own]
    new = [("user", ""), ("assistant", "")]
    gap = [(5 * n, "I" * n, t) for n in range(3) for t in itertools.product(new, repeat=n)]
    ways = [w for block in blocks for w in (gap, block)] + [gap]
    best = None
    for way in itertools.product(*ways):
        cost, audit = sum(w[0] for w in way), "".join(w[1] for w in way)
        if best is None or (cost, audit) < best[:2]:
            found = [t for w in way for t in w[2]]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in found)):
                best = cost, audit, found
    return best


@pytest.mark.parametrize("stretch", [1, 2, 256])
def test_repairs_equal_brute_force(spark, monkeypatch, stretch):
    monkeypatch.setattr(structure_repair, "ROWS_A_STRETCH", stretch)
    rng = random.Random(3)
    # made-up turns with faults on purpose
    texts = ["Yes.", "No!", "cut off", " \n", None, "Why? \t", "Go."]
    rows = [(c, rng.choice([None, 0, 1, 2, 4]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None]),
             rng.choice(texts)) for c in range(40) for _ in range(rng.randrange(1, 4))]
    report, repaired = repair_conversations(_table(spark, rows), " ")
    digest = {r["conv_id"]: r["sha256"] for r in repair_digests(repaired).collect()}
    got = {r["conv_id"]: r.asDict() for r in report.collect()}
    conversations = _ordered(rows, " ")
    assert set(got) == set(conversations)
    for conv, found in conversations.items():
        seen, faults = set(), []
        for _, role, text in found:
            stripped = text.strip(" \t\n\v\f\r")
            faults.append((role, text, "blank" if not stripped else "duplicate" if (role, text) in seen
                           else "truncated" if stripped[-1] not in ".!?" else None))
            seen.add((role, text))
        numbers = {key[1] for key, *_ in found if key[0]}
        cost, audit, kept = _cheapest(faults)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(found, found[1:])]
        assert got[conv] == {
            "conv_id": conv, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{f: sum(x[2] == f for x in faults) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": audit}
        assert digest.get(conv, _sha("")) == _sha("\n".join(f"{role}:{text}" for role, text in kept))


def test_a_long_conversation_is_repaired_in_stretches(spark):
    rows = [(1, k, "user" if k % 2 else "assistant", f"Turn {k}.") for k in range(1, 3001) if k != 1500]
    report, repaired = repair_conversations(_table(spark, rows))
    row = report.first()  # one of the two neighbouring user turns goes
    assert (row["gaps"], row["illegal"], row["cost"], row["audit"]) == (1, 1, 2, "K" * 1498 + "D" + "K" * 1500)
    assert repaired.count() == 2998
