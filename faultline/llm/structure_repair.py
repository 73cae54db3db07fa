"""Conversations mended with the fewest and cheapest edits.

A usable conversation has an optional system turn, then user and assistant in turn.
Every row is kept (K), given the role user or assistant (R) or deleted (D), and empty
turns can be inserted (I) anywhere. Of all ways to a usable conversation the cheapest
is taken, and of equally cheap ones that with the least audit text, the initials of
its edits in order.

Both wishes are one number. Its high digits hold the cost. Its low digits hold the
audit, one byte for each letter at a fixed width, with zeros behind its end. So the
least number over all paths through the rows is the answer, and it spells the audit.

Rows are worked on in stretches, for every state that a stretch can start and end in,
and the stretches of a conversation are joined afterwards. So a conversation of any
length is spread over tasks, and numbers stay short.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.turns import conversation_turns, digests, numbered
from faultline.session import materialize

ROWS_A_STRETCH = 256
SPACE = r"\x20\x09-\x0D"
RE_ROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# What may follow: nothing yet (n), after system (s), after user (u), after assistant (a).
STATES = "nsua"
NEXT = {"n": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = "na"
EDITS_A_BLOCK = 10_000


def _ahead(cost: int, letters: bytes, rest: int, width: int) -> int:
    """The number `rest` with `letters` put before its audit and `cost` added."""
    bits = 8 * width
    audit = (rest & ((1 << bits) - 1)) >> 8 * len(letters)
    return (((rest >> bits) + cost) << bits) + (int.from_bytes(letters, "big") << bits - 8 * len(letters)) + audit


def _read(number: int, width: int) -> tuple[int, str]:
    """Cost and audit of a number."""
    bits = 8 * width
    return number >> bits, (number & ((1 << bits) - 1)).to_bytes(width, "big").rstrip(b"\0").decode()


def _with_inserts(best: dict[str, int], width: int) -> dict[str, int]:
    for _ in range(2):  # no gap needs more than a user and an assistant turn
        for state in STATES:
            then = "u" if state in "nsa" else "a"
            if then in best:
                found = _ahead(INSERT, b"I", best[then], width)
                best[state] = min(best.get(state, found), found)
    return best


def stretch_repairs(rows: str) -> list[tuple[str, str, int, str]]:
    """(state before, state after, cost, audit) of the best edits of successive rows.

    A row is two letters: its role's initial, then x if it must go, t if it is
    truncated, or another letter."""
    width = len(rows) // 2 * 7 // 5 + 10  # more inserts than this cost more than deleting all rows
    found = []
    for end in STATES:
        best = _with_inserts({end: 0}, width)
        for k in range(len(rows) - 2, -1, -2):
            role, fault = rows[k], rows[k + 1]
            kept = TRUNCATED if fault == "t" else 0
            before = {}
            for state in STATES:
                ways = [_ahead(DELETE, b"D", best[state], width)] if state in best else []
                if fault != "x":
                    if role in NEXT[state] and role in best:
                        ways.append(_ahead(kept, b"K", best[role], width))
                    new = NEXT[state][-1]
                    if new in best:
                        ways.append(_ahead(kept + RE_ROLE, b"R", best[new], width))
                if ways:
                    before[state] = min(ways)
            best = _with_inserts(before, width)
        found += [(start, end, *_read(number, width)) for start, number in best.items()]
    return found


def join_stretches(stretches: list[list[tuple[str, str, int, str]]]) -> tuple[int, str]:
    """Cost and audit of a whole conversation from its stretches in order."""
    width = sum(max(len(audit) for *_, audit in ways) for ways in stretches)
    best = dict.fromkeys(COMPLETE, 0)
    for ways in reversed(stretches):
        before: dict[str, int] = {}
        for start, end, cost, audit in ways:
            if end in best:
                number = _ahead(cost, audit.encode(), best[end], width)
                before[start] = min(before.get(start, number), number)
        best = before
    return _read(best["n"], width)


WAY = "struct<start: string, end: string, cost: long, audit: string>"


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        known = {rows: stretch_repairs(rows) for rows in batch["rows"].unique()}
        yield batch.assign(ways=[[dict(zip(("start", "end", "cost", "audit"), way)) for way in known[rows]]
                                 for rows in batch["rows"]])


def _join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        best = [join_stretches([[(w["start"], w["end"], w["cost"], w["audit"]) for w in s["ways"]] for s in stretches])
                for stretches in batch["stretches"]]
        roles = ["".join(s["rows"][::2] for s in stretches) for stretches in batch["stretches"]]
        yield pd.DataFrame({
            "conv_id": batch["conv_id"],
            "illegal": [len(r) - 1 - len(re.findall("s(?=u)|u(?=a)|a(?=u)", r)) for r in roles],
            "cost": [cost for cost, _ in best], "audit": [audit for _, audit in best], "roles": roles})


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for every turn of the repaired conversations: its place, the original
    row's position (null if inserted) and its new role (null if kept)."""
    def table(rows: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=["conv_id", "place", "position", "new_role"])
        return found.astype({"position": "Int64"})

    for batch in batches:
        rows = []
        for conv_id, audit, roles in zip(batch["conv_id"], batch["audit"], batch["roles"]):
            position, place, state = 0, 0, "n"
            for edit in audit:
                position += edit != "I"
                if edit == "D":
                    continue
                state = roles[position - 1] if edit == "K" else NEXT[state][-1]
                role = None if edit == "K" else {"u": "user", "a": "assistant"}[state]
                place += 1
                rows.append((conv_id, place, None if edit == "I" else position, role))
                if len(rows) == EDITS_A_BLOCK:
                    yield table(rows)
                    rows = []
        yield table(rows)


def row_faults(turns: DataFrame) -> DataFrame:
    """Add `fault` to numbered turns: the first that holds of blank (nothing but white
    space), duplicate (role and text seen earlier in the conversation) and truncated
    (the last character other than white space is no end of a sentence), or null."""
    same = ["conv_id", "_a", "_b"]
    marked = turns.withColumns({name: F.xxhash64(F.lit(name), "role", "text") for name in same[1:]})
    first = marked.groupBy(*same).agg(F.min("position").alias("_first"))
    return (marked.join(first, same)
            .withColumn("fault", F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank")
                        .when(F.col("position") > F.col("_first"), "duplicate")
                        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))
            .drop("_first", *same[1:]))


def repair_conversations(conversations: DataFrame, missing: str = "") -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the turns of the repaired ones.

    The report has conv_id; gaps, the turn numbers missing between the least and the
    greatest; the number of blank, duplicate and truncated rows (`row_faults`) and of
    illegal neighbours (other than system-user, user-assistant and assistant-user);
    cost and audit of the repair. Keeping costs 0, a new role 1, deleting 2, inserting
    5, and a truncated row that stays 5 more. Blank and duplicate rows must go. The
    repaired turns have conv_id, place (from 1), role and text.

    `conversations` has conv_id, turn, role and text, ordered as in `turns.numbered`.
    `missing` stands for null roles and texts. A role counts by its first letter; one
    that is neither system, user nor assistant is changed or goes. Other columns are
    ignored; conversations without rows have no row here.
    """
    turns = materialize(numbered(conversation_turns(conversations, missing)))
    initial = F.substring("role", 1, 1)
    rows = row_faults(turns).select(
        "conv_id", "turn", "position", "fault",
        F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"),
                 F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t")
                 .otherwise("-")).alias("code"))
    rows = materialize(rows)
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("position", "code"))), lambda r: r["code"])
    stretches = (rows.groupBy("conv_id", F.floor(F.col("position") / ROWS_A_STRETCH).alias("part"))
                 .agg(F.array_join(ordered, "").alias("rows"))
                 .mapInPandas(_solve, f"conv_id long, part long, rows string, ways array<{WAY}>"))
    joined = materialize(
        stretches.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "rows", "ways"))).alias("stretches"))
        .mapInPandas(_join, "conv_id long, illegal long, cost long, audit string, roles string"))
    counts = rows.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    report = counts.join(joined.drop("roles"), "conv_id").withColumn("gaps", F.coalesce("gaps", F.lit(0)).cast("long"))
    edits = joined.select("conv_id", "audit", "roles").mapInPandas(
        _edited, "conv_id long, place long, position long, new_role string")
    repaired = edits.join(turns, ["conv_id", "position"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def repair_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the repaired turns as `role:text` lines."""
    return digests(repaired.withColumn("piece", F.concat("role", F.lit(":"), "text")), ["conv_id"], "place", "\n")
