"""Rebuild conversations from messages that quote what they answer.

Every line's leading ">" marks give its quote level. A passage is what one quoted
message says, with its own quotes inside, until a shallower line interrupts it. Taking
its marks off turns a passage into a message again, and both are listed under the same
names: hashes of the whole, of its own text, and of each paragraph and line of that. So
a passage finds its original whether the reply kept all of it, a paragraph or a few
lines, and whether answers stand below, above or between the quoted lines.

Of several originals with the same name a reply quotes the latest one before it. They
are looked up in stretches of the order of sending, so a line that a third of all mails
share is spread over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import materialize

WHOLE, OWN, PARAGRAPH, LINE = range(4)

_MARKS = re.compile(r"(?:[ \t]*>)*")
_NAME = pa.struct([("passage", pa.int32()), ("level", pa.int32()), ("kind", pa.int32()), ("name", pa.binary()),
                   ("words", pa.int64()), ("total", pa.int64())])


def _digest(text: str) -> bytes:
    return blake2b(text.encode("utf-8", "replace"), digest_size=16).digest()


class _Passage:
    """The lines of one quote level ("" where a paragraph ends) and a running hash of all that is inside."""

    def __init__(self, number: int, level: int):
        self.number, self.level = number, level
        self.lines: list[str] = []
        self.whole = blake2b(b"message ", digest_size=16)

    def add(self, line: str) -> None:
        self.lines.append(line)
        self.whole.update(f"{line} ".encode("utf-8", "replace"))

    def enclose(self, inner: _Passage) -> None:
        self.lines.append("")
        self.whole.update(b"\n%d " % (inner.level - self.level) + inner.whole.digest())

    def names(self) -> list[tuple[int, int, int, bytes, int, int]]:
        paragraphs = [" ".join(lines) for said, lines in groupby(self.lines, bool) if said]
        own = " ".join(paragraphs)
        if not own:
            return []
        total = own.count(" ") + 1
        found = {self.whole.digest(): [WHOLE, total]}
        found.setdefault(_digest(f"message {own} "), [OWN, total])
        for kind, parts in ((PARAGRAPH, paragraphs), (LINE, filter(None, self.lines))):
            for part in parts:
                entry = found.setdefault(_digest(f"part {part}"), [kind, 0])
                if entry[0] == kind:
                    entry[1] += part.count(" ") + 1
        return [(self.number, self.level, kind, name, words, total) for name, (kind, words) in found.items()]


def parse_message(text: str | None) -> tuple[str, bytes, list[tuple[int, int, int, bytes, int, int]]]:
    """Split a message into its own text, its hash and the names of its passages.

    A name is (passage, level, kind, hash, words, words of the passage); passage 0 is the
    message itself. The time is linear in the text's length.
    """
    own, names = [], []
    open_passages = [_Passage(0, 0)]
    count = 0

    def close(level: int) -> None:
        while open_passages[-1].level > level:
            inner = open_passages.pop()
            names.extend(inner.names())
            open_passages[-1].enclose(inner)

    for line in (text or "").split("\n"):
        marks = _MARKS.match(line).group()
        level = marks.count(">")
        if not level:
            own.append(line)
        said = " ".join(line[len(marks):].split()).lower()
        if not said:
            open_passages[-1].lines.append("")
            continue
        close(level)
        if open_passages[-1].level < level:
            count += 1
            open_passages.append(_Passage(count, level))
        open_passages[-1].add(said)
    close(0)
    message = open_passages[0]
    return "\n".join(own).strip(), message.whole.digest(), names + message.names()


def _parsed(messages: DataFrame, stretches: int) -> DataFrame:
    """(message_id, stretch, text, whole, names): one row per id; a stretch holds neighbouring ids."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [parse_message(text.as_py()) for text in batch["text"]]
            own, whole, names = zip(*rows) if rows else ([], [], [])
            names = [[dict(zip(_NAME.names, n)) for n in found] for found in names]
            yield pa.RecordBatch.from_arrays(
                [batch["message_id"], batch["stretch"], pa.array(own, pa.string()), pa.array(whole, pa.binary()),
                 pa.array(names, pa.list_(_NAME))], ["message_id", "stretch", "text", "whole", "names"])

    once = (messages.where("message_id is not null")
            .select(F.col("message_id").cast("long").alias("message_id"), F.col("text").alias("text"))
            .repartitionByRange(stretches, "message_id").groupBy("message_id").agg(F.min("text").alias("text")))
    return once.select("message_id", F.spark_partition_id().alias("stretch"), "text").mapInArrow(
        parse, "message_id long, stretch int, text string, whole binary, names array<struct<passage int, level int, "
               "kind int, name binary, words long, total long>>")


def _sources(parsed: DataFrame) -> DataFrame:
    """(message_id, passage, level, words, source_id) of every passage whose original is known."""
    names = (parsed.select("message_id", "stretch", F.explode("names").alias("n")).select("message_id", "stretch", "n.*")
             .withColumn("original", F.when(F.col("passage") == 0, F.col("message_id"))))
    inside = Window.partitionBy("name", "stretch").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (names.groupBy("name", "stretch").agg(F.max("original").alias("latest"))
               .select("name", "stretch", F.max("latest").over(before).alias("earlier")))
    found = (names.withColumn("near", F.max("original").over(inside)).where("passage > 0")
             .join(earlier, ["name", "stretch"]).withColumn("source_id", F.coalesce("near", "earlier"))
             .where("source_id is not null"))
    return (found.repartition("message_id")
            .groupBy("message_id", "passage", "level", "total", "kind", "source_id").agg(F.sum("words").alias("words"))
            .where((F.col("kind") <= OWN) | (2 * F.col("words") >= F.col("total")))
            .groupBy("message_id", "passage", "level")
            .agg(F.max(F.struct(-F.col("kind"), "words", "source_id")).alias("best"))
            .select("message_id", "passage", "level", "best.words", "best.source_id"))


def quoted_passages(messages: DataFrame, stretches: int | None = None) -> DataFrame:
    """Where each quoted passage of `messages` (message_id in order of sending, text) comes from.

    One row per passage with a known original: message_id, passage (from 1), level,
    words (that were found) and source_id. Passages are compared without regard to
    case, white space and line breaks inside a paragraph. The source is an earlier
    message that equals the passage, else one with the same own text, else one that
    holds paragraphs, else lines, with at least half of the passage's words.
    """
    return _sources(materialize(_parsed(messages, stretches or _partitions(messages))))


def _partitions(messages: DataFrame) -> int:
    return int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def link_quotes(messages: DataFrame, stretches: int | None = None) -> DataFrame:
    """Conversations of `messages` (message_id in order of sending, text).

    One row per message_id: copies (messages with this text, itself included),
    parent_id (the source of its outermost quote, of several the longest; null where
    nothing is quoted or no original is known), conversation_id (the first message of
    the chain), depth (replies before it), text without quotes, and quoted_ids (all
    messages it quotes at any level, ascending). A message can only quote an earlier
    one. Null texts count as empty; an empty message starts its own conversation. Of
    rows with the same message_id the one with the least text counts, rows without one
    are left out, and so are other columns. `stretches` is the number of pieces in
    which originals are looked up, by default the session's shuffle partitions.
    """
    parsed = materialize(_parsed(messages, stretches or _partitions(messages)))
    equal = (parsed.groupBy("whole", "stretch").count()
             .select("whole", "stretch", F.sum("count").over(Window.partitionBy("whole")).alias("copies")))
    parents = _sources(parsed).groupBy("message_id").agg(
        F.max(F.struct(-F.col("level"), "words", "source_id"))["source_id"].alias("parent_id"),
        F.array_sort(F.collect_set("source_id")).alias("quoted_ids"))
    linked = materialize(
        parsed.join(equal, ["whole", "stretch"]).join(parents, "message_id", "left")
        .select("message_id", "copies", "parent_id", "text",
                F.coalesce("quoted_ids", F.array().cast("array<long>")).alias("quoted_ids")))

    # every round doubles the distance each message has looked up; those at their first message rest
    known = F.col("parent_id").isNotNull()
    above = materialize(linked.select("message_id", F.coalesce("parent_id", "message_id").alias("top"),
                                      known.cast("int").alias("depth"), known.alias("open")))
    while not above.where("open").isEmpty():
        step = above.where("depth > 0").select(F.col("message_id").alias("top"), F.col("top").alias("_top"),
                                               F.col("depth").alias("_more"))
        further = above.where("open").join(step, "top", "left").select(
            "message_id", F.coalesce("_top", "top").alias("top"),
            (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"), F.col("_more").isNotNull().alias("open"))
        above = materialize(above.where("not open").unionByName(further))
    return linked.join(above, "message_id").select(
        "message_id", "copies", "parent_id", F.col("top").alias("conversation_id"), "depth", "text", "quoted_ids")
