"""The trie of shared conversation openings, with totals of every subtree.

Conversations that begin with the same turns share work: a model reads a common
opening once. Every distinct sequence of first turns is a node. Its subtree tells how
many different endings follow and how many bytes of text sharing saves.

Totals travel from the leaves to the root by time-forward processing. Nodes are dealt
into shards by conversation and sorted by reverse level order on disk. Each shard
walks its nodes once: a node takes what its children left for it in a priority queue,
which spills to disk, and leaves its own total for its parent. What is left for
parents in other shards is then added along the paths that lead to them.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.turns import conversation_turns, digests, numbered, running
from faultline.session import materialize

QUEUE_ENTRIES = 200_000
NODE = ["h1", "h2"]
CONVERSATIONS_A_PIECE = 1 << 16


class ParentQueue:
    """Messages (key, *amounts) in ascending order of key.

    Beyond `entries` messages, the sorted rest goes to a scratch file of the task,
    which the system deletes with it; a repeated task writes its own."""

    def __init__(self, entries: int = QUEUE_ENTRIES):
        self._entries = entries
        self._heap: list[tuple] = []
        self._runs: list[tuple] = []  # next message, number of the run, the run's others

    def push(self, message: tuple) -> None:
        heapq.heappush(self._heap, message)
        if len(self._heap) > self._entries:
            run = self._stored(sorted(self._heap))
            heapq.heappush(self._runs, (next(run), len(self._runs), run))
            self._heap = []

    @staticmethod
    def _stored(messages: list[tuple], block: int = 1000) -> Iterator[tuple]:
        file = tempfile.TemporaryFile()
        for k in range(0, len(messages), block):
            pickle.dump(messages[k:k + block], file)
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                for _ in range(0, count, block):
                    yield from pickle.load(file)

        count = len(messages)
        return read()

    def pop_up_to(self, key: tuple | None) -> Iterator[tuple]:
        """Take all messages whose key is at most `key`, or all there are."""
        while self._heap or self._runs:
            stored = bool(self._runs) and (not self._heap or self._runs[0][0] < self._heap[0])
            message = self._runs[0][0] if stored else self._heap[0]
            if key is not None and message[0] > key:
                return
            if stored:
                _, number, run = self._runs[0]
                following = next(run, None)
                if following is None:
                    heapq.heappop(self._runs)
                else:
                    heapq.heapreplace(self._runs, (following, number, run))
            else:
                heapq.heappop(self._heap)
            yield message


def pass_up(batches: Iterator[pd.DataFrame], entries: int = QUEUE_ENTRIES) -> Iterator[pd.DataFrame]:
    """Totals of one shard's nodes, which come deepest first.

    Rows that are not `inside` hold what is left for a parent in another shard."""
    queue = ParentQueue(entries)

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=[*NODE, "leaves", "saved", "children", "inside"])

    for batch in batches:
        done = []
        columns = ("depth", *NODE, "p1", "p2", "leaves", "saved")
        for depth, h1, h2, p1, p2, leaves, saved in zip(*[batch[c].tolist() for c in columns]):
            key, children = (-depth, h1, h2), 0
            for to, *amounts in queue.pop_up_to(key):
                if to == key:
                    leaves, saved, children = leaves + amounts[0], saved + amounts[1], children + amounts[2]
                else:
                    done.append((*to[1:], *amounts, False))
            done.append((h1, h2, leaves, saved, children, True))
            if depth:
                queue.push(((1 - depth, p1, p2), leaves, saved, 1))
        yield table(done)
    yield table([(*to[1:], *amounts, False) for to, *amounts in queue.pop_up_to(None)])


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    Columns: conv_id, the least conversation that begins so, and depth, the number of
    turns (together the node's key); parent_conv_id; n_convs, conversations that begin
    so; n_children; n_leaves, childless nodes in the subtree; saved_tokens, the bytes
    of text that sharing saves in the subtree; ends_sha256, the digest of the
    conversations that end here. Subtrees include their top.

    `conversations` has conv_id, turn, role and text. Turns are ordered as in
    `turns.numbered`; a null role or text is empty; repeated rows are turns of their
    own. `ids` (conv_id) adds conversations without turns. Other columns are ignored,
    and without conversations there is no node.
    """
    turns = numbered(conversation_turns(conversations))
    steps = materialize(turns.select("conv_id", "position", F.octet_length("text").alias("bytes"), *[
        F.xxhash64(F.lit(k), "position", "role", "text").alias(f"own{k}") for k in (1, 2)]))
    # a node is named by the xor of its turns' hashes, so taking away the last one gives its parent
    named = running(steps.withColumns({"h1": F.col("own1"), "h2": F.col("own2")}), NODE, F.bit_xor,
                    lambda a, b: a.bitwiseXOR(b))
    everyone = steps.select("conv_id")
    everyone = (everyone if ids is None else everyone.unionByName(ids.select("conv_id").dropna())).distinct()
    zero = F.lit(0).cast("long")
    paths = materialize(
        named.select("conv_id", F.col("position").cast("long").alias("depth"), "bytes", *NODE,
                     *[F.col(f"h{k}").bitwiseXOR(F.col(f"own{k}")).alias(f"p{k}") for k in (1, 2)])
        .unionByName(everyone.select("conv_id", zero.alias("depth"), F.lit(0).alias("bytes"), zero.alias("h1"),
                                     zero.alias("h2"), *[F.lit(None).cast("long").alias(p) for p in ("p1", "p2")])))
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("at")).select("conv_id", "at.*")
    ends = last.groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_ends"))
    nodes = materialize(
        paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                 *[F.max(c).alias(c) for c in ("depth", "bytes", "p1", "p2")])
        .join(ends, NODE, "left")
        .withColumn("leaves", F.when(F.col("n_ends") == F.col("n_convs"), 1).otherwise(0).cast("long"))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")))
    sent = materialize(
        nodes.select("conv_id", "depth", *NODE, F.coalesce("p1", zero).alias("p1"), F.coalesce("p2", zero).alias("p2"),
                     "leaves", "saved")
        .repartitionByRange("conv_id", "depth").sortWithinPartitions(F.col("depth").desc(), *NODE)
        .mapInPandas(pass_up, "h1 long, h2 long, leaves long, saved long, children long, inside boolean"))
    across = _across_shards(sent.where(~F.col("inside")), nodes, paths)
    totals = sent.where("inside").drop("inside").unionByName(across).groupBy(*NODE).agg(
        *[F.sum(c).alias(c) for c in ("leaves", "saved", "children")])
    piece = (last.groupBy(*NODE, F.floor(F.col("conv_id") / CONVERSATIONS_A_PIECE).alias("part"))
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("piece")))
    parents = nodes.select(F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("leaves", "saved").join(totals, NODE).join(digests(piece, NODE, "part", ","), NODE, "left")
            .join(parents, ["p1", "p2"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"),
                    F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _across_shards(left: DataFrame, nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """What shards left for parents elsewhere, for these parents and all nodes above them.

    A parent lies on the path of its least conversation, so one running total from
    the deepest turn to the root serves all messages on that path. A message comes from
    a conversation at least as long, so there are no more rows than turns."""
    messages = (left.groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in ("leaves", "saved", "children")])
                .join(nodes.select(*NODE, "conv_id", "depth"), NODE))
    messages = materialize(messages.drop(*NODE))
    deepest = messages.groupBy("conv_id").agg(F.max("depth").alias("deepest"))
    along = (paths.join(deepest, "conv_id").where(F.col("depth") <= F.col("deepest"))
             .select("conv_id", "depth", *NODE).join(messages, ["conv_id", "depth"], "left")
             .select("conv_id", F.col("depth").alias("position"), *NODE,
                     *[F.coalesce(c, F.lit(0)).alias(c) for c in ("leaves", "saved", "children")]))
    return running(along, ["leaves", "saved"], F.sum, lambda a, b: a + b, upwards=True).select(
        *NODE, "leaves", "saved", "children")
