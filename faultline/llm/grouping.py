"""Shared steps of the similarity joins: comparing the members of large groups
in bounded blocks, and connected components of the links that are found."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import materialize


def block_groups(rows: DataFrame, key: str, member: str, block_rows: int) -> DataFrame:
    """Deal the rows of every `key` into groups whose members meet pairwise.

    A key with up to `block_rows` rows is one group. A larger one is cut into
    blocks, and every pair of blocks becomes a group, so each pair of members
    meets in some group and no task holds more than two blocks. Adds `block`
    and the group columns `low_block` and `high_block`; pairs within one block
    meet in the group where both are equal.
    """
    large = (rows.groupBy(key).count().where(F.col("count") > block_rows)
             .select(key, F.ceil(F.col("count") / block_rows).cast("int").alias("_blocks")))
    rows = (rows.join(large, key, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
            .withColumn("block", F.pmod(F.xxhash64(member), "_blocks").cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    return (rows.withColumn("low_block", F.least("block", "_other"))
            .withColumn("high_block", F.greatest("block", "_other")).drop("_other", "_blocks"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], least_rows: int = 2) -> Iterator[pa.Table]:
    """Cut the batches of a partition that is sorted by `keys` at group ends.

    Yields one table per group of `least_rows` rows or more.
    """
    rest = None
    for batch in chain(batches, [None]):
        if batch is not None:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
        if rest is None or not len(rest):
            continue
        edge = np.zeros(len(rest) - 1, bool)
        for k in keys:
            column = rest[k].combine_chunks()
            edge |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        at = [0, *(np.flatnonzero(edge) + 1), len(rest)]
        ends = at if batch is None else at[:-1]
        for low, high in zip(ends, ends[1:]):
            if high - low >= least_rows:
                yield rest.slice(low, high - low)
        rest = rest.slice(ends[-1])


class Sets:
    """Disjoint sets over 0..n-1; the smallest member names a set."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return int(x)

    def join(self, a: int, b: int) -> bool:
        a, b = sorted((self.find(a), self.find(b)))
        self.parent[b] = a
        return a != b

    def roots(self) -> np.ndarray:
        """The set of every member."""
        while True:
            up = self.parent[self.parent]
            if (up == self.parent).all():
                return up
            self.parent = up


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id in `links`; component is the smallest id reachable.

    Every round links each id's smaller neighbours to the smallest of them and
    then moves all links one parent up, so the rounds grow with the logarithm of
    a component's diameter. Each round is checkpointed.
    """
    def ordered(x: DataFrame) -> DataFrame:
        return materialize(x.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                           .where("u != v").distinct())

    def state(x: DataFrame) -> tuple:
        return tuple(x.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = ordered(links.select(F.col(a).alias("u"), F.col(b).alias("v")))
    before = state(edges)
    while before[0]:
        parent = materialize(edges.groupBy("u").agg(F.min("v").alias("p")))
        across = edges.join(parent, "u").where("v != p").select(F.col("v").alias("u"), F.col("p").alias("v"))
        up = parent.select(F.col("u").alias("v"), F.col("p").alias("above"))
        edges = ordered(parent.select("u", F.col("p").alias("v")).unionAll(across).join(up, "v", "left")
                        .select("u", F.coalesce("above", "v").alias("v")))
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
