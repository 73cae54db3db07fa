"""Turns of conversations in order: positions, running values and digests.

One conversation may hold a large part of all turns, so no window spans a whole
conversation. Its rows are cut into stretches, each stretch is worked on by itself,
and the totals of the earlier stretches are added afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 4096


def conversation_turns(conversations: DataFrame, missing: str = "") -> DataFrame:
    """(conv_id, turn, role, text) with `missing` for null roles and texts.

    Rows without a conv_id belong to no conversation and are left out, and so
    are all other columns."""
    fill = [F.coalesce(c, F.lit(missing)).alias(c) for c in ("role", "text")]
    return conversations.where("conv_id is not null").select("conv_id", "turn", *fill)


def numbered(turns: DataFrame) -> DataFrame:
    """Add `position`, 1 for a conversation's first row.

    Rows are ordered by turn, null first; rows of one turn by role, then text, so
    rows that still tie are equal."""
    cut = turns.withColumn("_stretch", F.coalesce(F.floor(F.col("turn") / STRETCH).cast("long"), F.lit(-1 << 62)))
    inside = Window.partitionBy("conv_id", "_stretch").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    earlier = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy("conv_id", "_stretch").agg(F.count(F.lit(1)).alias("_n"))
               .select("conv_id", "_stretch", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    return (cut.withColumn("_at", F.row_number().over(inside)).join(offsets, ["conv_id", "_stretch"])
            .withColumn("position", F.col("_at") + F.col("_before")).drop("_stretch", "_at", "_before"))


def running(rows: DataFrame, values: list[str], aggregate, merge, upwards: bool = False) -> DataFrame:
    """Replace `values` by their running totals over each conversation's `position`.

    `aggregate` folds a column and `merge` two of its results; with `upwards` the
    totals run from the last position to the first. `rows` is read twice."""
    def order(c: str) -> Column:
        return F.col(c).desc() if upwards else F.col(c).asc()

    cut = rows.withColumn("_stretch", F.floor(F.col("position") / STRETCH))
    inside = Window.partitionBy("conv_id", "_stretch").orderBy(order("position"))
    earlier = Window.partitionBy("conv_id").orderBy(order("_stretch")).rowsBetween(Window.unboundedPreceding, -1)
    before = (cut.groupBy("conv_id", "_stretch").agg(*[aggregate(v).alias(v) for v in values])
              .select("conv_id", "_stretch", *[F.coalesce(aggregate(v).over(earlier), F.lit(0)).alias(f"_{v}")
                                               for v in values]))
    found = cut.withColumns({v: aggregate(v).over(inside) for v in values}).join(before, ["conv_id", "_stretch"])
    return found.withColumns({v: merge(F.col(v), F.col(f"_{v}")) for v in values}).select(rows.columns)


def digests(pieces: DataFrame, key: list[str], order: str, separator: str) -> DataFrame:
    """(key, sha256) of every key's `piece` texts, joined by `separator` in the order of `order`.

    The texts of a key stream through one task in batches and are never held together."""
    glue = separator.encode()
    names = [*key, "sha256"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            keys = zip(*[batch.column(k).to_pylist() for k in range(len(key))])
            for k, piece in zip(keys, batch.column(len(key))):
                if k == current:
                    state.update(glue)
                else:
                    if current is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = k, hashlib.sha256()
                state.update(piece.as_py().encode("utf-8", "surrogatepass"))
            yield _batch(done)
        yield _batch([(*current, state.hexdigest())] if current is not None else [])

    types = [pieces.schema[k].dataType.simpleString() for k in key]
    fields = pa.schema([(k, pa.int64() if t != "int" else pa.int32()) for k, t in zip(key, types)]
                       + [("sha256", pa.string())])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    schema = ", ".join([*(f"{k} {t}" for k, t in zip(key, types)), "sha256 string"])
    return (pieces.repartition(*key).sortWithinPartitions(*key, order).select(*key, "piece")
            .mapInArrow(digest, schema))
