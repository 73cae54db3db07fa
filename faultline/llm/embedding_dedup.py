"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are normalised and projected on random Gaussian directions; the
projections, cut into cells of CELL width, name a bucket in each of TABLES hash
tables. Vectors of one bucket and label are compared by exact cosine. A pair at
the threshold shares no bucket with probability 1e-4.

Equal vectors are one class with a weight, buckets with the same members are
compared once, and a pair that meets in several buckets counts in the first.
Tasks return link counts and one link per vector, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.grouping import block_groups, connected_components, whole_groups
from faultline.llm.textscan import mix
from faultline.session import materialize

LEAST_COSINE = 0.98
TABLES = 16
PROJECTIONS = 10
CELL = 2.0
BLOCK_ROWS = 1500


def _bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """Bucket of each row in each table, as hashes of the quantised projections."""
    rng = np.random.default_rng([11, vectors.shape[1]])
    directions = rng.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    offsets = rng.uniform(0, CELL, TABLES * PROJECTIONS)
    cells = np.floor((vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ directions + offsets) / CELL)
    keys = np.full((len(vectors), TABLES), vectors.shape[1], np.uint64)
    for k in range(PROJECTIONS):
        keys = mix(keys * np.uint64(31) + cells[:, k::PROJECTIONS].astype(np.int64).view(np.uint64))
    return keys.view(np.int64)


def _hashed(classes: DataFrame) -> DataFrame:
    """Add `keys`, the bucket of every table."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros((len(batch), TABLES), np.int64)
            size = np.diff(batch["embedding"].offsets.to_numpy())
            values = batch["embedding"].flatten().to_numpy().astype(float)
            ends = np.cumsum(size)
            for n in np.unique(size):
                at = np.flatnonzero(size == n)
                keys[at] = _bucket_keys(values[(ends[at] - n)[:, None] + np.arange(n)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(np.arange(0, keys.size + 1, TABLES, dtype=np.int32),
                                                          pa.array(keys.ravel()))], [*batch.schema.names, "keys"])

    return classes.mapInArrow(add, classes.schema.simpleString()[len("struct<"):-1] + ",keys:array<bigint>")


def _group_links(vectors: np.ndarray, copies: np.ndarray, keys: np.ndarray, table: int, block: np.ndarray,
                 apart: bool, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Per vector of a bucket: weight of the vectors linked here first, and the
    first vector of its component in this bucket."""
    size = np.linalg.norm(vectors, axis=1)
    links = np.zeros((len(vectors), len(vectors)), bool)
    for at in range(0, len(vectors), 256):
        rows = slice(at, at + 256)
        near = vectors[rows] @ vectors.T / (size[rows, None] * size) >= least_cosine
        for t in range(table):
            near &= (keys[rows, t, None] != keys[:, t]) | (keys[rows, t, None] == 0)
        links[rows] = near & (block[rows, None] != block) if apart else near
    np.fill_diagonal(links, False)
    root = np.arange(len(vectors))
    while True:
        least = np.minimum(root, np.where(links, root, len(root)).min(1))
        least = least[least]
        if (least == root).all():
            return links @ copies, root
        root = least


def similar_vectors(embeddings: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `embeddings`.

    Needs `vec_id`, `embedding` and `label`. Vectors are linked when their
    labels are equal and their cosine reaches `least_cosine`; n_links counts
    copies too. Vectors that are null, zero or hold null or non-finite
    components, vectors without a label, and vectors of different length link
    with nothing.
    """
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = (F.col("label").isNotNull() & F.col("vec_id").isNotNull()
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
             & F.exists("embedding", lambda x: x != 0))
    rows = rows.withColumn("embedding", F.when(sound, F.col("embedding")))
    classes = materialize(_hashed(
        rows.where("embedding is not null").groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))))
    placed = (classes.select("vec_id", "label", F.posexplode("keys").alias("at", "key"))
              .select("vec_id", "at", F.xxhash64("label", "at", "key").alias("bucket")))
    groups = (placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("least"),
                                           F.sum(F.shiftright(F.xxhash64("vec_id"), 20)).alias("members"))
              .where("n > 1").groupBy("n", "least", "members").agg(F.min("bucket").alias("bucket")).select("bucket"))
    candidates = materialize(placed.join(groups, "bucket", "left_semi"))
    # the buckets that are left, by table, tell where a pair meets first
    own = candidates.groupBy("vec_id").agg(F.map_from_entries(F.collect_list(F.struct("at", "bucket"))).alias("own"))
    own = own.select("vec_id", F.transform(F.sequence(F.lit(0), F.lit(TABLES - 1)),
                                           lambda t: F.coalesce(F.col("own")[t], F.lit(0))).alias("keys"))
    members = classes.select("vec_id", "copies", "embedding").join(own, "vec_id")
    order = ["bucket", "low_block", "high_block"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, order):
            n = len(group)
            flat = [group[c].combine_chunks().flatten().to_numpy().reshape(n, -1) for c in ("embedding", "keys")]
            apart = group["low_block"][0].as_py() != group["high_block"][0].as_py()
            links, root = _group_links(flat[0], group["copies"].to_numpy(), flat[1], group["at"][0].as_py(),
                                       group["block"].to_numpy(), apart, least_cosine)
            at = np.flatnonzero(links)
            if len(at):
                ids = group["vec_id"].combine_chunks()
                yield pa.RecordBatch.from_pydict({"a": ids.take(pa.array(at)), "b": ids.take(pa.array(root[at])),
                                                  "n": links[at].astype(np.int64)})

    kind = rows.schema["vec_id"].dataType.simpleString()
    found = materialize(block_groups(candidates, "bucket", "vec_id", BLOCK_ROWS).join(members, "vec_id")
                        .repartition(*order).sortWithinPartitions(*order)
                        .mapInArrow(compare, f"a {kind}, b {kind}, n long"))
    components = connected_components(found).withColumnRenamed("id", "vec_id")
    linked = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    changed = materialize(classes.select("label", "embedding", "vec_id", "copies")
                          .join(linked, "vec_id", "left").join(components, "vec_id", "left")
                          .where("copies > 1 or n is not null")
                          .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                                  F.coalesce("component", "vec_id").alias("component")))
    result = rows.join(changed, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").cast("long").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link count, component and keeper flag of every embedding."""
    return similar_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
