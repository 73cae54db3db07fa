"""Near-duplicate documents: similarity join on word shingles.

Two documents are linked when their sets of five-word shingles overlap by
three quarters of their union. Documents with equal sets are one class and take
part once. Candidate groups share two minimum hashes in one of BANDS bands; a
pair at the threshold misses all of them with probability 1e-5. Groups with the
same members are compared once.

Inside a group a signature tree finds the pairs: every node holds the union of
its documents' bitmaps and the range of their set sizes, and two nodes are
opened together only if the bits they share leave room for the overlap that
their sizes demand. Pairs that survive are checked on the exact sets, unless
earlier links connect them already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import textscan as scan
from faultline.llm.grouping import Sets, block_groups, connected_components, whole_groups
from faultline.session import materialize

SHINGLE_WORDS = 5
LINK_PERCENT = 75
BANDS = 14
ROWS_IN_BAND = 2
BLOCK_ROWS = 2000
FANOUT = 8
BITMAP_WORDS = 32

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 62, BANDS * ROWS_IN_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all rows, one row after another, and row ends.

    A row with fewer words than a shingle has its whole word sequence as the one
    shingle; a row without words has none.
    """
    words = scan.words(scan.LOWER[data], offsets)
    hashes = words.hashes()
    shingles, first = scan.window_hashes(words, hashes, SHINGLE_WORDS)
    ends = np.searchsorted(words.row[first], np.arange(len(offsets)))
    sets = []
    for r, n in enumerate(words.count):
        if n >= SHINGLE_WORDS:
            found = np.sort(shingles[ends[r]:ends[r + 1]])
            sets.append(found[np.r_[True, found[1:] != found[:-1]]])
        elif n:
            whole = np.uint64(n)
            for h in hashes[words.first[r]:words.first[r + 1]]:
                whole = scan.mix(np.array([whole ^ h]))[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: set size, two sums that name the set, and a key for each band."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in scan.text_slices(batch["text"]):
                shingles, ends = shingle_sets(data, offsets)
                size = np.diff(ends)
                full = size > 0
                starts = ends[:-1][full]
                sums = np.zeros((2, high - low), np.uint64)
                keys = np.zeros((high - low, BANDS), np.uint64)
                if len(starts):
                    sums[0, full] = np.add.reduceat(shingles, starts)
                    sums[1, full] = np.add.reduceat(scan.mix(shingles), starts)
                    for k, factor in enumerate(_FACTORS):
                        least = np.minimum.reduceat(shingles * factor, starts)
                        keys[full, k // ROWS_IN_BAND] = scan.mix(keys[full, k // ROWS_IN_BAND] * np.uint64(31)
                                                                 + least + np.uint64(k))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][low:high], "n_shingles": size.astype(np.int64),
                    "set_a": sums[0].view(np.int64), "set_b": sums[1].view(np.int64),
                    "bands": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32),
                                                      pa.array(keys.ravel().view(np.int64)))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, set_a long, set_b long, bands array<long>")


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id and its sorted distinct shingle hashes as 64-bit integers in bytes."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in scan.text_slices(batch["text"]):
                shingles, ends = shingle_sets(data, offsets)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][low:high],
                    "shingles": pa.array([shingles[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collect, f"doc_id {kind}, shingles binary")


class SignatureTree:
    """Bitmaps and size ranges of documents, combined FANOUT by FANOUT."""

    def __init__(self, sets: list[np.ndarray]):
        size = np.array([len(s) for s in sets])
        self.order = np.argsort(size, kind="stable")
        bits = np.zeros((len(sets), BITMAP_WORDS * 64), bool)
        for row, at in enumerate(self.order):
            bits[row, (sets[at] >> np.uint64(40)) % np.uint64(BITMAP_WORDS * 64)] = True
        size = size[self.order]
        bitmap = np.packbits(bits, axis=1).view(np.uint64)
        # a document has at most `extra` more shingles in shared bits than there are shared bits
        level = bitmap, size, size, size - np.bitwise_count(bitmap).sum(1, dtype=np.int64)
        self.levels = [level]
        while len(level[0]) > FANOUT:
            at = np.arange(0, len(level[0]), FANOUT)
            bitmap, least, most, extra = level
            level = (np.bitwise_or.reduceat(bitmap, at), np.minimum.reduceat(least, at),
                     np.maximum.reduceat(most, at), np.maximum.reduceat(extra, at))
            self.levels.append(level)

    def pairs(self) -> np.ndarray:
        """Pairs of documents (i, j) that may reach the threshold, by dual traversal."""
        n = len(self.levels[-1][0])
        i, j = np.triu_indices(n)
        for depth in range(len(self.levels) - 1, -1, -1):
            bitmap, least, most, extra = self.levels[depth]
            if depth == 0:
                i, j = i[i < j], j[i < j]
            kept = []
            for at in range(0, len(i), 100_000):
                a, b = i[at:at + 100_000], j[at:at + 100_000]
                sized = (100 * most[a] >= LINK_PERCENT * least[b]) & (100 * most[b] >= LINK_PERCENT * least[a])
                a, b = a[sized], b[sized]
                room = np.bitwise_count(bitmap[a] & bitmap[b]).sum(1, dtype=np.int64) + np.minimum(extra[a], extra[b])
                # overlap / (sum of sizes - overlap) must reach the threshold
                wide = (100 + LINK_PERCENT) * room >= LINK_PERCENT * (least[a] + least[b])
                kept.append((a[wide], b[wide]))
            i, j = (np.concatenate(x) for x in zip(*kept)) if kept else (i, j)
            if depth:
                below = len(self.levels[depth - 1][0])
                step = np.arange(FANOUT)
                a = (i[:, None, None] * FANOUT + step[None, :, None]) + 0 * step
                b = (j[:, None, None] * FANOUT + step[None, None, :]) + 0 * step[:, None]
                real = (a < below) & (b < below) & (a <= b)
                i, j = a[real], b[real]
        return np.stack([self.order[i], self.order[j]], 1)


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    both = np.concatenate([a, b])
    both.sort(kind="stable")  # merges two sorted runs
    return int((both[1:] == both[:-1]).sum())


def linked_pairs(sets: list[np.ndarray], block: np.ndarray | None = None) -> list[tuple[int, int]]:
    """A spanning forest of the links among `sets`.

    With `block`, only pairs from different blocks are compared.
    """
    joined, found = Sets(len(sets)), []
    pairs = SignatureTree(sets).pairs()
    if block is not None:
        pairs = pairs[block[pairs[:, 0]] != block[pairs[:, 1]]]
    while len(pairs):
        now, pairs = pairs[:2000], pairs[2000:]
        for a, b in now:
            if joined.find(a) != joined.find(b):
                n = _overlap(sets[a], sets[b])
                if 100 * n >= LINK_PERCENT * (len(sets[a]) + len(sets[b]) - n):
                    joined.join(a, b)
                    found.append((int(a), int(b)))
        root = joined.roots()
        pairs = pairs[root[pairs[:, 0]] != root[pairs[:, 1]]]
    return found


def _links(rows: DataFrame) -> DataFrame:
    """Links (a, b) among the members of every group of `rows`."""
    keys = ["band", "low_block", "high_block"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, keys):
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]]
            apart = group["low_block"][0].as_py() != group["high_block"][0].as_py()
            links = linked_pairs(sets, group["block"].to_numpy() if apart else None)
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_pydict({"a": group["doc_id"].combine_chunks().take(pa.array(a)),
                                                  "b": group["doc_id"].combine_chunks().take(pa.array(b))})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(compare, f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id reachable by links.

    Needs `doc_id` and `text`. One row per input row. Texts without words link
    with nothing; a row without an id keeps a null component.
    """
    signed = materialize(signatures(docs))
    name = ["n_shingles", "set_a", "set_b"]
    classes = materialize(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*name)
                          .agg(F.min("doc_id").alias("doc_id"), F.min("bands").alias("bands"),
                               F.count(F.lit(1)).alias("copies")))
    banded = classes.select("doc_id", F.posexplode("bands").alias("at", "key")).select(
        "doc_id", F.xxhash64("at", "key").alias("band"))
    groups = (banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("least"),
                                         F.sum(F.shiftright(F.xxhash64("doc_id"), 20)).alias("members"))
              .where("n > 1").groupBy("n", "least", "members").agg(F.min("band").alias("band")).select("band"))
    candidates = materialize(banded.join(groups, "band", "left_semi"))
    sets = document_sets(docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi"))
    rows = block_groups(candidates, "band", "doc_id", BLOCK_ROWS).join(sets, "doc_id")
    components = connected_components(materialize(_links(rows)))
    # only classes that have copies or links change a document's component
    moved = materialize(classes.drop("bands").join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                        .where("copies > 1 or component is not null")
                        .select(*name, F.coalesce("component", "doc_id").alias("component_id")))
    return (signed.drop("bands").join(moved, name, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
