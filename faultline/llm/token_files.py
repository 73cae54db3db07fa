"""Token ids of a corpus in grammar-compressed files.

A file row is a block of successive documents. Re-Pair compression replaces
frequent neighbouring ids by new symbols until no pair is frequent; a block stores its
symbols, the two parts of every new symbol, and how many ids each stands for.
With these lengths any range of a document can be decoded without the rest. No
symbol crosses a document's end.

Files hold the documents in ascending doc_id order, by `shard`, then `block`.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.encoding import encoder, vocabulary
from faultline.session import ensure_checkpoint_dir

FIRST_SYMBOL = 1 << 17  # above every id of the vocabulary
BLOCK_IDS = 1 << 20
LEAST_TIMES = 16  # a pair that is rarer is not worth a rule
SLOTS = 18


def repair(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compress the ids of documents that end at `ends`.

    Returns the symbols, where each document's symbols end, and the rules: row r
    holds the two parts of symbol FIRST_SYMBOL + r.
    """
    symbols = ids.astype(np.int64)
    closing = np.zeros(len(ids), bool)
    closing[ends - 1] = True
    rules = np.zeros((0, 2), np.int64)
    newest = 0
    while True:
        # A round leaves none of its frequent pairs, so only pairs with one of its symbols can be frequent now.
        new = symbols >= newest
        at, rule, pairs = _frequent_pairs(symbols, np.flatnonzero((new[:-1] | new[1:]) & ~closing[:-1]))
        if not len(pairs):
            return symbols, np.flatnonzero(closing) + 1, rules
        newest = FIRST_SYMBOL + len(rules)
        rules = np.concatenate([rules, pairs])
        # in a run of overlapping pairs take every other one, from the left
        first = np.r_[True, np.diff(at) > 1]
        begin = np.flatnonzero(first)[np.cumsum(first) - 1]
        taken = (np.arange(len(at)) - begin) % 2 == 0
        at = at[taken]
        symbols[at] = newest + rule[taken]
        closing[at] = closing[at + 1]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, closing = symbols[left], closing[left]


def _frequent_pairs(symbols: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places among `at` where a pair begins that is there LEAST_TIMES or more,
    the number of the pair at each place, and the two symbols of every such pair."""
    pair = symbols[at] << 32 | symbols[at + 1]
    slot = (pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOTS)).view(np.int64)
    # a slot has at least as many places as any of its pairs, so most rare pairs end here
    likely = np.flatnonzero(np.bincount(slot, minlength=1 << SLOTS)[slot] >= LEAST_TIMES)
    at, pair, slot = at[likely], pair[likely], slot[likely]
    # one pair of every slot is counted there, the few others are sorted
    shown = np.empty(1 << SLOTS, np.int64)
    shown[slot] = pair
    alone = shown[slot] == pair
    times = np.bincount(slot[alone], minlength=1 << SLOTS)
    others, which, other_times = np.unique(pair[~alone], return_inverse=True, return_counts=True)
    counted = np.r_[times, other_times]
    place = slot.copy()
    place[~alone] = (1 << SLOTS) + which
    often = counted >= LEAST_TIMES
    chosen = often[place]
    found = np.r_[shown, others][often]
    number = np.cumsum(often) - 1
    return at[chosen], number[place[chosen]], np.stack([found >> 32, found & (1 << 32) - 1], 1)


def expansion_lengths(rules: np.ndarray) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    length = np.zeros(len(rules), np.int64)
    while True:
        parts = np.where(rules < FIRST_SYMBOL, 1, length[np.maximum(rules - FIRST_SYMBOL, 0)])
        total = np.where((parts > 0).all(1), parts.sum(1), 0)
        if (total == length).all():
            return length
        length = total


class BlockReader:
    """Decodes documents, or parts of them, of one stored block."""

    def __init__(self, symbols: bytes, symbol_ends: bytes, rules: bytes, lengths: bytes):
        self.symbols = np.frombuffer(symbols, np.uint32).astype(np.int64)
        self.ends = np.r_[0, np.frombuffer(symbol_ends, np.uint32)].astype(np.int64)
        rules = np.frombuffer(rules, np.uint32).reshape(-1, 2).astype(np.int64)
        self.length = np.frombuffer(lengths, np.uint32).astype(np.int64)
        self.begin = np.cumsum(self.length) - self.length
        # ids of all symbols, one after another: parts are always older than their symbol
        self.ids = np.zeros(int(self.length.sum()), np.int64)
        at, symbol = self.begin, FIRST_SYMBOL + np.arange(len(rules))
        while len(symbol):
            new = symbol >= FIRST_SYMBOL
            self.ids[at[~new]] = symbol[~new]
            at, left, right = at[new], *rules[symbol[new] - FIRST_SYMBOL].T
            at = np.r_[at, at + self._lengths(left)]
            symbol = np.r_[left, right]

    def _lengths(self, symbols: np.ndarray) -> np.ndarray:
        if not len(self.length):
            return np.ones(len(symbols), np.int64)
        return np.where(symbols < FIRST_SYMBOL, 1, self.length[np.maximum(symbols - FIRST_SYMBOL, 0)])

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        length = self._lengths(symbols)
        out = np.repeat(symbols, length)
        new = np.flatnonzero(out >= FIRST_SYMBOL)
        start = np.repeat(np.cumsum(length) - length, length)[new]
        out[new] = self.ids[self.begin[out[new] - FIRST_SYMBOL] + new - start]
        return out.astype(np.uint32)

    def documents(self) -> Iterator[np.ndarray]:
        """Ids of every document of the block, in order."""
        ids = self._expand(self.symbols)
        ends = np.r_[0, np.cumsum(self._lengths(self.symbols))][self.ends]
        for low, high in zip(ends, ends[1:]):
            yield ids[low:high]

    def read(self, document: int, start: int, end: int) -> np.ndarray:
        """Ids [start, end) of one document; only symbols in that range are expanded."""
        symbols = self.symbols[self.ends[document]:self.ends[document + 1]]
        reach = np.cumsum(self._lengths(symbols))
        low, high = np.searchsorted(reach, start, "right"), np.searchsorted(reach, end, "left") + 1
        skipped = int(reach[low - 1]) if low else 0
        return self._expand(symbols[low:high])[start - skipped:end - skipped]


def _block(shard: int, block: int, docs: list, ids: list[bytes]) -> pa.RecordBatch:
    ends = np.cumsum([len(i) // 4 for i in ids])
    symbols, symbol_ends, rules = repair(np.frombuffer(b"".join(ids), np.uint32), ends)
    stored = [x.astype(np.uint32).tobytes() for x in (symbols, symbol_ends, rules, expansion_lengths(rules))]
    return pa.RecordBatch.from_pydict({
        "shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int32()), "doc_ids": [docs],
        "n_ids": [int(ends[-1])], **{k: pa.array([v], pa.binary()) for k, v in zip(
            ("symbols", "symbol_ends", "rules", "lengths"), stored)}})


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode whole texts, append `end_id` to each and write them to `path`.

    Needs an integer `doc_id` and `text`; a null text is empty, repeated rows are
    stored again, and rows without an id come first.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer), np.uint32(end_id).tobytes()
        shard, block = TaskContext.get().partitionId(), 0
        waiting, ids, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids.append(words.encode(text.as_py()) + end)
                waiting.append(doc.as_py())
                size += len(ids[-1]) // 4
                if size >= BLOCK_IDS:
                    yield _block(shard, block, waiting, ids)
                    waiting, ids, size, block = [], [], 0, block + 1
        if waiting:
            yield _block(shard, block, waiting, ids)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(parts, "doc_id")
     .sortWithinPartitions("doc_id")
     .mapInArrow(write, "shard int, block int, doc_ids array<long>, n_ids long, symbols binary, "
                        "symbol_ends binary, rules binary, lengths binary").write.parquet(path))


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """Decode the files at `path`: doc_id, start (ids of all documents before it),
    n_tokens, ids_crc32 and, with `keep_ids`, the ids."""
    files = spark.read.parquet(path)
    sizes = files.select("shard", "block", "n_ids")
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("_shard_start"))
    within = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    starts = sizes.select("shard", "block", within.alias("_block_start")).join(before, "shard")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = BlockReader(row["symbols"], row["symbol_ends"], row["rules"], row["lengths"])
                ids = list(block.documents())
                n = np.array([len(i) for i in ids])
                columns = {"shard": pa.array([row["shard"]] * len(n), pa.int32()),
                           "block": pa.array([row["block"]] * len(n), pa.int32()),
                           "doc_id": pa.array(row["doc_ids"], pa.int64()), "_start": np.cumsum(n) - n, "n_tokens": n,
                           "ids_crc32": pa.array([zlib.crc32(i) for i in ids], pa.int64())}
                if keep_ids:
                    columns["ids"] = pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    found = files.drop("n_ids").mapInArrow(
        read, "shard int, block int, doc_id long, _start long, n_tokens long, ids_crc32 long"
              + ", ids array<int>" * keep_ids)
    return found.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("_shard_start") + F.col("_block_start") + F.col("_start")).alias("start"), "n_tokens",
        "ids_crc32", *["ids"] * keep_ids)


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files in the shared checkpoint folder and read them back."""
    path = f"{ensure_checkpoint_dir(spark)}/tokens-{uuid.uuid4()}"
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, vocabulary("byte_bpe_50k.json"))
    return read_token_files(spark, path)
