"""Pack tokenised documents into training sequences of a fixed capacity.

Best-two-fit: a sequence is filled greedily with the largest documents that
fit; then its smallest document is replaced by the two unpacked documents that
fill the widened gap most tightly, if they fill it better.

Only lengths matter for packing, and there are at most `capacity` distinct
ones. The plan is therefore made once over the histogram of lengths: a filling
found for one sequence is repeated as often as its lengths last. Spark then
deals the documents into the planned places by their position in length order,
so no task and no driver step ever holds the documents, and one length shared
by a third of all rows is spread like any other.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.encoding import encoder, vocabulary
from faultline.operators.rank import global_rank
from faultline.session import materialize

CAPACITY = 4096
END_ID = 1


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 keep_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, append `end_id`, and cut what is longer than
    `capacity` into pieces of that length; the last piece may be shorter.

    Needs `doc_id` and `text`; a null text is empty and gives one piece with the
    end id. Repeated rows give repeated pieces. Returns doc_id, piece, start,
    length, ids_crc32 and, with `keep_ids`, the ids in bytes, two for each where
    the vocabulary allows it.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        end = np.uint32(end_id).tobytes()
        stored = np.uint16 if words.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        for batch in batches:
            out: dict[str, list] = {"doc_id": [], "piece": [], "start": [], "length": [], "ids_crc32": [], "ids": []}
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = words.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out["doc_id"].append(doc_id.as_py())
                    out["piece"].append(piece)
                    out["start"].append(at // 4)
                    out["length"].append(len(part) // 4)
                    out["ids_crc32"].append(zlib.crc32(part))
                    if keep_ids:
                        out["ids"].append(np.frombuffer(part, np.uint32).astype(stored).tobytes())
            types = {"piece": pa.int32(), "ids": pa.binary(), "doc_id": batch["doc_id"].type}
            yield pa.RecordBatch.from_pydict({k: pa.array(v, types.get(k, pa.int64())) for k, v in out.items()
                                              if keep_ids or k != "ids"})

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def best_two_fit(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Fillings and how often each is used, for `counts[n]` documents of n tokens.

    `len(counts) - 1` is the capacity. Every filling uses up one length at
    least, so their number depends on the capacity, not on the documents.
    """
    capacity = len(counts) - 1
    left = np.array(counts, np.int64)
    lengths = np.arange(capacity + 1)
    plan = []
    while left.any():
        free = left.copy()
        filling: list[int] = []
        gap = capacity
        while gap > 0:
            fits = np.flatnonzero(free[1:gap + 1])
            if not len(fits):
                break
            n = int(fits[-1]) + 1
            times = min(int(free[n]), gap // n)
            filling += [n] * times
            free[n] -= times
            gap -= n * times
        if gap and len(filling) > 1:
            smallest = min(filling)
            room = gap + smallest
            nearest = np.maximum.accumulate(np.where(free > 0, lengths, 0))  # largest unpacked length up to each
            first = np.flatnonzero(free[:room + 1])
            second = nearest[room - first]
            alone = (second == first) & (free[first] < 2)
            second = np.where(alone, nearest[np.maximum(first - 1, 0)], second)
            together = np.where(second > 0, first + second, 0)
            if len(first) and together.max() > smallest:
                best = int(together.argmax())
                filling.remove(smallest)
                filling += [int(first[best]), int(second[best])]
        used = Counter(filling)
        repeat = min(int(left[n]) // times for n, times in used.items())
        for n, times in used.items():
            left[n] -= times * repeat
        plan.append((sorted(filling, reverse=True), repeat))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces` (doc_id, piece, length, ...).

    Pieces of one sequence lie gapless from offset 0. Ties in length are dealt
    in (doc_id, piece) order. An empty table gives an empty result. Stored `ids`
    are returned as an array.
    """
    spark = pieces.sparkSession
    ranked = global_rank(pieces, [F.col("length"), F.col("doc_id"), F.col("piece")], "_rank", rank_type="long")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in ranked.groupBy("length").count().collect():  # one row per distinct length
        counts[length] = n
    taken = np.cumsum(counts) - counts  # documents that are shorter
    places, base = [], 0
    for filling, repeat in best_two_fit(counts):
        offset = 0
        for n in filling:
            places.append((taken[n], base, offset))
            taken[n] += repeat
            offset += n
        base += repeat
    table = spark.sparkContext.broadcast(np.array(sorted(places), np.int64).reshape(-1, 3))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequence, offset = table.value.T
        for batch in batches:
            rank = batch["_rank"].to_numpy() - 1
            at = np.searchsorted(first, rank, "right") - 1
            columns = {c: batch[c] for c in batch.schema.names if c != "_rank"}
            if "ids" in columns:
                columns["ids"] = pa.array(
                    [np.frombuffer(ids.as_buffer(), f"<u{len(ids.as_buffer()) // n}").astype(np.int32)
                     for ids, n in zip(batch["ids"], batch["length"].to_pylist())], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns | {"sequence_id": pa.array(sequence[at] + rank - first[at]),
                                                        "offset": pa.array(offset[at])})

    schema = pieces.schema.simpleString()[len("struct<"):-1].replace("ids:binary", "ids:array<int>")
    return ranked.mapInArrow(place, f"{schema},sequence_id:bigint,offset:bigint")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in 4096-token training sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(materialize(token_pieces(docs, vocabulary("word_bpe_49k.json"))))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: the same packing of `docs`, with the token ids of every piece."""
    return pack(materialize(token_pieces(docs, vocabulary("word_bpe_49k.json"), keep_ids=True)))
