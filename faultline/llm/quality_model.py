"""Document quality by a factorisation machine.

The inputs are the text's words, hashed into BUCKETS, and statistics of its
structure: symbols, capitals, punctuation, repeats, lengths. Besides a weight,
every input has a short vector, and the dot product of two vectors is the
weight of their pair. All pairs together cost one pass over the inputs, because
their sum is half of (squared sum of the vectors - sum of the squared vectors).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import textscan as scan
from faultline.llm.line_labels import SYMBOLS, labelled_sample, statistics

BUCKETS = 4096
FACTORS = 4
TRAINING_DOCUMENTS = 2000
LEAST_SCORE = 0.7
STATISTICS = 11


def _share(data: np.ndarray, offsets: np.ndarray, group: bytes, size: np.ndarray) -> np.ndarray:
    member = np.zeros(256, bool)
    member[list(group)] = True
    return scan.row_sums(member[data], offsets) / size


@dataclass
class Inputs:
    """Inputs of some texts: hashed words with their shares and squared shares, text by
    text, and statistics."""

    bucket: np.ndarray
    share: np.ndarray
    square: np.ndarray
    first: np.ndarray
    statistics: np.ndarray


def inputs(data: np.ndarray, offsets: np.ndarray) -> Inputs:
    found = statistics(data, offsets)
    words = scan.words(scan.LOWER[data], offsets)
    bucket = (words.hashes() >> np.uint64(20)) % np.uint64(BUCKETS)
    n = np.maximum(1, found.n_words)
    size = np.maximum(1, np.diff(offsets))
    rows = len(offsets) - 1
    lines = np.maximum(1, np.bincount(found.line_row, minlength=rows))
    numbers = [
        np.ones(rows), _share(data, offsets, SYMBOLS, size), _share(data, offsets, b"|", size),
        _share(data, offsets, bytes(range(65, 91)), size), _share(data, offsets, b"!?", size),
        _share(data, offsets, b"0123456789", size), _share(data, offsets, b".,;:", size),
        found.n_repeat_words / n, found.n_dup_lines / lines, 1 / n, np.minimum(1, found.word_chars / n / 20)]
    # square roots keep small shares apart
    share = (1 / n)[words.row]
    return Inputs(bucket.astype(np.int32), share, share ** 2, words.first, np.sqrt(np.stack(numbers, 1)))


def merged(x: Inputs) -> Inputs:
    """The same inputs with one entry per text and bucket; they score alike."""
    texts = len(x.statistics)
    key, which = np.unique(np.repeat(np.arange(texts), np.diff(x.first)) * BUCKETS + x.bucket, return_inverse=True)
    return Inputs((key % BUCKETS).astype(np.int32), np.bincount(which, x.share, len(key)),
                  np.bincount(which, x.square, len(key)), np.searchsorted(key, np.arange(texts + 1) * BUCKETS),
                  x.statistics)


@dataclass
class FactorMachine:
    """One row per input (buckets, then statistics): its weight, then its vector."""

    table: np.ndarray

    def sums(self, x: Inputs) -> tuple[np.ndarray, np.ndarray]:
        """Logit of each text and its summed vectors."""
        rows = self.table[x.bucket]
        summed = np.zeros((len(x.statistics), FACTORS + 2))
        total = np.concatenate([rows * x.share[:, None], (rows[:, 1:] ** 2).sum(1, keepdims=True) * x.square[:, None]], 1)
        full = np.diff(x.first) > 0
        if full.any():
            summed[full] = np.add.reduceat(total, x.first[:-1][full], axis=0)
        own = self.table[BUCKETS:]
        summed[:, :-1] += x.statistics @ own
        summed[:, -1] += x.statistics ** 2 @ (own[:, 1:] ** 2).sum(1)
        vectors = summed[:, 1:-1]
        return summed[:, 0] + ((vectors ** 2).sum(1) - summed[:, -1]) / 2, vectors

    def score(self, x: Inputs) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.sums(x)[0], -30, 30)))


def train(x: Inputs, good: np.ndarray, steps: int = 120, rate: float = 0.05, decay: float = 1e-4) -> FactorMachine:
    """Fit by gradient descent on the logistic loss; both classes weigh the same."""
    rng = np.random.default_rng(5)
    table = np.zeros((BUCKETS + STATISTICS, FACTORS + 1))
    table[:, 1:] = rng.normal(0, 0.05, (len(table), FACTORS))
    model = FactorMachine(table)
    weight = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
    row = np.repeat(np.arange(len(good)), np.diff(x.first))
    m, v = np.zeros((2, *table.shape))
    for step in range(1, steps + 1):
        logit, vectors = model.sums(x)
        pull = weight * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - good)
        at = pull[row] * x.share
        slope = decay * table
        slope[:BUCKETS, 0] += np.bincount(x.bucket, at, BUCKETS)
        squares = np.bincount(x.bucket, pull[row] * x.square, BUCKETS)
        for k in range(FACTORS):
            slope[:BUCKETS, 1 + k] += (np.bincount(x.bucket, at * vectors[row, k], BUCKETS)
                                       - squares * table[:BUCKETS, 1 + k])
        slope[BUCKETS:, 0] += pull @ x.statistics
        slope[BUCKETS:, 1:] += (x.statistics.T @ (pull[:, None] * vectors)
                                - (pull @ x.statistics ** 2)[:, None] * table[BUCKETS:, 1:])
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        table -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> FactorMachine:
    """Train on the whole texts of at most `documents` labelled rows (`labelled_sample`).

    `labels` holds doc_id and quality. Without both classes every text scores 0.5. A
    text of any length reaches the driver as at most BUCKETS inputs.
    """
    names = ["bucket", "share", "square", "statistics"]

    def text_inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in scan.text_slices(batch["text"]):
                x = merged(inputs(data, offsets))
                parts = [np.split(getattr(x, name), x.first[1:-1]) for name in names[:3]] + [x.statistics]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch["doc_id"][low:high], "quality": batch["quality"][low:high].cast(pa.int32())}
                    | {name: pa.array([p.tobytes() for p in part], pa.binary()) for name, part in zip(names, parts)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = (labelled_sample(docs, labels, documents)
             .mapInArrow(text_inputs, f"doc_id {kind}, quality int, " + ", ".join(f"{n} binary" for n in names))
             .orderBy("doc_id").toArrow())
    good = np.array(found["quality"].to_pylist(), int) == 1
    if good.all() or not good.any():
        return FactorMachine(np.zeros((BUCKETS + STATISTICS, FACTORS + 1)))
    bucket, share, square, numbers = (
        [np.frombuffer(x, np.int32 if name == "bucket" else float) for x in found[name].to_pylist()] for name in names)
    return train(Inputs(np.concatenate(bucket), np.concatenate(share), np.concatenate(square),
                        np.r_[0, np.cumsum([len(b) for b in bucket])], np.stack(numbers)), good)


def score_documents(docs: DataFrame, model: FactorMachine, least_score: float = LEAST_SCORE) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from `least_score`) for every whole
    text, one row per input row. A null text is scored as an empty one."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in scan.text_slices(batch["text"]):
                found = model.score(inputs(data, offsets))
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][low:high], "score": found,
                                                  "predicted": (found >= least_score).astype(np.int32)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def held_out(doc_id: str) -> Column:
    """A fixed quarter of all ids, never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; the model sees no label of held-out ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scores = score_documents(docs, fit_quality_model(docs, labels.where(~held_out("doc_id"))))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
