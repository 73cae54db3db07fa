"""Quality rules: keep documents whose lines are mostly content.

A linear-chain conditional random field labels every line of a text as content
or boilerplate from character statistics of the line and from its neighbours;
Viterbi decoding finds the best label sequence, and the share of the text's
bytes in content lines decides whether the document stays. Two base rules
(very short texts, texts made of repeated word runs) reject documents before
that.

Labels exist per document only. Training maximises the probability that every
line of a good document is content and that not every line of a bad one is, so
no line needs a label of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import textscan as scan

TRAINING_DOCUMENTS = 600
TRAINING_LINES = 64  # longer chains are cut for training
LEAST_CONTENT = 0.7
FEATURES = ["one", "symbols", "capitals", "exclamations", "digits", "marks", "short", "repeated", "long_words"]


def _lookup(*groups: bytes | range) -> np.ndarray:
    """Byte table counting members of several groups at once, 32 bits for each."""
    table = np.zeros(256, np.int64)
    for k, group in enumerate(groups):
        table[list(group)] += 1 << (32 * k)
    return table


SYMBOLS = b"#*$%&|<>"
_TABLES = [_lookup(SYMBOLS, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _lookup(b"abcdefghijklmnopqrstuvwxyz", b"!"),
           _lookup(b"0123456789", b".,;:?")]
_CHARACTER = np.ones(256, np.int64)  # code points in words: neither white space nor a continuation byte
_CHARACTER[0x80:0xC0] = 0
_CHARACTER[scan.WHITESPACE] = 0
_CHARACTER[list(SYMBOLS)] += 1 << 32


def _counts(data: np.ndarray, table: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(table[data], out=total[1:])
    n = total[end] - total[start]
    return n & 0xFFFFFFFF, n >> 32


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: is it equal to an earlier one, and does it occur twice at least."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, several = np.zeros((2, len(keys)), bool)
    earlier[order[1:]] = same
    several[order[1:]] |= same
    several[order[:-1]] |= same
    return earlier, several


@dataclass
class TextStatistics:
    """Base counts of each row, and features of each line that has a word."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    features: np.ndarray
    line_bytes: np.ndarray
    line_row: np.ndarray


def statistics(data: np.ndarray, offsets: np.ndarray) -> TextStatistics:
    rows = len(offsets) - 1
    words = scan.words(data, offsets)
    hashes = words.hashes()
    word_chars, n_symbols = _counts(data, _CHARACTER, offsets[:-1], offsets[1:])

    windows, first = scan.window_hashes(words, hashes, 3)
    _, several = _repeats(windows + words.row[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    repeated = np.zeros(len(hashes), bool)
    for k in range(3):
        repeated[first[several] + k] = True

    lines = scan.lines(data, offsets)
    from_word, to_word = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
    full = to_word > from_word
    start, end, row = lines.start[full], lines.end[full], lines.row[full]
    n = (to_word - from_word)[full]
    earlier, copied = _repeats(scan.range_hashes(data, start, end)
                               + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    size = end - start
    symbols, capitals = _counts(data, _TABLES[0], start, end)
    small, exclamations = _counts(data, _TABLES[1], start, end)
    digits, marks = _counts(data, _TABLES[2], start, end)
    features = np.stack([
        np.ones(len(n)), np.minimum(1, 8 * symbols / size), capitals / np.maximum(1, capitals + small),
        np.minimum(1, 8 * exclamations / size), digits / size, np.minimum(1, 8 * marks / size),
        1 / n, copied.astype(float), np.minimum(1, size / n / 20)], 1)
    return TextStatistics(words.count, word_chars, n_symbols, np.bincount(row[earlier], minlength=rows),
                          np.bincount(words.row[repeated], minlength=rows), features, size, row)


@dataclass
class LineModel:
    """Weights of the boilerplate label by feature, and of a change of label."""

    weights: np.ndarray
    change: np.ndarray  # content -> boilerplate, boilerplate -> content

    def _sequences(self, score: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Lines by position: order of rows from most to fewest lines, and how many have each position."""
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else np.zeros(0, int)
        count = np.diff(np.r_[first, len(row)])
        order = np.argsort(-count, kind="stable")
        return first[order], count[order], row[first[order]], score

    def content(self, features: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Viterbi decoding of every text's lines at once: True for content."""
        first, count, _, score = self._sequences(features @ self.weights, row)
        label = np.ones(len(row), bool)
        if not len(row):
            return label
        into = np.zeros((len(row), 2), bool)  # best previous label, for label content and boilerplate
        best = np.stack([np.zeros(len(first)), score[first]], 1)
        active = len(first)
        ends = np.zeros((len(first), 2))
        for k in range(1, int(count[0]) + 1):
            still = int(np.searchsorted(-count, -k, "left"))  # rows with more than k lines
            ends[still:active] = best[still:active]
            active = still
            at, before = first[:active] + k, best[:active]
            to_content = before[:, 1] + self.change[1] > before[:, 0]
            to_other = before[:, 1] > before[:, 0] + self.change[0]
            into[at, 0], into[at, 1] = to_content, to_other
            best = np.stack([np.maximum(before[:, 0], before[:, 1] + self.change[1]),
                             np.maximum(before[:, 1], before[:, 0] + self.change[0]) + score[at]], 1)
        now = ends[:, 1] > ends[:, 0]
        for k in range(int(count[0]) - 1, -1, -1):
            active = int(np.searchsorted(-count, -k, "left"))
            at = first[:active] + k
            label[at] = ~now[:active]
            now[:active] = into[at, now[:active].astype(int)]
        return label


def train(features: np.ndarray, row: np.ndarray, good: np.ndarray, steps: int = 150, rate: float = 0.1) -> LineModel:
    """Fit the field to document labels: `good[r]` for the text whose lines have row r.

    Gradient ascent on log P(all lines content) for good texts and on
    log(1 - P(all lines content)) for the others, with forward-backward sums. All
    lines count, but a text's chain is cut after every TRAINING_LINES, so long texts
    add little time; the labels on both sides of a cut are taken as independent.
    """
    started = np.r_[True, row[1:] != row[:-1]]
    position = np.arange(len(row)) - np.flatnonzero(started)[np.cumsum(started) - 1]
    first = np.flatnonzero(position % TRAINING_LINES == 0)  # of every chain
    count = np.diff(np.r_[first, len(row)])
    text = (np.cumsum(started) - 1)[first]
    most = int(count.max())
    there = np.arange(most)[None, :] < count[:, None]
    at = np.where(there, first[:, None] + np.arange(most), 0)
    x = features[at] * there[..., None]
    good = good[row[started]]
    share = np.where(good, 1 / max(1, good.sum()), 1 / max(1, (~good).sum()))  # both classes weigh the same
    theta, m, v = np.zeros((3, features.shape[1] + 2))
    for step in range(1, steps + 1):
        score, move = x @ theta[:-2], np.array([[0, theta[-2]], [theta[-1], 0]])
        forward = np.zeros((most, len(count), 2))
        forward[0, :, 1] = score[:, 0]
        for k in range(1, most):
            new = np.logaddexp(forward[k - 1, :, :1] + move[0], forward[k - 1, :, 1:] + move[1])
            new[:, 1] += score[:, k]
            forward[k] = np.where(there[:, k, None], new, forward[k - 1])
        total = np.logaddexp(forward[-1, :, 0], forward[-1, :, 1])
        back = np.zeros((len(count), 2))
        other = np.zeros((len(count), most))
        moves = np.zeros((len(count), 2))
        for k in range(most - 1, -1, -1):
            other[:, k] = np.exp(forward[k, :, 1] + back[:, 1] - total) * there[:, k]
            if k:
                step_to = back + np.stack([np.zeros(len(count)), score[:, k]], 1)
                moves += np.stack([np.exp(forward[k - 1, :, 0] + move[0, 1] + step_to[:, 1] - total),
                                   np.exp(forward[k - 1, :, 1] + move[1, 0] + step_to[:, 0] - total)],
                                  1) * there[:, k, None]
                back = np.where(there[:, k, None], np.logaddexp(move[:, 0] + step_to[:, :1],
                                                                move[:, 1] + step_to[:, 1:]), back)
        # probability that every line of a text is content
        clean = np.exp(np.minimum(-np.bincount(text, total), -1e-9))
        pull = (share * np.where(good, -1, np.minimum(clean / (1 - clean), 1e6)))[text]
        slope = np.r_[np.einsum("r,rk,rkf->f", pull, other, x), pull @ moves] - 1e-3 * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        theta += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    return LineModel(theta[:-2], theta[-2:])


def labelled_sample(docs: DataFrame, labels: DataFrame, documents: int) -> DataFrame:
    """(doc_id, text, quality) of at most `documents` labelled rows, half of each class
    where there are enough, chosen by a hash of their id."""
    labels = labels.where("quality is not null").select("doc_id", "quality")
    sample = [labels.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id")).limit(documents // 2) for q in (0, 1)]
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample[0].unionAll(sample[1])), "doc_id")


def fit_line_model(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Train on the whole texts of at most `documents` labelled rows (`labelled_sample`).

    Without both kinds of labels every line counts as content, and only the base
    rules reject anything.
    """
    def line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in scan.text_slices(batch["text"]):
                found = statistics(data, offsets)
                ends = np.searchsorted(found.line_row, np.arange(1, high - low))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][low:high], "quality": batch["quality"][low:high].cast(pa.int32()),
                    "lines": pa.array([x.tobytes() for x in np.split(found.features, ends)], pa.binary())})

    sample = labelled_sample(docs, labels, documents)
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = sample.mapInArrow(line_features, f"doc_id {kind}, quality int, lines binary").orderBy("doc_id").toArrow()
    features = [np.frombuffer(x).reshape(-1, len(FEATURES)) for x in found["lines"].to_pylist()]
    row = np.repeat(np.arange(len(features)), [len(x) for x in features])
    good = np.array(found["quality"].to_pylist(), int) == 1
    if not len(row) or good[row].all() or not good[row].any():
        return LineModel(np.r_[-1.0, np.zeros(len(FEATURES) - 1)], np.zeros(2))
    return train(np.concatenate(features), row, good)


def _verdicts(texts: pa.Array, model: LineModel, least_content: float) -> Iterator[tuple[int, int, dict]]:
    """Row range, and counts and verdict of each row, slice by slice."""
    for low, high, data, offsets in scan.text_slices(texts):
        s = statistics(data, offsets)
        content = model.content(s.features, s.line_row)
        size = np.bincount(s.line_row, s.line_bytes, high - low)
        share = np.bincount(s.line_row, s.line_bytes * content, high - low) / np.maximum(1, size)
        failed = (s.n_words < 50) | (100 * s.n_repeat_words > 50 * s.n_words)
        yield low, high, {"n_words": s.n_words, "word_chars": s.word_chars, "n_symbols": s.n_symbols,
                          "n_dup_lines": s.n_dup_lines, "n_repeat_words": s.n_repeat_words, "base_failed": failed,
                          "kept": ~failed & (share >= least_content), "content_share": share}


def label_documents(docs: DataFrame, model: LineModel, least_content: float = LEAST_CONTENT) -> DataFrame:
    """Base counts, content share and verdict for every whole text.

    One row per input row; a null or blank text has no words and fails the base
    rules. `kept` is false when `base_failed`, else content lines must hold
    `least_content` of the text's bytes in lines with words.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, found in _verdicts(batch["text"], model, least_content):
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][low:high]} | found)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(label, f"""doc_id {kind}, n_words long, word_chars long,
        n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean,
        content_share double""")


def content_documents(docs: DataFrame, model: LineModel, least_content: float = LEAST_CONTENT) -> DataFrame:
    """The rows of `docs`, with all their columns, that `label_documents` keeps."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, found in _verdicts(batch["text"], model, least_content):
                yield batch.slice(low, high - low).filter(pa.array(found["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def labelled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the content verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return label_documents(docs, fit_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
