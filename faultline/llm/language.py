"""The language of texts by known words, then by shorter and shorter parts of unknown ones.

For every language the model holds the log frequency of words and of character
sequences of 4 down to 1 characters. A word seen in training scores by its own
frequency. An unseen word scores by its longest sequences of which any is known, at
their mean. The sums over a text give its most likely language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import textscan as scan

WORD = 0  # size under which whole words are filed
SIZES = (4, 3, 2, 1)
TRAINING_DOCUMENTS = 4000
UNKNOWN = "und"
SMOOTHING = 0.1

# Words are runs of letters; every byte of a character beyond ASCII counts as one.
_SEPARATOR = np.ones(256, bool)
_SEPARATOR[list(range(65, 91)) + list(range(97, 123)) + list(range(128, 256))] = False
_FIRST, _LAST = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)


def character_sequences(data: np.ndarray, start: np.ndarray, end: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` characters in the words [start, end), and the
    index of each one's word. Runs at a word's edges differ from those inside."""
    characters = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]
    first, last = np.searchsorted(characters, start), np.searchsorted(characters, end)
    runs = np.maximum(0, last - first - size + 1)
    word = np.repeat(np.arange(len(start)), runs)
    at = np.arange(len(word)) - np.repeat(np.cumsum(runs) - runs, runs) + first[word]
    found = scan.range_hashes(data, characters[at], characters[at + size])
    found ^= np.where(at == first[word], _FIRST, np.uint64(0))
    return found ^ np.where(at + size == last[word], _LAST, np.uint64(0)), word


@dataclass
class LanguageModel:
    """Log frequencies by size: sorted hashes, and one column of scores per language."""

    languages: list[str]
    prior: np.ndarray
    known: dict[int, tuple[np.ndarray, np.ndarray]]

    def _look_up(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, scores = self.known[size]
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        hit = keys[at] == hashes
        return hit, scores[at[hit]]

    def word_scores(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Score of every word in every language."""
        table = np.zeros((len(hashes), len(self.languages)))
        hit, scores = self._look_up(WORD, hashes)
        table[hit] = scores
        unseen = np.flatnonzero(~hit)
        for size in SIZES:
            found, word = character_sequences(data, start[unseen], end[unseen], size)
            hit, scores = self._look_up(size, found)
            count = np.bincount(word[hit], minlength=len(unseen))
            scored = count > 0
            for k in range(len(self.languages)):
                total = np.bincount(word[hit], scores[:, k], len(unseen))
                table[unseen[scored], k] = total[scored] / count[scored]
            unseen = unseen[~scored]
        return table

    def detect(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and probability of the most likely language of every lower-case text."""
        words = scan.Spans(data, offsets, _SEPARATOR)
        hashes, one, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        table = self.word_scores(data, words.start[one], words.end[one], hashes)
        total = np.stack([np.bincount(words.row, table[which, k], len(offsets) - 1)
                          for k in range(len(self.languages))], 1) + self.prior
        best = total.argmax(1)
        return best, 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(texts, ""))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has each word and character sequence, batch by batch."""
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for low, high, data, offsets in scan.text_slices(_lower(batch["text"])):
            words = scan.Spans(data, offsets, _SEPARATOR)
            hashes = words.hashes()
            language = languages.indices.to_numpy(zero_copy_only=False)[low:high][words.row]
            for code in np.unique(language):
                own = np.flatnonzero(language == code)
                found, one, times = np.unique(hashes[own], return_index=True, return_counts=True)
                parts = [(WORD, found, times)]
                for size in SIZES:
                    runs, word = character_sequences(data, words.start[own[one]], words.end[own[one]], size)
                    keys, which = np.unique(runs, return_inverse=True)
                    parts.append((size, keys, np.bincount(which, times[word], len(keys)).astype(np.int64)))
                for size, keys, times in parts:
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.repeat(languages.dictionary[int(code)], len(keys)),
                        "size": pa.repeat(pa.scalar(size, pa.int32()), len(keys)),
                        "hash": keys.view(np.int64), "n": times.astype(np.int64)})


def fit_language_model(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from the whole texts of about `documents` rows of each `lang`, or all there are.

    The rows are chosen by a hash of their text, so equal texts stand or fall together.
    Rows without a lang or text are left out. Counting runs on the executors; only the
    distinct words and sequences of this bounded sample reach the driver."""
    docs = docs.where("lang is not null and text is not null").select("lang", "text")
    rows = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(rows)
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, documents / rows[lang]).otherwise(share)
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    counts = (sample.mapInArrow(_count, "lang string, size int, hash long, n long")
              .groupBy("size", "hash", "lang").agg(F.sum("n").alias("n")).toArrow())
    code = np.searchsorted(languages, counts["lang"].to_numpy()) if languages else np.zeros(0, int)
    size, keys, n = (counts[c].to_numpy() for c in ("size", "hash", "n"))
    known = {}
    for k in (WORD, *SIZES):
        own = size == k
        found, row = np.unique(keys[own].view(np.uint64), return_inverse=True)
        table = np.full((len(found), len(languages)), SMOOTHING)
        np.add.at(table, (row, code[own]), n[own])
        known[k] = (found, np.log(table / table.sum(0)).astype(np.float32))
    total = np.array([rows[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(total / total.sum()), known)


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every whole text, one row per input row.

    The score is the language's probability among those the model knows. A text that is
    null or has no letter, and any text when nothing was learnt, is `und` with score 0.
    Other columns are ignored."""
    names = pa.array([*model.languages, UNKNOWN])
    learnt = all(len(keys) for keys, _ in model.known.values())

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in scan.text_slices(_lower(batch["text"])):
                letters = batch["letters"][low:high].to_numpy(zero_copy_only=False) & learnt
                best, score = model.detect(data, offsets) if learnt else (np.zeros(high - low, int),) * 2
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][low:high],
                    "lang_pred": names.take(pa.array(np.where(letters, best, len(names) - 1))),
                    "score": np.where(letters, score, 0.0)})

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(
        detect, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: str) -> Column:
    """A fixed third of all ids, never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the others' labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = detect_languages(docs, fit_language_model(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
