"""Remove passages that already occurred: exact substring deduplication.

A byte goes when a 100-byte string that covers it also starts earlier in the
corpus, in (doc_id, position) order:

1. Every 100-byte window is keyed by the least hash among its 32-byte strings.
   Equal windows have equal keys, and neighbouring windows mostly share one, so
   a text becomes a few segments, each holding all windows of one key. Segments
   that are equal to an earlier one are repeats, which a task
   marks among its own before anything is shuffled; a key that only one segment
   has is unique and dropped.
2. Segments that share a key but differ may still share windows. They are
   gathered by key, joined into one text, and its suffixes are sorted in two
   stages: only suffixes smaller than their successors are sorted directly, the
   rest follow by scanning the buckets of first bytes. Neighbours in that order
   with a common prefix of 100 bytes are equal windows; all but the first are
   repeats.
3. A key whose segments are too large to be sorted together is dealt out by
   window instead: equal windows meet by two hashes of their bytes, in order of
   place, so only the row before has to be known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import textscan as scan
from faultline.llm.grouping import whole_groups
from faultline.session import materialize

WINDOW = 100
SEED = 32
SORTED_BYTES = 1 << 20


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest of every `width` successive values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[:-rest], values[rest:]) if rest else values


def segments(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Cut the rows of a slice into segments of windows with one key.

    Returns for each segment its row, start and end (bytes in the row), key, a
    hash of its bytes, and whether its key string occurs in it more than once
    (only then can it repeat a window by itself).
    """
    empty = {k: np.zeros(0, np.int64) for k in ("row", "start", "end", "key", "content", "inner")}
    if len(data) < WINDOW:
        return empty
    at = np.arange(len(data) - SEED + 1)
    seeds = scan.range_hashes(data, at, at + SEED)
    span = WINDOW - SEED + 1
    keys = _sliding(seeds, span, np.minimum)
    row = np.searchsorted(offsets, np.arange(len(keys)), "right") - 1
    inside = np.arange(len(keys)) + WINDOW <= offsets[row + 1]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
    start = np.flatnonzero(first)
    if not len(start):
        return empty
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    stop = np.flatnonzero(last)
    # places whose string is the key of some window around them
    shown = np.concatenate([np.zeros(span - 1, np.uint64), keys, np.zeros(span - 1, np.uint64)])
    places = np.flatnonzero(_sliding(shown, span, np.maximum) == seeds)
    now, until = np.searchsorted(places, start), np.searchsorted(places, stop + span)
    times = np.zeros(len(start), np.int64)
    active = np.flatnonzero(now < until)
    while len(active):
        times[active] += seeds[places[now[active]]] == keys[start[active]]
        now[active] += 1
        active = active[(now[active] < until[active]) & (times[active] < 2)]
    end = stop + WINDOW
    row = row[start]
    return {"row": row, "start": start - offsets[row], "end": end - offsets[row], "key": keys[start].view(np.int64),
            "content": scan.range_hashes(data, start, end).view(np.int64), "inner": times > 1}


def _word_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one big-endian number."""
    padded = np.concatenate([text, np.zeros(WINDOW + 16, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        padded = padded[:-width] << np.uint64(8 * width) | padded[width:]
    return padded


def suffix_order(text: np.ndarray, depth: int = WINDOW) -> np.ndarray:
    """Starts of all suffixes in the order of their first `depth` bytes at least."""
    n = len(text)
    words = _word_at(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    to = np.searchsorted(change, np.arange(n))
    smaller = np.zeros(n, bool)  # than the suffix one byte on
    known = to < len(change)
    smaller[known] = text[change[to[known]]] < text[change[to[known]] + 1]

    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(words[direct], kind="stable")]
    tie = np.zeros(len(direct), bool)
    group = np.zeros(len(direct), np.int64)
    for k in range(0, depth, 8):
        if k:
            at = np.flatnonzero(tie)
            if not len(at):
                break
            part = direct[at]
            part = part[np.lexsort((words[part + k], group[at]))]
            direct[at] = part
        new = np.ones(len(direct), bool)
        new[1:] = words[direct[1:] + k] != words[direct[:-1] + k]
        if k:
            new[1:] |= group[1:] != group[:-1]
        group = np.cumsum(new)
        tie = ~new
        tie[:-1] |= ~new[1:]

    ends = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n and not smaller[-1]:
        waiting[text[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        induced = []
        queue = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(queue):  # suffixes that repeat this byte follow from the ones just placed
            induced.append(queue)
            before = queue[queue > 0] - 1
            queue = before[(text[before] == byte) & ~smaller[before]]
        bucket = np.concatenate([*induced, direct[ends[byte]:ends[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > byte) & ~smaller[before]]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            cuts = np.flatnonzero(np.diff(text[before])) + 1
            for part in np.split(before, cuts):
                waiting[text[part[0]]].append(part)
    return np.concatenate(order).astype(np.int64)


def repeated_windows(parts: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of `parts` that occur earlier among them: part and place in it.

    `doc` and `start` say where each part begins.
    """
    text = np.frombuffer(b"\xff".join(parts) + b"\xff", np.uint8)  # this byte is never part of UTF-8
    size = np.array([len(p) for p in parts])
    begin = np.cumsum(size + 1) - size - 1
    order = suffix_order(text)
    part = np.searchsorted(begin, order, "right") - 1
    whole = order + WINDOW <= begin[part] + size[part]
    order, part = order[whole], part[whole]
    words = _word_at(text)
    same = np.arange(len(order) - 1)  # neighbours whose common prefix still grows
    for k in [*range(0, WINDOW - 8, 8), WINDOW - 8]:
        same = same[words[order[same] + k] == words[order[same + 1] + k]]
    new = np.ones(len(order), bool)
    new[same + 1] = False
    group = np.cumsum(new)
    place = order - begin[part]
    by = np.lexsort((start[part] + place, doc[part], group))
    later = by[1:][group[by][1:] == group[by][:-1]]
    return part[later], place[later]


def _spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping and touching ranges of each document."""
    if not len(doc):
        return doc, start, end
    by = np.lexsort((start, doc))
    doc, start, end = doc[by], start[by], end[by]
    new = np.r_[True, doc[1:] != doc[:-1]]
    rank = np.cumsum(new)
    reach = np.maximum.accumulate(end + rank * (1 << 40)) - rank * (1 << 40)
    new[1:] |= start[1:] > reach[:-1]
    at = np.flatnonzero(new)
    return doc[at], start[at], reach[np.r_[at[1:], len(doc)] - 1]


def _found(kind: str) -> str:
    return f"doc_id {kind}, start long, end long, key long, content long, inner boolean, repeated boolean"


def _cut(docs: DataFrame, kind: str) -> DataFrame:
    """Segments of all texts; those equal to an earlier one in the same batch are already marked."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for low, _, data, offsets in scan.text_slices(batch["text"]):
                part = segments(data, offsets)
                part["row"] = part["row"] + low
                found.append(part)
            if not found:
                continue
            s = {k: np.concatenate([f[k] for f in found]) for k in found[0]}
            doc = batch["doc_id"].to_numpy()[s["row"]]
            by = np.lexsort((s["start"], doc, s["content"]))
            repeated = np.zeros(len(by), bool)
            repeated[by[1:]] = s["content"][by][1:] == s["content"][by][:-1]
            again = _spans(doc[repeated], s["start"][repeated], s["end"][repeated])
            first = ~repeated
            blank = np.zeros(len(again[0]), np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": np.r_[doc[first], again[0]], "start": np.r_[s["start"][first], again[1]],
                "end": np.r_[s["end"][first], again[2]],
                "key": np.r_[s["key"][first], scan.mix((again[0] * 31 + again[1]).view(np.uint64)).view(np.int64)],
                "content": np.r_[s["content"][first], blank],
                "inner": np.r_[s["inner"][first].astype(bool), blank.astype(bool)],
                "repeated": np.r_[np.zeros(first.sum(), bool), ~blank.astype(bool)]})

    return docs.mapInArrow(cut, _found(kind))


def _compare(cut: DataFrame, kind: str) -> DataFrame:
    """Repeated segments, and the segments whose windows must be compared."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows come sorted by key, content and place. Of the last key, which can go on in the next batch, the first
        # segment and the latest different one are held; `done` of them are given out already
        held, done = None, 0
        for batch in chain(batches, [None]):
            table = [t for t in (held, batch and pa.Table.from_batches([batch])) if t]
            if not table:
                continue
            table = pa.concat_tables(table).combine_chunks()
            key, content = table["key"].to_numpy(), table["content"].to_numpy()
            given = table["repeated"].to_numpy()
            new_key = np.r_[True, key[1:] != key[:-1]]
            again = np.r_[False, (key[1:] == key[:-1]) & (content[1:] == content[:-1]) & ~given[1:] & ~given[:-1]]
            first = ~again & ~given
            kinds = np.add.reduceat(first, np.flatnonzero(new_key), dtype=np.int64)[np.cumsum(new_key) - 1]
            keep = again | given | first & ((kinds > 1) | table["inner"].to_numpy())
            keep[:done] = False
            held, done = None, 0
            last = np.flatnonzero(first & (key == key[-1]))
            if batch is not None and len(last) == 1:  # not known yet whether another one follows
                keep[last] = False
                held = table.take(last)
            elif batch is not None and len(last):
                held, done = table.take(last[[0, -1]]), 2
            table = table.set_column(table.schema.get_field_index("repeated"), "repeated", pa.array(again | given))
            yield from table.filter(pa.array(keep)).combine_chunks().to_batches()

    return (cut.repartition("key").sortWithinPartitions("key", "content", "doc_id", "start")
            .mapInArrow(compare, _found(kind)))


def _sorted_repeats(texts: DataFrame, kind: str) -> DataFrame:
    """Ranges of repeated windows among segments (key, doc_id, start, bytes) and
    single windows (key and half are their hashes; bytes is null). Rows with an end
    are known repeats."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats: list[pa.RecordBatch] = []

        def without_windows() -> Iterator[pa.RecordBatch]:
            last = np.zeros((2, 0), np.int64)
            for batch in batches:
                single = pc.is_null(batch["bytes"])
                repeats.append(batch.filter(pc.is_valid(batch["end"])).select(["doc_id", "start", "end"]))
                windows = batch.filter(pc.and_(single, pc.is_null(batch["end"])))
                if len(windows):
                    names = np.c_[last, [windows["key"].to_numpy(), windows["half"].to_numpy()]]
                    same = (names[:, 1:] == names[:, :-1]).all(0)
                    same = same if last.size else np.r_[False, same]
                    last = names[:, -1:]
                    doc, start = windows["doc_id"].to_numpy()[same], windows["start"].to_numpy()[same]
                    repeats.append(ranges(doc, start))
                yield batch.filter(pc.invert(single))

        waiting, size = [], 0
        for group in whole_groups(without_windows(), ["key"], 1):
            yield from repeats
            repeats.clear()
            waiting.append(group)
            size += group["bytes"].nbytes
            if size > SORTED_BYTES:
                yield judge(pa.concat_tables(waiting))
                waiting, size = [], 0
        yield from repeats
        if waiting:
            yield judge(pa.concat_tables(waiting))

    def ranges(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
        doc, low, high = _spans(doc, start, start + WINDOW)
        return pa.RecordBatch.from_pydict({"doc_id": doc, "start": low, "end": high})

    def judge(table: pa.Table) -> pa.RecordBatch:
        doc, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
        part, place = repeated_windows(table["bytes"].to_pylist(), doc, start)
        return ranges(doc[part], start[part] + place)

    return (texts.repartition("key", "half").sortWithinPartitions("key", "half", "doc_id", "start")
            .mapInArrow(compare, f"doc_id {kind}, start long, end long"))


def remove_repeats(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Drop every byte of `text` that a repeated 100-byte string covers.

    Needs an integer `doc_id` and `text`; a null text is empty. One row per input
    row: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes that are
    left. With `keep_text` the row has the columns of `docs` instead, and `text`
    holds these bytes (a character cut in two is dropped). Repeated rows of one id count as one document. A row without an id
    stays as it is.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = docs.columns
    rest = [F.struct(*[c for c in columns if c not in ("doc_id", "text")]).alias("rest")] if keep_text else []
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *rest)
    found = materialize(_compare(_cut(docs.select("doc_id", "text").where("doc_id is not null"), kind), kind))
    compared = found.where("not repeated")
    large = (compared.groupBy("key").agg(F.sum(F.col("end") - F.col("start")).alias("size"))
             .where(F.col("size") > SORTED_BYTES).select("key", F.lit(True).alias("large")))
    pieces = (compared.join(large, "key", "left").groupBy("doc_id")
              .agg(F.collect_list(F.struct("key", "start", "end", "large")).alias("pieces")))

    def windows(pieces: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
        """Different windows of the pieces at their first places, and the ranges of all others."""
        found = []
        for doc, start, text in pieces:
            data = np.frombuffer(text, np.uint8)
            at = np.arange(len(data) - WINDOW + 1)
            found.append([scan.range_hashes(data, at, at + WINDOW).view(np.int64),
                          scan.range_hashes(data, at, at + WINDOW // 2).view(np.int64),
                          np.full(len(at), doc, np.int64), start + at])
        key, half, doc, start = np.concatenate(found, axis=1)
        by = np.lexsort((start, doc, half, key))
        key, half, doc, start = key[by], half[by], doc[by], start[by]
        again = np.r_[False, (key[1:] == key[:-1]) & (half[1:] == half[:-1])]
        first = ~again
        yield rows(key[first], half[first], doc[first], start[first], pa.nulls(first.sum(), pa.int64()))
        doc, low, high = _spans(doc[again], start[again], start[again] + WINDOW)
        key = scan.mix((doc * 31 + low).view(np.uint64)).view(np.int64)
        yield rows(key, np.zeros(len(doc), np.int64), doc, low, high)

    def rows(key: np.ndarray, half: np.ndarray, doc: np.ndarray, start: np.ndarray, end: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": key, "half": half, "doc_id": doc, "start": start, "end": end,
                                           "bytes": pa.nulls(len(key), pa.binary())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"key": [], "half": [], "doc_id": [], "start": [], "end": [], "bytes": []}
            large = []
            for doc, text, parts in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "pieces"))):
                text = text.encode() if parts else b""
                for p in parts or []:
                    if p["large"]:
                        large.append((doc, p["start"], text[p["start"]:p["end"]]))
                        continue
                    out["half"].append(None)
                    out["end"].append(None)
                    out["key"].append(p["key"])
                    out["doc_id"].append(doc)
                    out["start"].append(p["start"])
                    out["bytes"].append(text[p["start"]:p["end"]])
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.binary() if k == "bytes" else pa.int64())
                                              for k, v in out.items()})
            if large:
                yield from windows(large)

    # both joins of the texts are left joins on doc_id over all columns, so that they share one shuffle
    texts = docs.join(pieces, "doc_id", "left").mapInArrow(
        read, "key long, half long, doc_id long, start long, end long, bytes binary")
    repeats = found.where("repeated").select("doc_id", "start", "end").unionByName(_sorted_repeats(texts, "long"))
    marked = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                text, left, at, n = text.as_py().encode(), [], 0, 0
                for low, high in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                    if low > at or not n:
                        left.append(text[at:low])
                        n += 1
                    at = max(at, high)
                left = b"".join([*left, text[at:]])
                rows.append((left.decode(errors="ignore"),) if keep_text else (
                    len(text), len(text) - len(left), n, hashlib.sha256(left).hexdigest()))
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64() if k.startswith("n_") else pa.string())
                                    for k, c in zip(names, columns)), *(batch[k] for k in kept)],
                ["doc_id", *names, *kept])

    names = ["text"] if keep_text else ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    kept = ["rest"] if keep_text else []
    schema = ", ".join([f"doc_id {kind}", *(f"{n} {'long' if n.startswith('n_') else 'string'}" for n in names)])
    if keep_text:
        schema += f", rest {docs.schema['rest'].dataType.simpleString()}"
    result = docs.join(marked, "doc_id", "left").mapInArrow(remove, schema)
    return result.select("doc_id", "text", "rest.*").select(columns) if keep_text else result


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document when repeated passages are removed."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
