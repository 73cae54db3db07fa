"""Operators that judge each document by itself, on small texts with odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

import hashlib
import itertools
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from faultline.llm import line_labels, packing, prefix_bpe, quality_model, sanitise, token_files
from faultline.llm.encoding import vocabulary

CLEAN = "The river runs past the old mill, and nobody has crossed it since spring. "
ODD = [None, "", "  \n ", "a", "x" * 30_000, "İstanbul ΑΣ it's we'll 12½ y\x1cz", "<|endoftext|>b<|startoftext|>",
       "été naïve ß. 日本語 😀", "!!'s ''", "same line here\n" * 4, CLEAN * 3, CLEAN * 3]
SCHEMA = "doc_id long, text string, ids string, length string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(ODD)], SCHEMA)


def test_prefix_encoding_equals_the_library(docs):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in prefix_bpe.encode_documents(docs, path, keep_ids=True).collect():
        ids = library.encode(ODD[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_token_files_round_trip(spark, docs, tmp_path):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{tmp_path}/tokens", path)
    start = 0
    for r in token_files.read_token_files(spark, f"{tmp_path}/tokens", keep_ids=True).orderBy("doc_id").collect():
        ids = library.encode(ODD[r["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert (r["start"], r["ids"]) == (start, ids)
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_compressed_ids_allow_random_access():
    rng = np.random.default_rng(3)
    ids = rng.choice([5, 6, 7, 7, 7, 0], 9000).astype(np.uint32)
    ends = np.r_[np.sort(rng.choice(np.arange(1, 9000), 40, replace=False)), 9000]
    symbols, symbol_ends, rules = token_files.repair(ids, ends)
    assert len(symbols) < len(ids) / 2
    stored = (symbols, symbol_ends, rules, token_files.expansion_lengths(rules))
    block = token_files.BlockReader(*(x.astype(np.uint32).tobytes() for x in stored))
    parts = np.split(ids, ends[:-1])
    assert all((a == b).all() for a, b in zip(block.documents(), parts, strict=True))
    for _ in range(500):
        k = rng.integers(len(parts))
        low, high = np.sort(rng.integers(0, len(parts[k]) + 1, 2))
        assert (block.read(k, low, high) == parts[k][low:high]).all()


@pytest.mark.parametrize("seed", range(3))
def test_compression_ends_when_no_pair_is_frequent(seed):
    rng = np.random.default_rng(seed)
    ids = np.tile(rng.integers(0, 30 * (seed + 1), 400), 60)[rng.random(24_000) < 0.999].astype(np.uint32)
    symbols, ends, _ = token_files.repair(ids, np.array([100, len(ids)]))
    inside = np.setdiff1d(np.arange(len(symbols) - 1), ends - 1)
    times = np.unique(symbols[inside] << 32 | symbols[inside + 1], return_counts=True)[1]
    assert times.max() < token_files.LEAST_TIMES


def test_more_rules_than_twenty_bits_hold():
    ids = np.tile(np.random.default_rng(1).integers(0, 50_000, 1_200_000).astype(np.uint32), 17)
    symbols, ends, rules = token_files.repair(ids, np.array([len(ids)]))
    assert len(rules) > 1 << 20
    stored = (symbols, ends, rules, token_files.expansion_lengths(rules))
    block = token_files.BlockReader(*(x.astype(np.uint32).tobytes() for x in stored))
    assert (next(block.documents()) == ids).all()


def test_packing_is_gapless_and_tight(docs):
    pieces = packing.token_pieces(docs, vocabulary("word_bpe_49k.json"), capacity=64)
    rows = packing.pack(pieces, 64).orderBy("sequence_id", "offset").collect()
    assert {r["doc_id"] for r in rows} == set(range(len(ODD)))
    filled = {}
    for r in rows:
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64
    assert len(filled) <= sum(filled.values()) // 64 + 2


def test_two_smaller_documents_replace_the_smallest():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = 1, 1, 2  # 6 + 3 leaves a gap that 6 + 2 + 2 does not
    assert packing.best_two_fit(counts)[0] == ([6, 2, 2], 1)


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_line_counts_and_verdicts(spark, docs):
    good = [" ".join(f"{w}{i}" for w in CLEAN.split()) + "\n" + CLEAN * (1 + i % 3) for i in range(30)]
    bad = [t.upper().replace(" ", "*** $$ ") for t in good]
    table = spark.createDataFrame([(100 + i, t) for i, t in enumerate(good + bad)], "doc_id long, text string")
    labels = spark.createDataFrame([(100 + i, int(i < 30)) for i in range(60)], "doc_id long, quality int")
    model = line_labels.fit_line_model(table, labels)
    for r in line_labels.label_documents(docs, model).collect():
        assert tuple(r)[1:6] == _counts(ODD[r["doc_id"]])
    fresh = " ".join(f"{w}x{k}" for k in range(6) for w in CLEAN.split())
    mixed = spark.createDataFrame([(1, fresh), (2, fresh.upper().replace(" ", "*** $$ "))], "doc_id long, text string")
    assert {r[0]: r[1] for r in line_labels.label_documents(mixed, model).select("doc_id", "kept").collect()} == {
        1: True, 2: False}
    assert [r["doc_id"] for r in line_labels.content_documents(mixed, model).collect()] == [1]


def test_quality_scores_separate_held_out_texts(spark, docs):
    texts = [(i, " ".join(f"{w}{i}" for w in CLEAN.split()) * 3, 1) for i in range(80)]
    texts += [(1000 + i, t.replace(" ", "### "), 0) for i, t, _ in texts]
    table = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = quality_model.fit_quality_model(table.drop("quality"), table.where("doc_id % 2 = 0").drop("text"))
    scored = quality_model.score_documents(table, model).join(table, "doc_id").where("doc_id % 2 = 1")
    assert scored.where("predicted != quality").count() == 0
    odd = quality_model.score_documents(docs, model)
    assert odd.where("score between 0 and 1").count() == len(ODD)


def test_pair_sum_identity():
    rng = np.random.default_rng(1)
    model = quality_model.FactorMachine(rng.normal(size=(quality_model.BUCKETS + quality_model.STATISTICS, 5)))
    numbers = rng.random((1, quality_model.STATISTICS))
    x = quality_model.Inputs(np.array([3, 9]), np.array([0.5, 0.5]), np.array([0.25, 0.25]), np.array([0, 2]), numbers)
    rows = np.r_[model.table[[3, 9]], model.table[quality_model.BUCKETS:]]
    size = np.r_[0.5, 0.5, numbers[0]]
    pairs = sum(size[i] * size[j] * rows[i, 1:] @ rows[j, 1:] for i in range(len(size)) for j in range(i))
    assert np.isclose(model.sums(x)[0][0], size @ rows[:, 0] + pairs)


def test_merged_inputs_score_alike():
    rng = np.random.default_rng(2)
    model = quality_model.FactorMachine(rng.normal(size=(quality_model.BUCKETS + quality_model.STATISTICS, 5)))
    texts = ["", "one two one two one", "", "three three " * 50, ""]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    x = quality_model.inputs(data, np.r_[0, np.cumsum([len(t) for t in texts])])
    small = quality_model.merged(x)
    assert np.diff(small.first).tolist() == [0, 2, 0, 1, 0]
    assert np.allclose(model.score(small), model.score(x))


def test_a_text_of_many_lines_trains_quickly_and_counts():
    rng = np.random.default_rng(4)
    lines = np.r_[rng.integers(1, 9, 200), 50_000]
    row = np.repeat(np.arange(201), lines)
    good = np.arange(201) % 2 == 0
    features = np.c_[np.ones(len(row)), ~good[row] * (rng.random(len(row)) < 0.7)]
    began = time.process_time()
    model = line_labels.train(features, row, good)
    assert time.process_time() - began < 60
    content = model.content(features, row)
    assert (content == (features[:, 1] == 0)).mean() > 0.9 and content[row == 200].mean() > 0.99


def _most_likely(score, change):
    """Best label sequence of a few lines by trying all; True is content."""
    def value(labels):
        moves = sum(0 if a == b else change[0] if a else change[1] for a, b in zip(labels, labels[1:]))
        return moves + sum(s for s, content in zip(score, labels) if not content)
    return max(itertools.product([True, False], repeat=len(score)), key=value)


def test_viterbi_equals_brute_force():
    rng = np.random.default_rng(6)
    row = np.repeat(np.arange(60), rng.integers(1, 9, 60))
    model = line_labels.LineModel(np.array([1.0]), np.array([-0.7, -0.3]))
    score = rng.normal(size=len(row))
    got = model.content(score[:, None], row)
    for k in range(60):
        assert tuple(got[row == k]) == _most_likely(score[row == k], model.change)


def test_personal_data_spans_and_replacement(spark):
    text = "é mail a.b@x.org or 10.0.0.300, 10.0.0.3; card 4111 1111 1111 1111 call +1 (555) 010-9999."
    found = sanitise.sanitise(spark.createDataFrame([(1, text), (2, None), (3, "1 " * 9000)], "doc_id long, text string"))
    spans = {r["doc_id"]: [(s["kind"], text[s["start"]:s["end"]]) for s in r["spans"]] for r in found.collect()}
    assert spans == {1: [(0, "a.b@x.org"), (1, "10.0.0.3"), (2, "4111 1111 1111 1111"), (3, "+1 (555) 010-9999")],
                     2: [], 3: []}
    clean = found.where("doc_id = 1").select(sanitise.replaced_text(found["text"], found["spans"])).first()[0]
    assert clean == "é mail [email] or 10.0.0.300, [ip]; card [card] call [phone]."


def test_base_spans_equal_a_plain_search(spark):
    rng = random.Random(8)
    parts = ["a@b.c", "x.y@z-1.org.", "@", "é ", "1.2.3.4", "10.20.30.40.50", "256.1.1.1", "4111 1111-1111 1111",
             "4111111111111112", "+1 555 0100 22", "+49 (30) 1234567", "+1", " ", "\n", "word", "0" * 17, "-"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(150)]

    def luhn(digits):
        twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(t - 9 * (t > 9) for t in twice) % 10 == 0

    digits = lambda t: re.sub("[^0-9]", "", t)
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(digits(t)) <= 19 and luhn(digits(t))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(digits(t)) <= 15)]
    found = sanitise.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in found.collect():
        want = [(kind, *m.span()) for kind, (pattern, valid) in enumerate(rules)
                for m in re.finditer(pattern, texts[r["doc_id"]]) if valid(m.group())]
        assert [tuple(s)[:3] for s in r["base_spans"]] == want


def test_a_log_of_addresses_takes_seconds(spark):
    lines = [f"10.{i // 250 % 250}.{i % 250}.7 GET /é" for i in range(20_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines), "mine")], "doc_id long, text string, matches string")
    began = time.time()
    row = sanitise.sanitise(docs).first()
    assert time.time() - began < 60
    assert len(row["spans"]) == 20_000 and row["matches"] == "mine"
    kept = sanitise.without_personal_data(docs.selectExpr("*", "7 spans")).first()
    assert (kept["spans"], kept["text"][:9]) == (7, "[ip] GET ")
    last = row["spans"][-1]
    assert "\n".join(lines)[last["start"]:last["end"]] == last["value"] == lines[-1].split()[0]


def test_a_name_that_always_stands_by_an_address_is_protected(spark):
    rows = [(i, f"num{chr(97 + i)} word{chr(97 + i)} Quill q@x.org then{chr(97 + i)} more") for i in range(6)]
    rows += [(100 + i, f"plain words and more text {i}") for i in range(200)]
    found = sanitise.sanitise(spark.createDataFrame(rows, "doc_id long, text string"))
    terms = {r["doc_id"]: [s["value"] for s in r["spans"] if s["kind"] == 4] for r in found.collect()}
    assert all(terms[i] == ["Quill"] for i in range(6))
    assert not any(terms[100 + i] for i in range(200))


def test_one_contact_line_in_different_documents_is_evidence(spark):
    line = "please write to Quill q@x.org about this plain matter"
    rows = [(i, f"{line}\nnumber {i}") for i in range(6)]
    rows += [(50 + i, "Quill r@x.org\ncopied") for i in range(30)]
    rows += [(100 + i, f"please write about this plain matter to copied number {i}") for i in range(200)]
    found = sanitise.sanitise(spark.createDataFrame(rows, "doc_id long, text string"))
    terms = {r["doc_id"]: [s["value"] for s in r["spans"] if s["kind"] == 4] for r in found.collect()}
    assert all(terms[i] == ["Quill"] for i in range(6))  # thirty copies of another text count once
    assert not any(terms[i] for i in terms if i >= 6)


def test_terms_are_placed_at_whole_words_only(spark):
    rows = [(i, f"é Annual report {i} by Ann, a@x.org ANN") for i in range(6)]
    rows += [(100 + i, f"Annual report by number {i}") for i in range(200)]
    found = sanitise.sanitise(spark.createDataFrame(rows, "doc_id long, text string"))
    clean = found.where("doc_id = 3").select(sanitise.replaced_text(found["text"], found["spans"])).first()[0]
    assert clean == "é Annual report 3 by [term], [email] [term]"


def test_a_name_far_from_the_address_is_protected(spark):
    rest = "head of research, basel office, second floor on the left, open all day"
    rows = [(i, f"Maria Keller, {rest}, m@x.org\nnumber {i}") for i in range(4)]
    rows += [(10 + i, f"Number {i}: m@x.org, {rest}.\n\n{'all day ' * 40}\n\nThanks, MARIA KELLER") for i in range(4)]
    rows += [(100 + i, f"thanks, {rest}, number {i}") for i in range(200)]
    found = sanitise.sanitise(spark.createDataFrame(rows, "doc_id long, text string"))
    terms = {r["doc_id"]: [s["value"].lower() for s in r["spans"] if s["kind"] == 4] for r in found.collect()}
    assert all(terms[i] == (["maria", "keller"] if i < 100 else []) for i in terms)


@pytest.mark.parametrize("most", [pytest.param(50_000, id="few terms"), pytest.param(0, id="too many terms to send to all tasks")])
def test_revealing_terms_equal_plain_counting(spark, monkeypatch, most):
    monkeypatch.setattr(sanitise, "BROADCAST_ROWS", most)
    rng = random.Random(9)
    texts = []
    for n in range(400):  # made-up people: each address has a name that stands beside it most of the time
        who = rng.randrange(40)
        person = f"{'Name' + chr(97 + who % 26) * 3} p{who}@x.org" if who < 12 else rng.choice(["", "", "Nameaaa", "p1@x.org"])
        texts.append(f"{person} {' '.join('word' + chr(97 + rng.randrange(26)) for _ in range(rng.randrange(1, 6)))}")
    texts += [*texts[:50], *texts[:50], ""]
    holds = {t: (set(re.findall(r"p\d+@x.org", t)), {w.lower() for w in re.findall("[A-Za-z]{3,}", t)}) for t in texts}
    n_term, n_value, n_both = (Counter(x) for x in (
        (w for _, words in holds.values() for w in words), (v for values, _ in holds.values() for v in values),
        ((v, w) for values, words in holds.values() for v in values for w in words)))
    want = {(v, w) for (v, w), n in n_both.items() if n >= 3 and math.log(len(holds) * n / n_term[w] / n_value[v])
            >= sanitise.DISCLOSURE * math.log(len(holds) / n_value[v])}
    docs = sanitise.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = sanitise.revealing_terms(docs.select("text"), sanitise.value_holders(docs)).collect()
    assert {tuple(r) for r in got} == want and want and len(got) == len(want)


@pytest.mark.parametrize("most", [50_000, 0])
def test_rows_that_share_a_doc_id_share_their_terms(spark, monkeypatch, most):
    monkeypatch.setattr(sanitise, "BROADCAST_ROWS", most)
    rows = [(i, f"Quill q@x.org plain {i}") for i in range(6)] + [(0, "Quill without address"), (0, None), (None, "Quill q@x.org")]
    rows += [(100 + i, f"plain words and more text {i}") for i in range(200)] + [(300, "Quill alone")] * 2
    clean = sanitise.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = Counter((r["doc_id"], r["text"]) for r in clean if r["doc_id"] is None or not 0 < r["doc_id"] < 300)
    assert got == {(0, "[term] [email] plain 0"): 1, (0, "[term] without address"): 1, (0, ""): 1, (None, "Quill [email]"): 1,
                   (300, "Quill alone"): 2}


def test_texts_without_personal_data_are_not_shuffled(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as for tables of any size
    docs = spark.range(50).selectExpr("id AS doc_id", "concat('plain words ', id) AS text")
    try:
        plan = sanitise.sanitise(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    above, shuffled = {}, []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = {d: x for d, x in above.items() if d < depth} | {depth: line}
        if "Range (" in line:
            shuffled.append(any("Exchange hashpartitioning" in x for x in above.values()))
    assert shuffled == [False]
