"""Language identification on made-up sentences."""

import random

import pytest

from faultline.llm.language import detect_languages, fit_language_model

# invented word parts that differ by language
PARTS = {"xa": ["ba", "lo", "mi", "tu", "ré"], "xb": ["sch", "ung", "ber", "öl", "mi"]}


def _text(lang, rng, words=12):
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(2, 5))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(_text(lang, rng), lang, 1) for lang in PARTS for _ in range(150)] + [(None, "xa", 1), ("lone", None, 1)]
    return fit_language_model(spark.createDataFrame(rows, "text string, lang string, score int").repartition(3))


def test_unseen_texts_are_recognised(spark, model):
    assert model.languages == ["xa", "xb"]
    rng = random.Random(2)
    rows = [(k, _text(lang, rng), lang) for k, lang in enumerate(["xa", "xb"] * 50)]
    got = detect_languages(spark.createDataFrame(rows, "doc_id long, text string, lang_pred string"), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in got} == {k: lang for k, _, lang in rows}
    assert all(0.9 < r["score"] <= 1 for r in got)


def test_a_new_word_is_scored_by_its_parts(spark, model):
    rows = [(1, "schungberungölschberung"), (2, "BALOTUBALOTULOBALOTU"), (3, "b")]
    got = {r["doc_id"]: r["lang_pred"] for r in
           detect_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert (got[1], got[2]) == ("xb", "xa") and got[3] in PARTS


def test_texts_without_letters_and_repeated_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "12 345 !? …"), (4, "balo " * 500_000), (4, "balo " * 500_000), (None, "balo")]
    got = detect_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert sorted((r["doc_id"] or 0, r["lang_pred"]) for r in got) == [
        (0, "xa"), (1, "und"), (2, "und"), (3, "und"), (4, "xa"), (4, "xa")]


def test_without_training_rows_nothing_is_recognised(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    empty = fit_language_model(docs)
    assert [tuple(r) for r in detect_languages(docs, empty).collect()] == [(1, "und", 0.0)]
    assert detect_languages(docs.where("false"), empty).count() == 0
