"""The corpus pipeline from documents to packed sequences, on made-up documents."""

import random

import corpus_pipeline


def _sentence(rng, words=12):
    return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 8))) for _ in range(words)).capitalize() + "."


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(1)
    texts = {i: "\n".join(" ".join(_sentence(rng) for _ in range(3)) for _ in range(5)) for i in range(24)}
    texts[30] = texts[3]  # an exact copy
    texts[31] = texts[4] + " End."  # a near copy
    texts[32] = "Too short."
    texts[33] = None
    texts[6] += f"\n{texts[5][:300]}"  # a passage that an earlier document holds
    texts[7] += " Write to quill@example.org soon."
    junk = {100 + i: t.upper().replace(" ", " *** $$ ") for i, t in list(texts.items())[:20]}
    rows = [(i, t, "xx", "web", len(t or "")) for i, t in (texts | junk).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 100)) for i in [*range(20), *junk]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        assert docs.columns == columns
    got = {r["doc_id"]: r for r in docs.collect()}
    assert set(got) == set(range(24))
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())
    assert got[7]["text"] == texts[7].replace("quill@example.org", "[email]")
    assert texts[5][50:250] not in got[6]["text"] and got[6]["text"].startswith(texts[6][:500])
    assert all(got[i]["text"] == texts[i] for i in got if i not in (6, 7))

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(got)
