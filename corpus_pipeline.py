"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns documents again, with the
columns of the `documents` table; the last one returns packed token pieces.
Stages are written as Parquet and read back in between.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import jaccard_join, line_labels, packing, sanitise, substring_dedup
from faultline.session import ensure_checkpoint_dir


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly boilerplate lines."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return line_labels.content_documents(docs, line_labels.fit_line_model(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate component."""
    later = jaccard_join.near_duplicates(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 100 bytes and more that occurred before."""
    return _recounted(substring_dedup.remove_repeats(docs, keep_text=True), docs)


def protect_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, by their kind."""
    return _recounted(sanitise.without_personal_data(docs), docs)


def _recounted(changed: DataFrame, docs: DataFrame) -> DataFrame:
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.length("text").cast(kind))
    return changed.select(docs.columns)


STAGES = [
    ("quality rules", keep_content),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", protect_personal_data),
    ("packing", packing.packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`.

    Intermediate results go to a new folder below the session's checkpoint folder.
    """
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
