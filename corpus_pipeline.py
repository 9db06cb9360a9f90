"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact, mix.

Each stage takes the documents that the one before kept, as a table written in the
session's shared folder, so a stage that fails or loses executors starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontaminate import without_items
from shelfwise.llm.jaccard_join import MOST_BROADCAST, similar_documents
from shelfwise.llm.quality import score_quality, train_quality_model
from shelfwise.llm.queries import mixed_documents, table
from shelfwise.llm.saved import broadcast_if_small, saved
from shelfwise.llm.secret_scan import redact_secrets

#: Documents below this quality score are rejected.
LEAST_QUALITY = 0.3
#: Benchmark items of fewer words remove no document.
SHORTEST_ITEM = 3
#: Holds the number of a row while similar ones are looked for.
ROW = "_number_of_this_row"


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality_model(docs, table(spark, tables_dir, "labels"))
    return score_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first row of each group of similar documents, and all rows that are like no other.

    Rows are told apart by a number of their own, so rows without a doc_id or
    with the same one are compared like others.  Rows without words are all kept.
    """
    numbered = docs.withColumn(ROW, F.monotonically_increasing_id())
    groups = similar_documents(numbered.select(F.col(ROW).alias("doc_id"), "text"))
    others = saved(spark, groups.where("doc_id <> component_id").select(F.col("doc_id").alias(ROW)), "similar_rows")
    return numbered.join(broadcast_if_small(others, MOST_BROADCAST), ROW, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; items of a word or two are too common to tell a leak."""
    items = table(spark, tables_dir, "benchmark").where(F.size(F.split(F.trim("text"), r"\s+")) >= SHORTEST_ITEM)
    return without_items(docs, items)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    masked = redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: chosen documents with their tokens and epochs."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
