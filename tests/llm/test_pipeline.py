"""The corpus pipeline on rows made up for the test, with columns whose names the stages might use themselves."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, whole string, _end string, score string, row string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    item, copied = words(900, 25), words(901, 200)
    good = [(k, words(k, 80)) for k in range(60)]
    bad = [(100 + k, "#%& 777 !!! " * 12 + words(k, 4)) for k in range(30)]
    rows = [*good, *bad, (200, copied), (201, copied + " end"), (None, copied), (None, copied), (202, copied), (202, words(902, 90)), (203, words(903, 50) + " " + item), (None, None), (204, "")]
    # A credential made up for the test.
    rows.append((205, words(905, 60) + " password = hunter2hunter2"))
    documents = spark.createDataFrame([(i, text, "en", "src1", len(text or ""), "x", "x", "x", "x") for i, text in rows], SCHEMA)
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i, _ in good[:40]] + [(i, 0, 0) for i, _ in bad[:20]], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "a"), (3, None)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_keeps_columns_and_decides_by_row(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality classifier"](spark, docs, tables)
    ids = {row["doc_id"] for row in kept.collect()}
    assert len(ids & set(range(60))) >= 57 and not ids & set(range(100, 130))
    one = stages["similar documents"](spark, docs, tables)
    copied = words(901, 200)
    assert one.where(F.col("text").startswith(copied)).count() == 1
    assert one.count() == docs.count() - 4  # the copies; the other text numbered 202 and texts without words stay
    clean = stages["benchmark decontamination"](spark, docs, tables)
    assert clean.count() == docs.count() - 1 and clean.where("doc_id = 203").count() == 0
    masked = stages["secret scan"](spark, docs, tables)
    assert masked.count() == docs.count() and masked.where("text like '%hunter2%'").count() == 0
    assert all(frame.columns == docs.columns for frame in (kept, one, clean, masked))


def test_whole_pipeline_ends_in_a_mix(spark, tables):
    mixed = corpus_pipeline.run(spark, tables)
    assert {"doc_id", "text", "tokens", "epochs", "whole"} <= set(mixed.columns) and mixed.count() > 10


def test_pipeline_of_nothing_is_empty(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
