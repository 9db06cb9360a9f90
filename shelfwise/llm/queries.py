"""Jobs over the corpus tables: each reads ``<tables_dir>/<name>.parquet`` and runs one operator over all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontaminate import find_contained_items
from shelfwise.llm.filter_audit import audit_filters
from shelfwise.llm.jaccard_join import similar_documents
from shelfwise.llm.lattice_lm import score_texts
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.quality import score_quality, train_quality_model
from shelfwise.llm.secret_scan import scan_secrets
from shelfwise.llm.suffix_dedup import remove_repeats
from shelfwise.llm.toxicity import learn_lexicon, score_toxicity

#: A document at or above this score counts as good.
GOOD_QUALITY = 0.3
#: A document at or above this score counts as toxic.
TOXIC = 0.7
#: How sources are grouped into domains, and what the nodes of the tree weigh (others weigh 1).
REFERENCE_SOURCES = tuple(f"src{k}" for k in range(1, 6))
MIX_WEIGHTS = {"reference": 2.0, "web": 3.0, "web/en": 2.0, "reference/en": 2.0, "web/en/src0": 3.0}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column | str, folds: int = 5) -> Column:
    """A number below ``folds``, by which documents are set apart for testing."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; the model never sees the labels of fold 0."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold("doc_id") == 0
    model = train_quality_model(docs.where(~held_out), table(spark, tables_dir, "labels").where(~held_out))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_documents(table(spark, tables_dir, "documents"), words=4, percent=85)


def text_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occurred before."""
    cleaned = remove_repeats(table(spark, tables_dir, "documents"), length=100)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with the share of the item that was found."""
    return find_contained_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(table(spark, tables_dir, "documents"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; fold 1 is held out of learning."""
    return score_texts(spark, table(spark, tables_dir, "documents"), fold("doc_id") == 1)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to train on, and how often, for the target weights of domains, languages and sources."""
    return mixed_documents(table(spark, tables_dir, "documents")).select("doc_id", "lang", "source", "tokens", "epochs")


def mixed_documents(docs: DataFrame) -> DataFrame:
    domain = F.when(F.col("source").isin(*REFERENCE_SOURCES), "reference").otherwise("web")
    return mix_sources(docs, [domain, F.col("lang"), F.col("source")], MIX_WEIGHTS)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; the lexicon is learned without the labels of fold 1 of 3."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    lexicon = learn_lexicon(docs.where(~held_out), table(spark, tables_dir, "labels").where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from every language in every order, and the share of each in the removals."""
    return audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
