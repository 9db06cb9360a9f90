"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.sinks import run_dir


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from the files, so a lost executor costs no
    recomputation of what came before and row ids stay as they were written.
    """
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """Ask for ``df`` to be sent to all tasks if it has few rows; a longer one is left to a shuffled join."""
    return F.broadcast(df) if df.count() <= most_rows else df
