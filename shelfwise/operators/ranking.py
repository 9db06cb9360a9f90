"""Ranking a whole relation without gathering it in one task.

A global ``row_number`` over an unpartitioned window sends every row to a
single task.  Here the rows are range-partitioned on the ordering keys and
sorted inside each partition; each partition's row count (one small row per
partition) gives its offset, and the rank is the offset plus the position
inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.sinks import shared_dir


def global_row_number(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end with a unique key) for ranks to be
    deterministic.
    """
    # Range boundaries come from a sample that each run draws anew, so the
    # ranged rows are written once and both uses below read that copy.
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    shared_dir(df.sparkSession)
    ranged = ranged.checkpoint()
    local = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = local.groupBy("_pid").agg(F.max("_pos").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a bounded broadcast.
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_pos"))
        .drop("_pid", "_pos", "_offset")
    )
