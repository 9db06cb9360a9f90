"""Writing report tables: partitioned writes, keyed merges and run folders.

Tables are Parquet folders partitioned by a column derived from the row key
(a sale date, a snapshot date or a hash bucket), so a key always lives in
exactly one partition.  A merge reads only the partitions the new rows
touch, keeps the winning row per key, and replaces just those partitions
with Spark's dynamic partition overwrite.  That overwrite removes an old
partition before the new one is in place, so the merged rows are first written
to a pending folder beside the table.  The next merge finishes a complete
pending write that was stopped midway before it does anything else.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/shelfwise/{job}/{uuid.uuid4().hex}"


def stored(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written to a fresh folder and read back, for what several parts of a report share."""
    path = run_dir(spark, job)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")) or (
        fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0
    )


def _path(spark: SparkSession, path: str):
    """A path and its file system, as Hadoop sees them."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``; no rows if nothing was ever written."""
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)


def finish_pending(spark: SparkSession, path: str, schema: StructType, partition_col: str) -> None:
    """Carry out merges of the table at ``path`` whose rows are complete but which were stopped while replacing partitions."""
    folder, fs = _path(spark, f"{path}_pending")
    if not fs.exists(folder):
        return
    for status in fs.listStatus(folder):
        pending = status.getPath().toString()
        done = _path(spark, f"{pending}/_APPLIED")[0]
        if fs.exists(_path(spark, f"{pending}/_SUCCESS")[0]) and not fs.exists(done):
            write_partitions(spark.read.schema(schema).parquet(pending), path, [partition_col])
            fs.create(done).close()


def replace_safely(spark: SparkSession, rows: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions present in ``rows``, which may be computed from the table itself."""
    if not table_exists(spark, path):
        write_partitions(rows, path, [partition_col])
        return
    pending = f"{path}_pending/{uuid.uuid4().hex}"
    rows.write.parquet(pending)
    write_partitions(spark.read.schema(rows.schema).parquet(pending), path, [partition_col])
    made, fs = _path(spark, pending)
    # A deletion that is cut short must not leave a folder that still looks complete.
    fs.create(_path(spark, f"{pending}/_APPLIED")[0]).close()
    fs.delete(_path(spark, f"{pending}/_SUCCESS")[0], False)
    fs.delete(made, True)


def table_versions(spark: SparkSession, path: str) -> tuple[list[int], list[int]]:
    """Numbers of all versions of the table at ``path``, and of the complete ones."""
    folder, fs = _path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    every = sorted(int(name[1:]) for name in names if name[:1] == "v" and name[1:].isdigit())
    return every, [k for k in every if fs.exists(_path(spark, f"{path}/v{k}/_SUCCESS")[0])]


def replace_table(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the next version of the table at ``path``, and return the table.

    The version before stays in force until the new one is complete, so a
    stop at any point loses nothing and readers never see half a table.
    """
    every, _ = table_versions(spark, path)
    rows.write.mode("errorifexists").parquet(f"{path}/v{max(every, default=0) + 1}")
    return latest_table(spark, path, rows.schema)


def latest_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest complete version that ``replace_table`` wrote to ``path``."""
    return spark.read.schema(schema).parquet(f"{path}/v{table_versions(spark, path)[1][-1]}")


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched."""
    # Rebalancing on the partition columns lets adaptive execution split a
    # hot partition over several files and merge small ones.
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (compared left to right).

    ``max_by`` over a struct combines map-side, so a key with many versions
    sends one row per task through the shuffle.
    """
    cols = [c for c in rows.columns if c not in keys]
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), rank).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*rows.columns)


def merge_latest(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[Column],
    partition_col: str,
) -> None:
    """Upsert ``updates`` into the table at ``path``: the latest row per key wins.

    ``partition_col`` must be a function of the key.  Only partitions touched
    by ``updates`` are read and rewritten.
    """
    finish_pending(spark, path, updates.schema, partition_col)
    combined = updates
    if table_exists(spark, path):
        current = spark.read.schema(updates.schema).parquet(path)
        touched = updates.select(partition_col).distinct()
        combined = current.join(touched, partition_col, "left_semi").unionByName(updates)
    replace_safely(spark, latest_per_key(combined, keys, order), path, partition_col)


def merge_distinct(spark: SparkSession, rows: DataFrame, path: str, partition_col: str) -> None:
    """Add rows to a table without creating duplicates (rerun-safe appends)."""
    finish_pending(spark, path, rows.schema, partition_col)
    combined = rows
    if table_exists(spark, path):
        current = spark.read.schema(rows.schema).parquet(path)
        touched = rows.select(partition_col).distinct()
        combined = current.join(touched, partition_col, "left_semi").unionByName(rows)
    replace_safely(spark, combined.distinct(), path, partition_col)


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions present in ``rows`` with exactly those rows."""
    write_partitions(rows, path, [partition_col])
