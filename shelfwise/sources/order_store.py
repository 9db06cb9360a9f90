"""Orders and order lines stored by order, so that reports join the two without moving them.

Both tables are dealt into the same number of buckets by order id.  A join or
grouping by order then works bucket by bucket on what each task reads.  The
cost of sorting orders from lines is paid once per load, not once per report.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.sinks import run_dir
from shelfwise.sources.tables import Sources


def store_in_buckets(spark: SparkSession, rows: DataFrame, key: str, buckets: int, path: str) -> DataFrame:
    """Write ``rows`` as a bucketed table at ``path``, one file per bucket, and return the table."""
    name = f"stored_{uuid.uuid4().hex}"
    rows.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return spark.table(name)


def store_orders(spark: SparkSession, src: Sources, buckets: int | None = None, output: str | None = None) -> Sources:
    """The same tables as ``src``, with orders and their lines stored by order id.

    ``buckets`` should leave a bucket of lines small enough for one task; without
    it there are as many as shuffles have partitions.  Each call stores a new
    copy, so reports that still read an older one aren't disturbed.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = output or run_dir(spark, "orders_by_id")
    return src.with_tables(
        channel_orders=store_in_buckets(spark, src.channel_orders, "id", buckets, f"{out}/channel_orders"),
        order_items=store_in_buckets(spark, src.order_items, "order_id", buckets, f"{out}/order_items"),
    )
