"""Incremental versions of the sales, order and inventory jobs.

Each job reads a raw table as an append stream of files, keeps its running
state in Spark's state store, and merges every micro-batch into a Parquet
table with ``foreachBatch``.  Progress and state live in a checkpoint folder
under the run's output, so a stopped query restarts where it left off; a
replayed micro-batch rewrites the same rows, because every merge replaces a
key's row with its newest value instead of adding to it.  No watermark is
set: late rows always count.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from shelfwise.config import DEFAULT, ReportConfig
from shelfwise.operators import orders as order_ops
from shelfwise.operators.catalog import distinct_listing_brands, listing_brand_weights
from shelfwise.operators.sales import REVENUE, weighted
from shelfwise.plans.loads import ITEM_COLUMNS, SALES_COLUMNS, item_version_order, merge_sales
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.sinks import merge_latest, read_written, replace_partitions, run_dir
from shelfwise.sources.tables import Sources, table_path

#: The current sales with the date they are stored by, and sales per brand and day.
SALES_TABLE = StructType([*SCHEMAS["listing_sales"].fields, StructField("sale_date", DateType())])
BRAND_DAYS = StructType([StructField("catalog_brand", StringType()), StructField("order_day", DateType()), StructField("revenue", DecimalType(28, 2)), StructField("units", LongType()), StructField("sales", LongType())])
#: The stored totals of an order.
ORDER_TOTALS = StructType([
    StructField("order_id", LongType()), StructField("purchase_date", TimestampNTZType()), StructField("sales_channel_id", LongType()), StructField("order_status_id", LongType()),
    StructField("lines", LongType()), StructField("cancelled_lines", LongType()), StructField("units", LongType()), StructField("item_value", DecimalType(28, 2)), StructField("last_change", TimestampNTZType()),
])
#: The columns that identify and describe an order, and orders per partition of the tables kept by order.
ORDER_COLUMNS = ["order_id", "purchase_date", "sales_channel_id", "order_status_id"]
ORDER_RANGE = 10_000_000
#: Files that one micro-batch takes at most; each batch costs a merge, so large feeds want large batches.
FILES_PER_BATCH = 1000


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A raw table read as an append stream of Parquet files."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (rerunnable from the checkpoint)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _upsert_aggregates(spark: SparkSession, path: str, keys: list[str], partition_col: str, *order: Column):
    """foreachBatch sink for update-mode aggregates: the greatest row per key by ``order`` wins, then the newest batch's."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
        merge_latest(spark, rows, path, keys, [*order, F.col("_batch")], partition_col)

    return sink


def stream_daily_brand_sales(
    spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT, output: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Daily brand revenue and units kept current while hourly sales stream in."""
    out = output or run_dir(spark, "stream_daily_brand_sales")
    src = Sources.load(spark, tables_dir)
    weights = listing_brand_weights(src, config.brand_rules)
    sales = stream_table(spark, tables_dir, "listing_sales", files_per_batch).where(F.col("country_code").isin(list(config.countries)))
    agg = (
        sales.join(weights, "listing_id", "left")
        .groupBy("catalog_brand", F.to_date("order_date").alias("order_day"))
        .agg(
            F.sum(weighted(F.col("converted_revenue"))).cast(REVENUE).alias("revenue"),
            F.sum(weighted(F.col("quantity"))).cast("bigint").alias("units"),
        )
    )
    sink = _upsert_aggregates(spark, f"{out}/table", ["catalog_brand", "order_day"], "order_day")
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint")
    return read_written(spark, f"{out}/table", agg.schema).select("catalog_brand", "order_day", "revenue", "units")


def stream_current_sales(
    spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT, output: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Validated, deduplicated current sales table maintained from a stream of raw rows."""
    out = output or run_dir(spark, "stream_current_sales")

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_sales(spark, batch, out)

    raw = stream_table(spark, tables_dir, "listing_sales", files_per_batch)
    run_to_end(raw.writeStream.foreachBatch(sink), f"{out}/_checkpoint")
    return read_written(spark, f"{out}/sales", SCHEMAS["listing_sales"]).select(*SALES_COLUMNS)


def merge_brand_days(spark: SparkSession, src: Sources, batch: DataFrame, out: str, config: ReportConfig) -> None:
    """Merge a batch into the current sales under ``out`` and work out again the brand-days that it touches.

    A day is always computed from the current version of all its sales, so a restated sale takes its
    old figures with it, and replaying or reordering batches changes nothing.
    """
    merge_sales(spark, batch, out)
    touched = batch.select(F.to_date("order_date").alias("sale_date")).distinct()
    current = read_written(spark, f"{out}/sales", SALES_TABLE).where(F.col("country_code").isin(list(config.countries)))
    per_listing = (
        current.join(touched, "sale_date", "left_semi")
        .groupBy("listing_id", F.col("sale_date").alias("order_day"))
        .agg(F.sum("converted_revenue").alias("revenue"), F.sum("quantity").alias("units"), F.count("*").alias("sales"))
    )
    days = (
        per_listing.join(distinct_listing_brands(src, config.brand_rules), "listing_id", "left")
        .groupBy("catalog_brand", "order_day")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("units").alias("units"), F.sum("sales").alias("sales"))
    )
    replace_partitions(spark, days, f"{out}/brand_days", "order_day")


def maintain_brand_day_sales(
    spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT, output: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Current sales per brand and day, each sale counted once per brand, kept up to date while rows and restatements arrive."""
    out = output or run_dir(spark, "maintain_brand_day_sales")
    src = Sources.load(spark, tables_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_brand_days(spark, src, batch, out, config)

    run_to_end(stream_table(spark, tables_dir, "listing_sales", files_per_batch).writeStream.foreachBatch(sink), f"{out}/_checkpoint")
    return read_written(spark, f"{out}/brand_days", BRAND_DAYS).select(*BRAND_DAYS.names)


def stream_order_status_daily(
    spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT, output: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """The daily order status report kept current while order items stream in."""
    out = output or run_dir(spark, "stream_order_status_daily")
    src = Sources.load(spark, tables_dir)
    items = stream_table(spark, tables_dir, "order_items", files_per_batch)
    report = order_ops.streamed_order_status(
        src, src.channel_orders, items, config.order_start, config.order_channel, config.order_zone, config.excluded_brands
    )
    keys = ["order_date_pst", "partner_brand", "status"]
    sink = _upsert_aggregates(spark, f"{out}/table", keys, "order_date_pst")
    run_to_end(report.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint")
    cols = keys + ["tot_quantity", "tot_item_price", "tot_promo_discount", "total_gross_revenue"]
    return read_written(spark, f"{out}/table", report.schema).select(*cols)


def stream_latest_inventory(
    spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT, output: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Latest reported stock per item family and region as snapshot rows stream in.

    The running sums per (item family, region, date) are merged by date, so
    late rows of the latest date count and those of older dates change nothing.
    """
    out = output or run_dir(spark, "stream_latest_inventory")
    rows = stream_table(spark, tables_dir, "inventory_snapshots", files_per_batch)
    sums = rows.groupBy("master_id", "region", F.col("date").alias("latest_date")).agg(
        F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("row_count")
    )
    bucketed = sums.withColumn("bucket", F.pmod(F.xxhash64("master_id"), F.lit(64)).cast("int"))
    sink = _upsert_aggregates(spark, f"{out}/table", ["master_id", "region"], "bucket", F.col("latest_date"))
    run_to_end(bucketed.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint")
    return read_written(spark, f"{out}/table", sums.schema).select(*sums.columns)


def merge_order_totals(spark: SparkSession, orders: DataFrame, items: DataFrame, out: str, orders_per_range: int = ORDER_RANGE) -> None:
    """Merge order headers and order lines into the tables under ``out`` and total again the order ranges that they touch.

    Both tables are partitioned by the same ranges of the order id.  A line waits
    in its table until its order arrives; totals are always taken from
    the current versions, so replaying or reordering batches changes nothing.
    """
    ranged = lambda rows: rows.withColumn("order_range", F.floor(F.col("order_id") / orders_per_range).cast("bigint"))
    orders, items = ranged(orders), ranged(items)
    merge_latest(spark, orders, f"{out}/orders", ["order_id"], [F.col(name) for name in ORDER_COLUMNS[1:]], "order_range")
    merge_latest(spark, items, f"{out}/lines", ["order_id", "order_item_id"], item_version_order(), "order_range")
    touched = orders.select("order_range").union(items.select("order_range")).distinct()
    current = lambda name, like: read_written(spark, f"{out}/{name}", like.schema).join(touched, "order_range", "left_semi")
    number = lambda column: F.coalesce(F.col(column), F.lit(0))
    sums = (
        current("lines", items)
        .groupBy("order_range", "order_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(number("quantity") == 0).alias("cancelled_lines"),
            F.sum(number("quantity")).alias("units"),
            F.sum(number("item_price")).cast(REVENUE).alias("item_value"),
            F.max("updated_at").alias("last_change"),
        )
    )
    totals = current("orders", orders).join(sums, ["order_range", "order_id"], "left").na.fill(0, ["lines", "cancelled_lines", "units"])
    replace_partitions(spark, totals.withColumn("item_value", number("item_value").cast(REVENUE)), f"{out}/totals", "order_range")


def stream_order_totals(
    spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT, output: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """One current row per order with its status, units and value, while orders and their lines arrive as two streams in any order."""
    out = output or run_dir(spark, "stream_order_totals")
    src = Sources.load(spark, tables_dir)
    orders = stream_table(spark, tables_dir, "channel_orders", files_per_batch).withColumnRenamed("id", "order_id").withColumn("is_order", F.lit(True))
    items = stream_table(spark, tables_dir, "order_items", files_per_batch).withColumn("is_order", F.lit(False))

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_order_totals(spark, batch.where("is_order").select(*ORDER_COLUMNS), batch.where("not is_order").select(*ITEM_COLUMNS), out)

    run_to_end(orders.unionByName(items, allowMissingColumns=True).writeStream.foreachBatch(sink), f"{out}/_checkpoint")
    channels = src.code_names("sales_channel", "sales_channel_id", "channel").dropDuplicates(["sales_channel_id"])
    statuses = src.code_names("order_status", "order_status_id", "status").dropDuplicates(["order_status_id"])
    totals = read_written(spark, f"{out}/totals", ORDER_TOTALS)
    return totals.join(channels, "sales_channel_id", "left").join(statuses, "order_status_id", "left").select(
        "order_id", "purchase_date", "channel", "status", "lines", "cancelled_lines", "units", "item_value", "last_change"
    )
