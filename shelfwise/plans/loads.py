"""Loading raw feeds into clean, rerun-safe tables.

* ``ingest_listing_sales`` validates hourly sales, quarantines bad rows and
  merges the rest into a sales table partitioned by sale date, keeping the
  latest restatement of every (listing, hour, country).
* ``upsert_order_items`` merges order line versions into a current-state
  table partitioned by ranges of the line key.  Keys rise over time, so a
  batch of recent lines leaves most partitions alone.
* ``load_inventory`` writes snapshots partitioned by date; reloading a date
  replaces it.

Every merge picks a winner per key by a total order, so replaying a batch,
applying batches in another order or resuming after a stop gives the same
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, ReportConfig
from shelfwise.operators.revisions import SALES_KEY, sales_failed_rule, sales_version_order
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.sinks import merge_distinct, merge_latest, read_written, replace_partitions, run_dir
from shelfwise.sources.tables import read_table

SALES_COLUMNS = [f.name for f in SCHEMAS["listing_sales"].fields]
ITEM_COLUMNS = [f.name for f in SCHEMAS["order_items"].fields]
INVENTORY_COLUMNS = [f.name for f in SCHEMAS["inventory_snapshots"].fields]
#: Order lines per partition of the current-state table.
ITEM_RANGE = 10_000_000


def merge_sales(spark: SparkSession, raw: DataFrame, out: str) -> None:
    """Validate ``raw`` sales and merge them into the tables under ``out``."""
    checked = raw.withColumn("failed_rule", sales_failed_rule())
    good = checked.where(F.col("failed_rule").isNull()).drop("failed_rule").withColumn("sale_date", F.to_date("order_date"))
    bad = checked.where(F.col("failed_rule").isNotNull())
    merge_latest(spark, good, f"{out}/sales", SALES_KEY, sales_version_order(), "sale_date")
    merge_distinct(spark, bad, f"{out}/quarantine", "failed_rule")


def ingest_listing_sales(
    spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT, output: str | None = None
) -> DataFrame:
    """Clean current sales table: one row per listing, hour and country."""
    out = output or run_dir(spark, "ingest_listing_sales")
    merge_sales(spark, read_table(spark, tables_dir, "listing_sales"), out)
    return read_written(spark, f"{out}/sales", SCHEMAS["listing_sales"]).select(*SALES_COLUMNS)


def item_version_order() -> list[Column]:
    """Latest update wins, then latest creation, then the smaller quantity
    (NULL first: a cancellation wins), then the smaller price (NULL first).

    Rows still tied are repeats of one version; the remaining columns break
    such ties (smallest known value first) so the winner never depends on
    batch order.
    """
    order = [
        F.col("updated_at"),
        F.col("created_at"),
        F.col("quantity").isNull(),
        -F.col("quantity"),
        F.col("item_price").isNull(),
        -F.col("item_price"),
    ]
    for name in ("order_id", "seller_listing_id", "currency_id", "initial_quantity", "initial_item_price", "item_promotion_discount"):
        order += [F.col(name).isNotNull(), -F.col(name)]
    return order


def item_range(lines: int = ITEM_RANGE) -> Column:
    """Number of the key range that an order line belongs to."""
    return F.coalesce(F.floor(F.col("order_item_id") / F.lit(lines)), F.lit(-1)).cast("bigint")


def merge_order_items(spark: SparkSession, batch: DataFrame, path: str, lines_per_range: int = ITEM_RANGE) -> None:
    """Upsert one batch of order item rows into the current-state table at ``path``."""
    rows = batch.select(*ITEM_COLUMNS).withColumn("id_range", item_range(lines_per_range))
    merge_latest(spark, rows, path, ["order_item_id"], item_version_order(), "id_range")


def upsert_order_items(
    spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT, output: str | None = None
) -> DataFrame:
    """Current state of every order line: its latest version."""
    out = output or run_dir(spark, "upsert_order_items")
    merge_order_items(spark, read_table(spark, tables_dir, "order_items"), out)
    return read_written(spark, out, SCHEMAS["order_items"]).select(*ITEM_COLUMNS)


def order_line_versions(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Add a batch to the table of all order line versions, and return the whole history.

    A version holds from ``updated_at`` until the line's next one.  That end is
    worked out on reading, so a late version splits the period it falls into.
    """
    rows = batch.select(*ITEM_COLUMNS).withColumn("id_range", item_range())
    merge_latest(spark, rows, path, ["order_item_id", "updated_at"], item_version_order(), "id_range")
    next_update = F.lead("updated_at").over(Window.partitionBy("order_item_id").orderBy("updated_at"))
    history = read_written(spark, path, SCHEMAS["order_items"]).select(*ITEM_COLUMNS, next_update.alias("valid_to"))
    return history.withColumn("is_current", F.col("valid_to").isNull())


def order_line_history(
    spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT, output: str | None = None
) -> DataFrame:
    """Every version of each order line with its period of validity."""
    return order_line_versions(spark, read_table(spark, tables_dir, "order_items"), output or run_dir(spark, "order_line_history"))


def load_inventory(spark: SparkSession, rows: DataFrame, output: str | None = None) -> DataFrame:
    """Write snapshots by date (a reload of a date replaces it).

    Rows with a NULL region or quantity are kept in the same partitions with their
    ``failed_rule``, so a reload replaces them too; only rows without one are returned.
    """
    out = output or run_dir(spark, "load_inventory_snapshots")
    failed = F.when(F.col("region").isNull(), F.lit("region_null")).when(F.col("quantity").isNull(), F.lit("quantity_null"))
    checked = rows.select(*INVENTORY_COLUMNS).withColumn("failed_rule", failed)
    replace_partitions(spark, checked, f"{out}/snapshots", "date")
    return spark.read.schema(checked.schema).parquet(f"{out}/snapshots").where(F.col("failed_rule").isNull()).select(*INVENTORY_COLUMNS)
