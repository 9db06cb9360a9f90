"""Stock on hand: latest snapshot, owned-stock filters and cover.

Stock does not add up across snapshot dates, so every measure reads one
date.  The latest date is a one-row aggregate broadcast back into the scan
as an equi-join; on a table partitioned by date Spark prunes the other
partitions at run time.  Stock is summed per item family before the brand
lookup, so the product join runs on item-family rows, not stock lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import lit_date
from shelfwise.operators.catalog import listing_items, master_brand_weights
from shelfwise.operators.forecast import is_monday
from shelfwise.sources.tables import Sources

MONEY_SUM = "decimal(28,2)"
#: Demand counts as above stock if it is by more than this; smaller differences come from rounding.
SHORT_BY = 0.000001


def latest_snapshot_date(inventory: DataFrame, as_of: dt.date, regions: Sequence[str]) -> DataFrame:
    """One row, ``snapshot_date``: the greatest date on or before ``as_of`` in the regions."""
    return inventory.where(
        F.col("region").isin(list(regions)) & (F.col("date") <= lit_date(as_of))
    ).agg(F.max("date").alias("snapshot_date"))


def latest_snapshot(inventory: DataFrame, as_of: dt.date, regions: Sequence[str]) -> DataFrame:
    """Rows of the single latest snapshot date, in the given regions only.

    The date is chosen across all regions before any other filter, so a
    region that reports late simply has no rows on it.
    """
    latest = F.broadcast(latest_snapshot_date(inventory, as_of, regions))
    return (
        inventory.where(F.col("region").isin(list(regions)))
        .join(latest, F.col("date") == F.col("snapshot_date"), "inner")
        .drop("snapshot_date")
    )


def owned_stock(src: Sources, rows: DataFrame, regions: Sequence[str], not_owned: str, on_order: str) -> DataFrame:
    """Owned, sellable, physical stock rows.

    Drops rows whose subsidiary is unowned, whose status is on order, or that
    are virtual (a NULL flag is kept); unknown or NULL codes drop too.
    """
    owned = (
        src.codes("subsidiary")
        .where(~F.col("code_name").ilike(not_owned))
        .select(F.col("code_id").alias("subsidiary_id"))
    )
    sellable = (
        src.codes("availability_status")
        .where(~F.col("code_name").ilike(on_order))
        .select(F.col("code_id").alias("availability_detail_status_id"))
    )
    return (
        rows.where(F.col("region").isin(list(regions)) & ~F.col("virtual").eqNullSafe(F.lit(True)))
        .join(owned, "subsidiary_id", "left_semi")
        .join(sellable, "availability_detail_status_id", "left_semi")
    )


def stock_by_brand(src: Sources, stock: DataFrame, rules, keys: Sequence[str] = ("date",)) -> DataFrame:
    """Units and value per brand (and the given keys); stock without a brand drops."""
    per_item = stock.groupBy("master_id", *keys).agg(
        F.sum("quantity").alias("qty"), F.sum("inventory_value_usd").alias("value")
    )
    brands = master_brand_weights(src, rules, keep_unbranded=False)
    w = F.col("weight")
    return (
        per_item.join(brands, "master_id", "inner")
        .groupBy("catalog_brand", *keys)
        .agg(
            F.sum(F.col("qty") * w).cast("bigint").alias("inv_units"),
            F.sum(F.col("value") * w).cast(MONEY_SUM).alias("inv_value_usd"),
        )
    )


def owned_inventory_by_brand(src: Sources, as_of: dt.date, regions, rules, not_owned: str, on_order: str) -> DataFrame:
    snapshot = latest_snapshot(src.inventory_snapshots, as_of, regions)
    owned = owned_stock(src, snapshot, regions, not_owned, on_order)
    return stock_by_brand(src, owned, rules).select(
        "catalog_brand", F.col("date").alias("inv_asof_date"), "inv_units", "inv_value_usd"
    )


def inventory_history_by_brand(src: Sources, regions, rules, not_owned: str, on_order: str) -> DataFrame:
    owned = owned_stock(src, src.inventory_snapshots, regions, not_owned, on_order)
    return stock_by_brand(src, owned, rules).select("catalog_brand", "date", "inv_units", "inv_value_usd")


def inventory_region_freshness(inventory: DataFrame, as_of: dt.date) -> DataFrame:
    """Per region as stored: latest date on or before ``as_of``, its row count and lag."""
    per_day = inventory.where(F.col("date") <= lit_date(as_of)).groupBy("region", "date").agg(
        F.count(F.lit(1)).alias("rows")
    )
    latest = per_day.groupBy("region").agg(F.max_by(F.struct("date", "rows"), F.col("date")).alias("l"))
    overall = latest.agg(F.max("l.date").alias("newest"))
    return latest.crossJoin(F.broadcast(overall)).select(
        "region",
        F.col("l.date").alias("latest_date"),
        F.col("l.rows").cast("bigint").alias("rows_on_latest"),
        F.datediff(lit_date(as_of), F.col("l.date")).alias("days_behind"),
        (F.col("l.date") < F.col("newest")).alias("is_late"),
    )


def item_weeks_of_supply(owned_snapshot: DataFrame, item_forecast: DataFrame, weeks: int) -> DataFrame:
    """Weeks of owned stock cover per item family against its horizon forecast."""
    stock = owned_snapshot.groupBy("master_id").agg(F.sum("quantity").alias("stock_units"))
    fcst = item_forecast.select("master_id", F.col("units").alias("fcst_units"))
    joined = stock.join(fcst, "master_id", "full").select(
        "master_id",
        F.coalesce(F.col("stock_units"), F.lit(0)).cast("bigint").alias("stock_units"),
        F.coalesce(F.col("fcst_units"), F.lit(0.0)).cast("double").alias("fcst_units"),
    )
    rate = F.col("fcst_units") / F.lit(float(weeks))
    return joined.withColumn("wos_weeks", F.when(F.col("fcst_units") != 0, F.col("stock_units") / rate))


def last_sale_dates(src: Sources, as_of: dt.date) -> DataFrame:
    """The latest day up to ``as_of`` on which each item family sold, in any country."""
    sold = src.listing_sales.where((F.col("quantity") > 0) & (F.col("order_date") < F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")))
    per_listing = sold.groupBy("listing_id").agg(F.max(F.to_date("order_date")).alias("last_sale_date"))
    products = src.products.select(F.col("id").alias("product_id"), "master_id")
    return (
        per_listing.join(src.listings.select("listing_id", "product_id"), "listing_id")
        .join(products, "product_id")
        .groupBy("master_id")
        .agg(F.max("last_sale_date").alias("last_sale_date"))
    )


def idle_stock_items(owned_snapshot: DataFrame, item_forecast: DataFrame, last_sales: DataFrame, quiet_since: dt.date) -> DataFrame:
    """Item families with stock, no forecast demand and no sale since ``quiet_since``."""
    stock = owned_snapshot.groupBy("master_id").agg(
        F.sum("quantity").cast("bigint").alias("stock_units"), F.sum("inventory_value_usd").cast(MONEY_SUM).alias("stock_value_usd")
    )
    wanted = item_forecast.where("units > 0").select("master_id")
    return (
        stock.where("stock_units > 0")
        .join(wanted, "master_id", "left_anti")
        .join(last_sales, "master_id", "left")
        .where(F.col("last_sale_date").isNull() | (F.col("last_sale_date") < lit_date(quiet_since)))
    )


def projected_stockouts(owned_snapshot: DataFrame, resolved: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The day on which each item family's forecast demand first exceeds its stock, and the units short by the end.

    Demand is that of the Monday-keyed forecast weeks starting in ``[start, end)``,
    a seventh per day.  Running totals are kept per week, and the day is
    found within the week that crosses the stock.  Negative demand lowers the
    total but leaves an earlier day standing.  Items without stock run out on their
    first day of demand; items without forecast are left out.
    """
    weeks = (
        resolved.where(is_monday(F.col("week_start")) & (F.col("week_start") >= lit_date(start)) & (F.col("week_start") < lit_date(end)))
        .groupBy("master_id", "week_start")
        .agg(F.sum(F.col("weekly_units").cast("double")).alias("units"))
    )
    stock = owned_snapshot.groupBy("master_id").agg(F.sum("quantity").alias("stock_units"))
    earlier = Window.partitionBy("master_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("units").over(earlier), F.lit(0.0))
    running = weeks.join(stock, "master_id", "left").withColumn("stock_units", F.coalesce("stock_units", F.lit(0))).withColumn("before", before)
    over = lambda day: F.col("before") + F.col("units") * day / 7 > F.col("stock_units") + SHORT_BY
    first_day = F.get(F.filter(F.sequence(F.lit(1), F.lit(7)), over), F.lit(0))
    return (
        running.withColumn("runs_out", F.date_add("week_start", first_day - 1))
        .groupBy("master_id")
        .agg(F.max("stock_units").alias("stock_units"), F.sum("units").alias("fcst_units"), F.min("runs_out").alias("stockout_date"))
        .withColumn("units_short", F.greatest(F.col("fcst_units") - F.col("stock_units"), F.lit(0.0)))
    )


def stock_movements(src: Sources, owned: DataFrame, regions: Sequence[str]) -> DataFrame:
    """How each item family's stock moved between successive snapshots of a region, and what its sales don't explain.

    ``unexplained_units`` above 0 came in, below 0 went missing.  Sales count for
    the region of their country, once per item family of their listing.  Units
    sold between two snapshots are the difference of two running totals, so stock
    and sales are matched without a range join.  An item's first snapshot has no movement.
    """
    key = ["master_id", "region", "date"]
    stock = owned.groupBy(*key).agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("stock"))
    sold = (
        src.listing_sales.where(F.col("country_code").isin(list(regions)))
        .groupBy("listing_id", F.col("country_code").alias("region"), F.to_date("order_date").alias("date"))
        .agg(F.sum("quantity").alias("sold"))
        .join(listing_items(src), "listing_id")
    )
    days = stock.unionByName(sold.select(*key, "sold"), allowMissingColumns=True).groupBy(*key).agg(F.sum("stock").alias("stock"), F.sum("sold").alias("sold"))
    by_date = Window.partitionBy("master_id", "region").orderBy("date")
    snapshots = days.withColumn("sold", F.coalesce(F.sum("sold").over(by_date), F.lit(0))).where("stock is not null")
    before = lambda name: F.lag(name).over(by_date)
    moved = snapshots.select(*key, before("date").alias("prev_date"), before("stock").alias("opening_units"), F.col("stock").alias("closing_units"), (F.col("sold") - before("sold")).alias("sold_units"))
    return moved.where("prev_date is not null").withColumn("unexplained_units", F.expr("closing_units - opening_units + sold_units"))
