"""Third-party orders: enriched order lines and the daily status report.

The brand of an order line comes from its seller listing: the partner of
the catalog product, else the listing's vendor.  That lookup chain is built
on the dimension side first (seller listings -> listings -> products ->
names) and joined to the order lines once, so the large fact join
(orders x items) is followed by a single join to a catalog-sized relation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import lit_date, local_date
from shelfwise.functions.numbers import safe_ratio
from shelfwise.sources.tables import Sources

SUM_MONEY = "decimal(28,2)"


def seller_listing_brands(src: Sources) -> DataFrame:
    """``seller_listing_id -> (partner, vendor)``; one row per matching catalog listing row."""
    sl = src.seller_listings.select(
        F.col("id").alias("seller_listing_id"), "catalog_listing_id", F.col("vendor_id").alias("sl_vendor_id")
    )
    listings = src.listings.select(F.col("listing_id").alias("catalog_listing_id"), "product_id")
    products = src.products.select(F.col("id").alias("product_id"), "partner_id")
    partners = src.code_names("partner", "partner_id", "partner")
    vendors = src.code_names("vendor", "sl_vendor_id", "vendor")
    return (
        sl.join(listings, "catalog_listing_id", "left")
        .join(products, "product_id", "left")
        .join(partners, "partner_id", "left")
        .join(vendors, "sl_vendor_id", "left")
        .select("seller_listing_id", "partner", "vendor")
    )


def restored_quantity() -> Column:
    """Quantity, or the initial quantity when it is 0 or NULL; NULL counts 0."""
    q = F.coalesce(F.col("quantity"), F.lit(0))
    return F.when(q == 0, F.coalesce(F.col("initial_quantity"), F.lit(0))).otherwise(q)


def restored_price() -> Column:
    return F.coalesce(F.col("item_price"), F.col("initial_item_price"))


def restored_discount() -> Column:
    return F.coalesce(F.col("item_promotion_discount"), F.lit(0).cast("decimal(18,2)"))


def order_lines(
    src: Sources, orders: DataFrame | None = None, items: DataFrame | None = None, how: str = "left"
) -> DataFrame:
    """Orders with their items (an order without items keeps one row) and brand names.

    ``how="inner"`` keeps only orders with items, which is all a report that
    requires a known vendor needs, and is the form a stream of items can use.
    """
    orders = src.channel_orders if orders is None else orders
    items = src.order_items if items is None else items
    channels = src.code_names("sales_channel", "sales_channel_id", "channel")
    statuses = src.code_names("order_status", "order_status_id", "status")
    return (
        orders.withColumnRenamed("id", "order_id")
        .join(items, "order_id", how)
        .join(seller_listing_brands(src), "seller_listing_id", "left")
        .join(channels, "sales_channel_id", "left")
        .join(statuses, "order_status_id", "left")
    )


def enrich_order_lines(src: Sources, zone: str) -> DataFrame:
    lines = order_lines(src)
    return lines.select(
        "order_id",
        "order_item_id",
        local_date(F.col("purchase_date"), zone).alias("order_date_pst"),
        "channel",
        "status",
        "partner",
        "vendor",
        F.coalesce(F.col("partner"), F.col("vendor")).alias("partner_brand"),
        restored_quantity().cast("bigint").alias("qty"),
        restored_price().alias("price"),
        restored_discount().alias("discount"),
    )


def channel_orders_since(src: Sources, orders: DataFrame, start: dt.date, channel: str, zone: str) -> DataFrame:
    """Orders of one sales channel with their local date, on or after ``start``.

    A raw UTC bound one day before ``start`` lets the scan skip old orders; the
    exact test on the local date follows.
    """
    wanted = src.codes("sales_channel").where(F.col("code_name") == F.lit(channel))
    return (
        orders.where(F.col("purchase_date") >= F.lit(start - dt.timedelta(days=1)).cast("timestamp_ntz"))
        .join(wanted.select(F.col("code_id").alias("sales_channel_id")), "sales_channel_id", "left_semi")
        .withColumn("order_date_pst", local_date(F.col("purchase_date"), zone))
        .where(F.col("order_date_pst") >= lit_date(start))
    )


def status_report(branded: DataFrame, quantity: Column, price: Column, discount: Column, excluded: Sequence[str]) -> DataFrame:
    """Sums per local day, brand and status of rows whose vendor is known and whose brands aren't excluded."""
    excluded = list(excluded)
    kept = branded.where(
        F.col("vendor").isNotNull()
        & ~F.col("vendor").isin(excluded)
        & (F.col("partner").isNull() | ~F.col("partner").isin(excluded))
    )
    report = kept.groupBy(
        "order_date_pst", F.coalesce(F.col("partner"), F.col("vendor")).alias("partner_brand"), "status"
    ).agg(
        F.sum(quantity).cast("bigint").alias("tot_quantity"),
        F.sum(price).cast(SUM_MONEY).alias("tot_item_price"),
        F.sum(discount).cast(SUM_MONEY).alias("tot_promo_discount"),
    )
    return report.withColumn(
        "total_gross_revenue", (F.col("tot_item_price") + F.col("tot_promo_discount")).cast("decimal(29,2)")
    )


def sums_by_seller_listing(lines: DataFrame, *keys: str | Column) -> DataFrame:
    """Restored values summed per seller listing and ``keys``, before any brand is looked up.

    One seller listing can hold a large share of all lines; summed first, it
    reaches the look-up as a few rows.
    """
    return lines.groupBy("seller_listing_id", *keys).agg(
        F.sum(restored_quantity()).alias("qty"), F.sum(restored_price()).alias("price"), F.sum(restored_discount()).alias("discount")
    )


def daily_order_status(src: Sources, start: dt.date, channel: str, zone: str, excluded: Sequence[str]) -> DataFrame:
    """Quantity, price, discount and gross revenue per local day, brand and status of one sales channel."""
    orders = channel_orders_since(src, src.channel_orders, start, channel, zone).withColumnRenamed("id", "order_id")
    lines = orders.select("order_id", "order_date_pst", "order_status_id").join(src.order_items, "order_id")
    sums = sums_by_seller_listing(lines, "order_date_pst", "order_status_id")
    branded = sums.join(seller_listing_brands(src), "seller_listing_id", "left").join(
        src.code_names("order_status", "order_status_id", "status"), "order_status_id", "left"
    )
    return status_report(branded, F.col("qty"), F.col("price"), F.col("discount"), excluded)


def streamed_order_status(
    src: Sources, orders: DataFrame, items: DataFrame, start: dt.date, channel: str, zone: str, excluded: Sequence[str]
) -> DataFrame:
    """The same report in one aggregation step, which is all that a stream of items allows."""
    lines = order_lines(src, channel_orders_since(src, orders, start, channel, zone), items, how="inner")
    return status_report(lines, restored_quantity(), restored_price(), restored_discount(), excluded)


def order_size_profile(src: Sources, zone: str) -> DataFrame:
    """How large orders are: counts, units and gross value per channel, local month and number of lines.

    A line counts once, by its latest version.  Orders without lines have size 0,
    lines without an order are left out.  Every step up to the last grouping goes
    by order, so tables stored by order id are not shuffled before it.
    """
    version = F.struct("updated_at", "created_at", restored_quantity().alias("qty"), (F.coalesce(restored_price(), F.lit(0)) + restored_discount()).alias("value"))
    lines = src.order_items.groupBy("order_id", "order_item_id").agg(F.max(version).alias("line"))
    sizes = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("line.qty").alias("units"), F.sum("line.value").alias("value")
    )
    placed = src.channel_orders.select(F.col("id").alias("order_id"), "sales_channel_id", F.trunc(local_date(F.col("purchase_date"), zone), "month").alias("month"))
    profile = (
        placed.join(sizes, "order_id", "left")
        .groupBy("sales_channel_id", "month", F.coalesce("n_lines", F.lit(0)).alias("n_lines"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum("value"), F.lit(0)).cast(SUM_MONEY).alias("gross_value"),
        )
    )
    channels = src.code_names("sales_channel", "sales_channel_id", "channel")
    return profile.join(channels, "sales_channel_id", "left").select("channel", "month", "n_lines", "orders", "units", "gross_value")


def order_report_sort(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_last("partner_brand"), F.asc_nulls_last("order_date_pst"), F.asc_nulls_last("status"))


def order_items_on(items: DataFrame, day: dt.date) -> DataFrame:
    """Every item row created on ``day`` (stored wall time, no zone conversion)."""
    lo = F.lit(day).cast("timestamp_ntz")
    hi = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    return items.where((F.col("created_at") >= lo) & (F.col("created_at") < hi))


def cancellation_rate_by_brand(src: Sources, zone: str, cancelled_status: str) -> DataFrame:
    """Share of ordered units cancelled, per brand and local purchase month."""
    orders = src.channel_orders.select(
        F.col("id").alias("order_id"), F.trunc(local_date(F.col("purchase_date"), zone), "month").alias("month"), "order_status_id"
    )
    lines = orders.join(src.order_items.where(F.col("order_item_id").isNotNull()), "order_id")
    branded = (
        sums_by_seller_listing(lines, "month", "order_status_id")
        .join(seller_listing_brands(src), "seller_listing_id", "left")
        .join(src.code_names("order_status", "order_status_id", "status"), "order_status_id", "left")
    )
    cancelled = F.when(F.col("status") == F.lit(cancelled_status), F.col("qty")).otherwise(F.lit(0))
    out = branded.groupBy(F.coalesce(F.col("partner"), F.col("vendor")).alias("partner_brand"), "month").agg(
        F.sum("qty").cast("bigint").alias("total_units"), F.sum(cancelled).cast("bigint").alias("cancelled_units")
    )
    return out.withColumn("cancel_rate", safe_ratio(F.col("cancelled_units"), F.col("total_units")))


def order_values(src: Sources) -> DataFrame:
    """Value per order: item price, else initial price, summed over every item row."""
    values = src.order_items.groupBy("order_id").agg(F.sum(restored_price()).alias("order_value"))
    return values.where(F.col("order_value").isNotNull())


def approx_order_value_quantiles(src: Sources, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per sales channel.

    ``percentile_approx`` keeps a mergeable quantile sketch per channel, so a
    channel holding most orders never gathers its values in one task; with
    the default accuracy the rank error is at most 0.01 % of the orders.
    """
    orders = src.channel_orders.select(F.col("id").alias("order_id"), "sales_channel_id")
    channels = src.code_names("sales_channel", "sales_channel_id", "channel")
    valued = order_values(src).join(orders, "order_id", "inner").join(channels, "sales_channel_id", "left")
    q = F.percentile_approx(F.col("order_value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return valued.groupBy("channel").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "channel",
        "orders",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
