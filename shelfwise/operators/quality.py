"""Data-quality checks run before the reports.

Each check counts the rows that break one rule.  All rules of a check are
computed as conditional counts in a handful of aggregates and then unpivoted
into ``(rule, bad_rows)``, so every rule is present, with 0 when clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import Sources


def _count_where(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _unpivot(counts: DataFrame, rules: list[str]) -> DataFrame:
    """One-row frame of counts -> ``(rule, bad_rows)`` rows in rule order."""
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("bad_rows")) for r in rules])
    return counts.select(F.inline(pairs))


def _exists(keys: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys tagged with a marker column, for a left join that never fans out."""
    return keys.where(F.col(key).isNotNull()).select(key).distinct().withColumn(f"_has_{key}", F.lit(True))


CATALOG_RULES = [
    "listing_no_product",
    "product_no_brand",
    "price_unknown_seller",
    "price_unknown_listing",
    "duplicate_listing_id",
    "listing_without_price",
    "seller_listing_orphan",
    "vendor_unknown",
]


def catalog_integrity_check(src: Sources) -> DataFrame:
    listings, prices, products, sl = src.listings, src.listing_prices, src.products, src.seller_listings
    product_ids = _exists(products.select(F.col("id").alias("pid")), "pid")
    priced = _exists(prices.select(F.col("l_id").alias("lid")), "lid")
    listing_rows = (
        listings.join(product_ids, listings["product_id"] == product_ids["pid"], "left")
        .join(priced, listings["id"] == priced["lid"], "left")
        .agg(
            _count_where(F.col("_has_pid").isNull()).alias("listing_no_product"),
            _count_where(F.col("_has_lid").isNull()).alias("listing_without_price"),
        )
    )
    dup = (
        listings.where(F.col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(_count_where(F.col("n") > 1).alias("duplicate_listing_id"))
    )
    brand_parents = _exists(
        src.codes("brand_level").where(F.col("is_terminal_level") == F.lit(True)).select(F.col("parent_id").alias("bp")),
        "bp",
    )
    product_rows = products.join(brand_parents, products["partner_id"] == brand_parents["bp"], "left").agg(
        _count_where(F.col("_has_bp").isNull()).alias("product_no_brand")
    )
    sellers = _exists(src.codes("seller").select(F.col("code_id").alias("sid")), "sid")
    listing_ids = _exists(listings.select(F.col("id").alias("lid2")), "lid2")
    price_rows = (
        prices.join(sellers, prices["seller_id"] == sellers["sid"], "left")
        .join(listing_ids, prices["l_id"] == listing_ids["lid2"], "left")
        .agg(
            _count_where(F.col("_has_sid").isNull()).alias("price_unknown_seller"),
            _count_where(F.col("_has_lid2").isNull()).alias("price_unknown_listing"),
        )
    )
    business_ids = _exists(listings.select(F.col("listing_id").alias("blid")), "blid")
    vendors = _exists(src.codes("vendor").select(F.col("code_id").alias("vid")), "vid")
    sl_rows = (
        sl.join(business_ids, sl["catalog_listing_id"] == business_ids["blid"], "left")
        .join(vendors, sl["vendor_id"] == vendors["vid"], "left")
        .agg(
            _count_where(F.col("_has_blid").isNull()).alias("seller_listing_orphan"),
            _count_where(F.col("_has_vid").isNull()).alias("vendor_unknown"),
        )
    )
    counts = listing_rows.crossJoin(dup).crossJoin(product_rows).crossJoin(price_rows).crossJoin(sl_rows)
    return _unpivot(counts, CATALOG_RULES)


ORDER_RULES = [
    "item_no_order",
    "order_no_items",
    "item_unknown_listing",
    "order_unknown_status",
    "order_unknown_channel",
    "item_versioned",
    "item_exact_repeat",
]


def order_integrity_check(src: Sources) -> DataFrame:
    orders, items = src.channel_orders, src.order_items
    order_ids = _exists(orders.select(F.col("id").alias("oid")), "oid")
    item_orders = _exists(items.select(F.col("order_id").alias("ioid")), "ioid")
    seller_listing_ids = _exists(src.seller_listings.select(F.col("id").alias("slid")), "slid")
    statuses = _exists(src.codes("order_status").select(F.col("code_id").alias("stid")), "stid")
    channels = _exists(src.codes("sales_channel").select(F.col("code_id").alias("chid")), "chid")
    item_rows = (
        items.join(order_ids, items["order_id"] == order_ids["oid"], "left")
        .join(seller_listing_ids, items["seller_listing_id"] == seller_listing_ids["slid"], "left")
        .agg(
            _count_where(F.col("_has_oid").isNull()).alias("item_no_order"),
            _count_where(F.col("_has_slid").isNull()).alias("item_unknown_listing"),
        )
    )
    order_rows = (
        orders.join(item_orders, orders["id"] == item_orders["ioid"], "left")
        .join(statuses, orders["order_status_id"] == statuses["stid"], "left")
        .join(channels, orders["sales_channel_id"] == channels["chid"], "left")
        .agg(
            _count_where(F.col("_has_ioid").isNull()).alias("order_no_items"),
            _count_where(F.col("_has_stid").isNull()).alias("order_unknown_status"),
            _count_where(F.col("_has_chid").isNull()).alias("order_unknown_channel"),
        )
    )
    # The distinct rows of a line are its versions; the others are exact repeats.
    lines = items.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(F.struct(*items.columns)).alias("versions"))
    versions = lines.agg(
        _count_where(F.col("versions") > 1).alias("item_versioned"), F.sum(F.col("copies") - F.col("versions")).cast("bigint").alias("item_exact_repeat")
    )
    counts = item_rows.crossJoin(order_rows).crossJoin(versions)
    return _unpivot(counts, ORDER_RULES)
