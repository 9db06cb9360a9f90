"""Sell-through: revenue and units by sale time and brand on one marketplace group.

The 15-column catalog dimension is reduced, for each report, to the few
columns the report groups by plus a ``weight`` (how many catalog rows a
listing has for that brand).  Sales are pre-summed per listing and sale
hour before the join, and sums are multiplied by the weight: the result is
the same as joining every catalog row, without fanning out fact rows.
Brand names are reported as stored (no family canonicalisation).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.catalog import active_listing_catalog
from shelfwise.operators.sales import REVENUE, weighted
from shelfwise.sources.tables import Sources


def _ts(d: dt.date):
    return F.lit(d).cast("timestamp_ntz")


def catalog_weights(catalog: DataFrame, keys: Sequence[str]) -> DataFrame:
    return catalog.groupBy("listing_id", *keys).agg(F.count(F.lit(1)).alias("weight"))


def sell_through(
    src: Sources,
    label: str,
    country: str,
    group: str,
    start: dt.date,
    end: dt.date | None = None,
    grain: str = "raw",
) -> DataFrame:
    """Revenue and units per sale time and brand for one country and marketplace group.

    ``grain="raw"`` groups by the stored sale time (hourly), ``grain="day"``
    by its calendar date.  Sales without a catalog row in the group drop.
    """
    sales = src.listing_sales.where((F.col("country_code") == F.lit(country)) & (F.col("order_date") >= _ts(start)))
    if end is not None:
        sales = sales.where(F.col("order_date") < _ts(end))
    time_col = "order_date" if grain == "raw" else "order_day"
    if grain == "day":
        sales = sales.withColumn("order_day", F.to_date("order_date"))
    elif grain != "raw":
        raise ValueError(f"unknown grain {grain!r}")
    per_listing = sales.groupBy("listing_id", time_col).agg(
        F.sum("converted_revenue").alias("revenue"), F.sum("quantity").alias("units")
    )
    catalog = active_listing_catalog(src, label).where(F.col("marketplace") == F.lit(group))
    weights = catalog_weights(catalog, ["catalog_brand"])
    return (
        per_listing.join(weights, "listing_id", "inner")
        .groupBy(time_col, "catalog_brand")
        .agg(
            F.sum(weighted(F.col("revenue"))).cast(REVENUE).alias("converted_revenue"),
            F.sum(weighted(F.col("units"))).cast("bigint").alias("quantity_sold"),
        )
    )


def sort_sell_through(df: DataFrame, time_col: str = "order_date") -> DataFrame:
    return df.orderBy(F.asc_nulls_last("catalog_brand"), F.asc_nulls_last(time_col))


def sell_through_deduped(src: Sources, label: str, country: str, group: str, start: dt.date) -> DataFrame:
    """Daily sell-through where a sale counts once per distinct brand of its listing."""
    sales = src.listing_sales.where((F.col("country_code") == F.lit(country)) & (F.col("order_date") >= _ts(start)))
    per_listing = sales.groupBy("listing_id", F.to_date("order_date").alias("order_day")).agg(
        F.sum("converted_revenue").alias("revenue"), F.sum("quantity").alias("units")
    )
    brands = (
        active_listing_catalog(src, label)
        .where(F.col("marketplace") == F.lit(group))
        .select("listing_id", "catalog_brand")
        .distinct()
    )
    return (
        per_listing.join(brands, "listing_id", "inner")
        .groupBy("order_day", "catalog_brand")
        .agg(
            F.sum("revenue").cast(REVENUE).alias("converted_revenue"),
            F.sum("units").cast("bigint").alias("quantity_sold"),
        )
    )


def marketplace_sell_through_all(src: Sources, label: str, start: dt.date) -> DataFrame:
    """Daily sell-through for every sale country and marketplace group in one pass."""
    sales = src.listing_sales.where(F.col("order_date") >= _ts(start))
    per_listing = sales.groupBy("listing_id", "country_code", F.to_date("order_date").alias("order_day")).agg(
        F.sum("converted_revenue").alias("revenue"), F.sum("quantity").alias("units")
    )
    weights = catalog_weights(active_listing_catalog(src, label), ["marketplace", "catalog_brand"])
    return (
        per_listing.join(weights, "listing_id", "inner")
        .groupBy("country_code", "marketplace", "order_day", "catalog_brand")
        .agg(
            F.sum(weighted(F.col("revenue"))).cast(REVENUE).alias("converted_revenue"),
            F.sum(weighted(F.col("units"))).cast("bigint").alias("quantity_sold"),
        )
    )
