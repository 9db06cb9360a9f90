"""Branded actual sales at day and week grain.

Hourly sales are summed to (listing, day) before the brand lookup.  Spark
combines map-side, so a listing that carries a large share of all rows
shrinks to one row per day before any shuffle, and the join to the brand
weights runs on the reduced rows.  Sums skip NULLs and are NULL only when
every input is NULL, as SQL sums are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import sunday_week
from shelfwise.operators.catalog import listing_brand_weights
from shelfwise.sources.tables import Sources

REVENUE = "decimal(28,2)"


def weighted(value: Column, weight: str = "weight") -> Column:
    """A partial sum counted ``weight`` times; unmatched rows count once."""
    return value * F.coalesce(F.col(weight), F.lit(1))


def scorecard_sales(src: Sources, countries: Sequence[str]) -> DataFrame:
    """Sales rows in the given countries (compared exactly as stored)."""
    return src.listing_sales.where(F.col("country_code").isin(list(countries)))


def daily_brand_sales(src: Sources, countries: Sequence[str], rules, start=None, end=None) -> DataFrame:
    """Revenue and units per canonical brand and calendar day.

    Every sale counts once per brand row of its listing; sales of unknown
    listings keep a NULL brand.  ``start``/``end`` optionally bound the days
    (inclusive start, exclusive end) so a report that needs only a window
    reads only that window.
    """
    sales = scorecard_sales(src, countries).withColumn("order_day", F.to_date("order_date"))
    if start is not None:
        sales = sales.where(F.col("order_date") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        sales = sales.where(F.col("order_date") < F.lit(end).cast("timestamp_ntz"))
    per_listing_day = sales.groupBy("listing_id", "order_day").agg(
        F.sum("converted_revenue").alias("revenue"), F.sum("quantity").alias("units")
    )
    weights = listing_brand_weights(src, rules)
    return (
        per_listing_day.join(weights, "listing_id", "left")
        .groupBy("catalog_brand", "order_day")
        .agg(
            F.sum(weighted(F.col("revenue"))).cast(REVENUE).alias("revenue"),
            F.sum(weighted(F.col("units"))).cast("bigint").alias("units"),
        )
    )


def weekly_brand_sales(daily: DataFrame) -> DataFrame:
    """Roll brand-days up to Sunday-starting weeks."""
    return (
        daily.groupBy("catalog_brand", sunday_week(F.col("order_day")).alias("week_start"))
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("units").cast("bigint").alias("units"))
    )


def monthly_brand_sales(daily: DataFrame) -> DataFrame:
    """Roll brand-days up to calendar months."""
    return daily.groupBy("catalog_brand", F.trunc("order_day", "month").alias("month")).agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("units").cast("bigint").alias("units")
    )
