"""Distinct listings and typical prices per brand for any period, from summaries kept per day.

Distinct counts and quantiles of two days can't be added up, but their
sketches can be merged.  One row per brand and day holds both, so a report over
a year reads a few thousand small rows instead of the year's sales.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType

from shelfwise.functions.dates import lit_date
from shelfwise.operators.catalog import distinct_listing_brands
from shelfwise.sources.sinks import read_written, replace_partitions
from shelfwise.sources.tables import Sources

#: Sketch sizes: about 1 % error (one standard deviation) of distinct counts, and 0.5 % of ranks.
DISTINCT_BITS = 14
RANK_ITEMS = 1000
SUMMARIES = StructType([
    StructField("catalog_brand", StringType()), StructField("order_day", DateType()), StructField("sales", LongType()),
    StructField("listings", BinaryType()), StructField("prices", BinaryType()),
])


def daily_summaries(src: Sources, sales: DataFrame, countries: Sequence[str], rules) -> DataFrame:
    """One summary per brand and day: number of sales, sketch of their listings, sketch of their unit prices.

    A sale counts once per distinct brand of its listing.  Days of ``sales``
    without any in ``countries`` keep one row without figures, so that loading it replaces an older summary.
    """
    day = F.to_date("order_date").alias("order_day")
    price = F.when((F.col("converted_revenue") > 0) & (F.col("quantity") > 0), F.col("converted_revenue").cast("double") / F.col("quantity"))
    per_listing = (
        sales.where(F.col("country_code").isin(list(countries)))
        .groupBy("listing_id", day)
        .agg(F.count("*").alias("sales"), F.kll_sketch_agg_double(price, RANK_ITEMS).alias("prices"))
    )
    found = (
        per_listing.join(distinct_listing_brands(src, rules), "listing_id", "left")
        .groupBy("catalog_brand", "order_day")
        .agg(F.sum("sales").alias("sales"), F.hll_sketch_agg("listing_id", DISTINCT_BITS).alias("listings"), F.kll_merge_agg_double("prices", RANK_ITEMS).alias("prices"))
    )
    return sales.select(day).distinct().join(found, "order_day", "left").select(*SUMMARIES.names)


def store_summaries(spark: SparkSession, summaries: DataFrame, path: str) -> None:
    """Put the summaries into the table at ``path``, replacing those of the same days."""
    replace_partitions(spark, summaries, path, "order_day")


def reach_by_period(spark: SparkSession, path: str, periods: Mapping[str, tuple[dt.date, dt.date] | None]) -> DataFrame:
    """Sales, distinct listings, and median and 90th percentile prices per brand and period, from stored summaries alone.

    ``periods`` maps names to first and last day, or to None for all days.
    """
    names = [F.when(F.col("order_day").between(*map(lit_date, days)) if days else F.lit(True), F.lit(name)) for name, days in periods.items()]
    rows = read_written(spark, path, SUMMARIES).where("sales is not null")
    merged = (
        rows.withColumn("period", F.explode(F.array_compact(F.array(*names))))
        .groupBy("catalog_brand", "period")
        .agg(F.sum("sales").alias("sales"), F.hll_union_agg("listings").alias("listings"), F.kll_merge_agg_double("prices", RANK_ITEMS).alias("prices"))
    )
    quantile = lambda rank: F.when(F.kll_sketch_get_n_double("prices") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(rank)))
    return merged.select(
        "catalog_brand", "period", "sales",
        F.hll_sketch_estimate("listings").cast("double").alias("approx_listings"),
        quantile(0.5).alias("price_p50"), quantile(0.9).alias("price_p90"),
    )
