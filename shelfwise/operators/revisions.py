"""Versions of a sale: which rows are usable, which one holds, and how reports moved between versions.

Rows with the same listing, hour and country are versions of one sale.  The
one loaded last holds; before that, an earlier one did, or the sale was not known yet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import sunday_week
from shelfwise.operators.catalog import distinct_listing_brands
from shelfwise.operators.sales import REVENUE
from shelfwise.sources.tables import Sources

SALES_KEY = ["listing_id", "order_date", "country_code"]
#: Days from the start of a week to the morning on which the scorecard first reports it.
FIRST_REPORT_AFTER = 10


def sales_failed_rule() -> Column:
    """Name of the first validation rule a sales row breaks, NULL when valid."""
    country_ok = F.coalesce(F.col("country_code").rlike(r"^[A-Z]{2}\z"), F.lit(False))
    return (
        F.when(~country_ok, F.lit("country_code_not_two_upper_letters"))
        .when(F.col("quantity").isNull(), F.lit("quantity_null"))
        .when(F.col("converted_revenue").isNull(), F.lit("revenue_null"))
    )


def sales_version_order() -> list[Column]:
    """Latest load wins; ties go to the larger revenue, then the larger quantity."""
    return [F.col("loaded_at"), F.col("converted_revenue"), F.col("quantity")]


def weekly_sales_revisions(src: Sources, countries: Sequence[str], rules) -> DataFrame:
    """Weekly sales per brand as first reported and as known now, with the difference explained.

    ``late_`` is what arrived only after the first report and ``restated_`` what
    changed in sales known by then, so final = first + late + restated.  Both
    versions of every sale come from one aggregate over its rows.  A sale
    counts once per distinct brand of its listing.
    """
    good = src.listing_sales.where(F.col("country_code").isin(list(countries)) & sales_failed_rule().isNull())
    week = sunday_week(F.to_date("order_date"))
    in_time = F.col("loaded_at") < F.date_add(week, FIRST_REPORT_AFTER).cast("timestamp_ntz")
    version = F.struct(*[part.alias(name) for part, name in zip(sales_version_order(), ("loaded_at", "revenue", "units"))])
    sales = good.groupBy(*SALES_KEY).agg(F.max(version).alias("final"), F.max(F.when(in_time, version)).alias("first"))

    known = F.col("first").isNotNull()
    sums = []
    for measure, kind in (("revenue", REVENUE), ("units", "bigint")):
        first, final = F.col(f"first.{measure}"), F.col(f"final.{measure}")
        parts = {"first": F.when(known, first), "late": F.when(~known, final), "restated": F.when(known, final - first), "final": final}
        sums += [F.coalesce(F.sum(part), F.lit(0)).cast(kind).alias(f"{name}_{measure}") for name, part in parts.items()]
    names = ["first_revenue", "late_revenue", "restated_revenue", "final_revenue", "first_units", "late_units", "restated_units", "final_units"]
    per_listing = sales.groupBy("listing_id", week.alias("week_start")).agg(*sums)
    branded = per_listing.join(distinct_listing_brands(src, rules), "listing_id", "left").groupBy("catalog_brand", "week_start")
    return branded.agg(*[F.sum(name).cast(per_listing.schema[name].dataType).alias(name) for name in names])
