"""What changed a brand's revenue from one year to the next: listings gained or lost, volume, or price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import DAY, ReportingCalendar
from shelfwise.operators.catalog import listing_brand_weights
from shelfwise.operators.sales import REVENUE, scorecard_sales
from shelfwise.sources.tables import Sources


def revenue_change_drivers(src: Sources, countries: Sequence[str], rules, cal: ReportingCalendar) -> DataFrame:
    """Each brand's change in year-to-date revenue, split into five parts that add up to it.

    A listing without sales in the earlier year is new, one without sales this
    year is lost.  For the others, the change in units at last year's unit price is
    volume and the rest is price; where either year has no positive units,
    no price can be told and the change counts as other.  Sales are summed per listing
    first; as in the scorecard, they count once per catalog row that leads to the brand.
    """
    at = lambda day: F.lit(day).cast("timestamp_ntz")
    between = lambda first, last: (F.col("order_date") >= at(first)) & (F.col("order_date") < at(last + DAY))
    years = {"now": between(cal.ytd_start, cal.last_week_end), "before": between(cal.ytd_start_yoy, cal.ytd_end_yoy)}
    sums = []
    for year, inside in years.items():
        sums += [F.coalesce(F.sum(F.when(inside, F.col(column))), F.lit(0)).alias(f"{name}_{year}") for name, column in (("revenue", "converted_revenue"), ("units", "quantity"))]
        sums.append(F.count_if(inside).alias(f"sales_{year}"))
    per_listing = scorecard_sales(src, countries).where(years["now"] | years["before"]).groupBy("listing_id").agg(*sums)

    change = F.col("revenue_now") - F.col("revenue_before")
    volume = F.col("revenue_before").cast("double") * (F.col("units_now") - F.col("units_before")) / F.col("units_before")
    kind = (
        F.when(F.col("sales_before") == 0, "new").when(F.col("sales_now") == 0, "lost")
        .when((F.col("units_now") > 0) & (F.col("units_before") > 0), "priced").otherwise("other")
    )
    split = per_listing.select("listing_id", change.alias("change"), kind.alias("kind"), F.when(kind == "priced", volume).alias("volume"))
    weight = F.coalesce("weight", F.lit(1))
    total = lambda value, *kinds: F.coalesce(F.sum(F.when(F.col("kind").isin(*kinds), value * weight)), F.lit(0))
    money = lambda *kinds: total(F.col("change"), *kinds).cast(REVENUE)
    return (
        split.join(listing_brand_weights(src, rules), "listing_id", "left")
        .groupBy("catalog_brand")
        .agg(
            money("new", "lost", "priced", "other").alias("rev_change"),
            money("new").alias("new_rev"),
            money("lost").alias("lost_rev"),
            F.round(total(F.col("volume"), "priced"), 6).alias("volume_rev"),
            F.round(total(F.col("change").cast("double") - F.col("volume"), "priced"), 6).alias("price_rev"),
            money("other").alias("other_rev"),
        )
    )
