"""Item demand forecast: current versions, overrides and the 13-week horizon.

The forecast is keyed by item family (``master_id``), marketplace and the
Monday of a week.  Spreading a week over its seven days and regrouping them
into Sunday weeks only decides how many of the week's days fall inside the
horizon, so the horizon totals are computed arithmetically
(``units * days_inside / 7``) without materialising seven rows per forecast
row; ``spread_weekly_to_daily`` keeps the day-level view for reports that
need it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import DAY, lit_date, monday_week
from shelfwise.operators.catalog import listing_items, master_brand_weights
from shelfwise.sources.tables import Sources

FORECAST_COLUMNS = (
    "master_id", "marketplace_id", "week_start", "effective_start_date", "effective_end_date",
    "base_rate", "base_rate_overwrite", "promo_increase", "promo_increase_overwrite",
    "seasonal_increase", "seasonal_increase_overwrite",
)


def current_forecast(src: Sources, allowed: Sequence[str]) -> DataFrame:
    """Open-ended forecast versions on the allowed marketplaces (names match exactly)."""
    markets = src.codes("forecast_marketplace").where(F.col("code_name").isin(list(allowed)))
    keys = markets.select(F.col("code_id").alias("marketplace_id"))
    return (
        src.demand_forecasts.where(F.col("effective_end_date").isNull())
        .join(keys, "marketplace_id", "left_semi")
        .select(*FORECAST_COLUMNS)
    )


def weekly_units() -> Column:
    """Base + promotion + seasonal; each is its override, else its model value, else 0."""
    parts = [
        F.coalesce(F.col(f"{name}_overwrite"), F.col(name), F.lit(0))
        for name in ("base_rate", "promo_increase", "seasonal_increase")
    ]
    return (parts[0] + parts[1] + parts[2]).alias("weekly_units")


def resolve_forecast_overrides(current: DataFrame) -> DataFrame:
    return current.select("master_id", "marketplace_id", "week_start", weekly_units())


def forecast_version_as_of(src: Sources, day: dt.date) -> DataFrame:
    """Every forecast row whose validity period covers ``day``."""
    d = lit_date(day)
    return src.demand_forecasts.where(
        (F.col("effective_start_date") <= d)
        & (F.col("effective_end_date").isNull() | (F.col("effective_end_date") >= d))
    ).select(*FORECAST_COLUMNS)


def is_monday(c: Column) -> Column:
    return F.dayofweek(c) == F.lit(2)


def spread_weekly_to_daily(resolved: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each Monday-keyed week starting in ``[start, end)`` gives its seven days 1/7 each.

    Rows keyed on other weekdays are ignored.  Output: one row per
    ``(master_id, marketplace_id, day)`` with the summed ``daily_units``.
    """
    rows = resolved.where(
        is_monday(F.col("week_start"))
        & (F.col("week_start") >= lit_date(start))
        & (F.col("week_start") < lit_date(end))
    )
    days = rows.select(
        "master_id",
        "marketplace_id",
        F.explode(F.sequence(F.col("week_start"), F.date_add(F.col("week_start"), 6))).alias("day"),
        (F.col("weekly_units").cast("double") / F.lit(7.0)).alias("daily_units"),
    )
    return days.groupBy("master_id", "marketplace_id", "day").agg(F.sum("daily_units").alias("daily_units"))


def days_inside(week_start: Column, start: dt.date, end: dt.date) -> Column:
    """How many of the seven days ``week_start .. week_start+6`` lie in ``[start, end)``."""
    lo = F.greatest(week_start, lit_date(start))
    hi = F.least(F.date_add(week_start, 7), lit_date(end))
    return F.greatest(F.datediff(hi, lo), F.lit(0))


def horizon_units_by_item(
    resolved: DataFrame, start: dt.date, end: dt.date, align: str = "scorecard", day_end: dt.date | None = None
) -> DataFrame:
    """Forecast units per item family inside the horizon ``[start, end)``.

    ``align="scorecard"`` counts Monday-keyed weeks starting inside the
    horizon and only their days before ``day_end`` (default ``end``): with a
    Sunday horizon that is 90 of the 91 days, because the last spread day is a
    Sunday that opens a week outside the horizon.  ``align="calendar"``
    weights every Monday-keyed week by its true overlap with the horizon.
    """
    monday = is_monday(F.col("week_start"))
    if align == "calendar":
        rows = resolved.where(
            monday & (F.col("week_start") > lit_date(start - 7 * DAY)) & (F.col("week_start") < lit_date(end))
        )
        inside = days_inside(F.col("week_start"), start, end)
    elif align == "scorecard":
        rows = resolved.where(monday & (F.col("week_start") >= lit_date(start)) & (F.col("week_start") < lit_date(end)))
        inside = days_inside(F.col("week_start"), start, day_end or end)
    else:
        raise ValueError(f"unknown alignment {align!r}")
    return rows.groupBy("master_id").agg(
        F.sum(F.col("weekly_units").cast("double") * inside / F.lit(7.0)).alias("units"),
        F.count(F.lit(1)).alias("forecast_rows"),
    )


def demand_forecast_horizon(
    src: Sources,
    resolved: DataFrame,
    rules,
    start: dt.date,
    end: dt.date,
    weeks: int,
    align: str = "scorecard",
    suffix: str = "_im",
) -> DataFrame:
    """Item-forecast units per brand over the horizon and the weekly run rate.

    Units go to the brand of every product of the item family (NULL brand
    when the family has no product or brand).  Forecasts are summed per item
    family before the brand lookup, so the join runs on item-family rows.
    """
    per_item = horizon_units_by_item(resolved, start, end, align)
    brands = master_brand_weights(src, rules)
    total = f"fcst_13w_units_total{suffix}"
    rate = f"fcst_13w_units_run_rate{suffix}"
    return (
        per_item.join(brands, "master_id", "left")
        .groupBy("catalog_brand")
        .agg(F.sum(F.col("units") * F.coalesce(F.col("weight"), F.lit(1))).alias(total))
        .withColumn(rate, F.col(total) / F.lit(float(weeks)))
    )


def forecast_brands(src: Sources, resolved: DataFrame, rules, start: dt.date, end: dt.date) -> DataFrame:
    """Brands with any spread forecast day in the horizon (NULL for unbranded families)."""
    items = resolved.where(
        is_monday(F.col("week_start")) & (F.col("week_start") >= lit_date(start)) & (F.col("week_start") < lit_date(end))
    ).select("master_id").distinct()
    brands = master_brand_weights(src, rules).select("master_id", "catalog_brand")
    return items.join(brands, "master_id", "left").select("catalog_brand").distinct()


def forecast_accuracy_by_lead(
    src: Sources, allowed: Sequence[str], countries: Sequence[str], rules, start: dt.date, end: dt.date, leads: Sequence[int]
) -> DataFrame:
    """How far forecasts missed sales per brand, for the versions in force so many weeks (``leads``) before each week.

    Covers the Monday-keyed weeks starting in ``[start, end)``.  All leads come from
    one pass over the forecasts: a version is copied only to the leads at which it was in force.  Errors are taken
    per item family and week, then summed per family before the brand look-up.
    """
    week = F.col("week_start")
    made = lambda lead: F.date_sub(week, lead * 7)
    in_force = lambda lead: (F.col("effective_start_date") <= made(lead)) & (F.col("effective_end_date").isNull() | (F.col("effective_end_date") >= made(lead)))
    markets = src.codes("forecast_marketplace").where(F.col("code_name").isin(list(allowed))).select(F.col("code_id").alias("marketplace_id"))
    expected = (
        src.demand_forecasts.where(is_monday(week) & (week >= lit_date(start)) & (week < lit_date(end)))
        .join(markets, "marketplace_id", "left_semi")
        .select("master_id", "week_start", weekly_units(), F.explode(F.filter(F.array(*map(F.lit, leads)), in_force)).alias("lead_weeks"))
        .groupBy("master_id", "week_start", "lead_weeks")
        .agg(F.sum("weekly_units").cast("double").alias("forecast"))
    )
    at = lambda day: F.lit(day).cast("timestamp_ntz")
    sold = (
        src.listing_sales.where(F.col("country_code").isin(list(countries)) & (F.col("order_date") >= at(start)) & (F.col("order_date") < at(end)))
        .groupBy("listing_id", monday_week(F.to_date("order_date")).alias("week_start"))
        .agg(F.sum("quantity").alias("units"))
        .join(listing_items(src), "listing_id")
        .groupBy("master_id", "week_start")
        .agg(F.sum("units").alias("actual"))
    )
    names = ["item_weeks", "forecast_units", "actual_units", "abs_error"]
    per_item = (
        expected.join(sold, ["master_id", "week_start"], "left")
        .withColumn("actual", F.coalesce("actual", F.lit(0)))
        .groupBy("master_id", "lead_weeks")
        .agg(F.count("*").alias("item_weeks"), F.sum("forecast").alias("forecast_units"), F.sum("actual").alias("actual_units"), F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("abs_error"))
    )
    brands = master_brand_weights(src, rules).select("master_id", "catalog_brand")
    return (
        per_item.join(brands, "master_id", "left")
        .groupBy("catalog_brand", "lead_weeks")
        .agg(*[F.sum(name).alias(name) for name in names])
        .withColumn("error_rate", F.when(F.col("actual_units") != 0, F.col("abs_error") / F.col("actual_units")))
    )
