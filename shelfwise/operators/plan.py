"""Monthly finance plan spread to days by last year's daily sales profile.

A brand's plan for a month is allocated to days by the share each day of the
same month last year had in that brand's units; a brand without history
falls back to the average share over all brands, and a day with no average
to an even ``1 / days in month``.  Shares match on month number and day of
month, and nothing is renormalised.  Every intermediate relation here is at
most brands x days, so joins against the day spine stay small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.brands import canonical_brand
from shelfwise.functions.dates import day_range, lit_date, sunday_week
from shelfwise.functions.months import month_start_of_label

PLAN_UNITS = "decimal(28,4)"


def normalize_plan_months(plan: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Plan rows with ``month_start`` (NULL when the label is unreadable) and ``partner_brand``."""
    return plan.select(
        "plan_version",
        "partner",
        "month",
        month_start_of_label(F.col("month")).alias("month_start"),
        canonical_brand(F.col("partner"), rules).alias("partner_brand"),
        "units",
    )


def monthly_plan_totals(normalized: DataFrame, version: str, start: dt.date, end: dt.date) -> DataFrame:
    """Plan units per brand and month for months in ``[start, end)``."""
    return (
        normalized.where(
            (F.col("plan_version") == F.lit(version))
            & (F.col("month_start") >= lit_date(start))
            & (F.col("month_start") < lit_date(end))
        )
        .groupBy("partner_brand", "month_start")
        .agg(F.sum("units").cast(PLAN_UNITS).alias("plan_units"))
    )


def day_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day in ``[start, end)`` with its calendar attributes."""
    days = spark.range(1).select(F.explode(day_range(start, end)).alias("day"))
    return days.select(
        "day",
        F.trunc("day", "month").alias("month_start"),
        F.month("day").alias("month_no"),
        F.dayofmonth("day").alias("day_of_month"),
        F.dayofmonth(F.last_day("day")).alias("days_in_month"),
        sunday_week(F.col("day")).alias("week_start"),
    )


def day_of_month_shares(daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each day's share of its brand-month units, for brand-months with sales rows.

    A day without sales counts 0; every day is NULL unless the month total is
    positive.  The NULL brand matches none of its own days (plain equality),
    so its shares are 0.
    """
    profile = daily.where(
        (F.col("order_day") >= lit_date(start)) & (F.col("order_day") < lit_date(end))
    ).select("catalog_brand", F.col("order_day").alias("day"), F.col("units").alias("day_units"))
    months = profile.groupBy("catalog_brand", F.trunc("day", "month").alias("month_start")).agg(
        F.sum("day_units").alias("month_units")
    )
    days = months.select(
        "catalog_brand",
        "month_units",
        F.explode(F.sequence(F.col("month_start"), F.last_day("month_start"))).alias("day"),
    )
    joined = days.join(
        profile,
        (days["catalog_brand"] == profile["catalog_brand"]) & (days["day"] == profile["day"]),
        "left",
    )
    share = F.when(
        F.col("month_units") > 0,
        F.coalesce(F.col("day_units"), F.lit(0)).cast("double") / F.col("month_units").cast("double"),
    )
    return joined.select(
        days["catalog_brand"],
        days["day"],
        F.month(days["day"]).alias("month_no"),
        F.dayofmonth(days["day"]).alias("day_of_month"),
        share.alias("share"),
    )


def average_day_shares(shares: DataFrame) -> DataFrame:
    """Unweighted mean of the non-NULL brand shares per month number and day."""
    return (
        shares.where(F.col("share").isNotNull())
        .groupBy("month_no", "day_of_month")
        .agg(F.avg("share").alias("avg_share"))
    )


def allocate_plan_to_days(
    spark: SparkSession, totals: DataFrame, shares: DataFrame, averages: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Daily plan units for each horizon day in ``[start, end)`` and plan brand-month.

    ``daily_units = plan_units * (brand share, else average share, else 1 / days in month)``.
    """
    spine = F.broadcast(day_spine(spark, start, end))
    brand_shares = shares.where(F.col("catalog_brand").isNotNull()).select(
        F.col("catalog_brand").alias("partner_brand"), "month_no", "day_of_month", F.col("share").alias("brand_share")
    )
    return (
        totals.join(spine, "month_start", "inner")
        .join(brand_shares, ["partner_brand", "month_no", "day_of_month"], "left")
        .join(averages, ["month_no", "day_of_month"], "left")
        .select(
            "partner_brand",
            "day",
            "week_start",
            (
                F.col("plan_units").cast("double")
                * F.coalesce(
                    F.col("brand_share"), F.col("avg_share"), F.lit(1.0) / F.col("days_in_month").cast("double")
                )
            ).alias("daily_units"),
        )
    )


def plan_forecast_horizon(allocated: DataFrame, start: dt.date, end: dt.date, weeks: int, suffix: str = "_ae") -> DataFrame:
    """Plan units per brand over Sunday weeks starting in ``[start, end)`` and the weekly rate."""
    total = f"fcst_13w_units_total{suffix}"
    rate = f"fcst_13w_units_run_rate{suffix}"
    return (
        allocated.where((F.col("week_start") >= lit_date(start)) & (F.col("week_start") < lit_date(end)))
        .groupBy("partner_brand")
        .agg(F.sum("daily_units").alias(total))
        .withColumn(rate, F.col(total) / F.lit(float(weeks)))
    )
