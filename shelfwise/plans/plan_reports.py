"""Jobs over the monthly finance plan and its daily allocation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, ReportConfig
from shelfwise.operators import analytics, plan, sales
from shelfwise.plans.common import calendar, load
from shelfwise.sources.sinks import replace_table, run_dir
from shelfwise.sources.tables import Sources


def normalized_plan(src: Sources, config: ReportConfig) -> DataFrame:
    return plan.normalize_plan_months(src.monthly_plan, config.brand_rules)


def profile_shares(src: Sources, config: ReportConfig) -> tuple[DataFrame, DataFrame]:
    """Brand day shares and average shares of the prior-year profile months."""
    cal = calendar(config)
    daily = sales.daily_brand_sales(
        src, config.countries, config.brand_rules, start=cal.profile_month_start, end=cal.profile_month_end
    )
    shares = plan.day_of_month_shares(daily, cal.profile_month_start, cal.profile_month_end)
    return shares, plan.average_day_shares(shares)


def allocated_plan(spark: SparkSession, src: Sources, config: ReportConfig, version: str) -> DataFrame:
    cal = calendar(config)
    totals = plan.monthly_plan_totals(normalized_plan(src, config), version, cal.plan_month_start, cal.plan_month_end)
    shares, averages = profile_shares(src, config)
    return plan.allocate_plan_to_days(spark, totals, shares, averages, cal.horizon_start, cal.horizon_end)


def monthly_plan_totals(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Finance plan units per brand and month over the months touching the horizon."""
    cal = calendar(config)
    return plan.monthly_plan_totals(
        normalized_plan(load(spark, tables_dir), config), config.plan_version, cal.plan_month_start, cal.plan_month_end
    )


def day_of_month_shares(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Each day's share of its brand's monthly units in last year's profile months."""
    return profile_shares(load(spark, tables_dir), config)[0]


def average_day_shares(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Average daily share per month number and day of month across all brands."""
    return profile_shares(load(spark, tables_dir), config)[1]


def allocate_plan_to_days(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Monthly plan units allocated to the horizon's days by last year's daily profile."""
    return allocated_plan(spark, load(spark, tables_dir), config, config.plan_version)


def plan_forecast_horizon(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Plan-based units per brand over the 13-week horizon and the weekly run rate."""
    cal = calendar(config)
    allocated = allocated_plan(spark, load(spark, tables_dir), config, config.plan_version)
    return plan.plan_forecast_horizon(allocated, cal.horizon_start, cal.horizon_end, config.horizon_weeks)


def plan_vs_actual_monthly(
    spark: SparkSession,
    tables_dir: str,
    config: ReportConfig = DEFAULT,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date | None = None,
) -> DataFrame:
    """Plan units against actual units per brand and past month, with variance and attainment.

    Months run from ``start`` to the month of the as-of date (exclusive).
    """
    end = end or config.as_of.replace(day=1)
    src = load(spark, tables_dir)
    daily = sales.daily_brand_sales(src, config.countries, config.brand_rules, start=start, end=end)
    return analytics.plan_vs_actual_monthly(normalized_plan(src, config), daily, config.plan_version, start, end)


def load_monthly_plan(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT, output: str | None = None) -> DataFrame:
    """Normalised plan table; unreadable month labels also go to a quarantine table.  A later run replaces both."""
    out = output or run_dir(spark, "load_monthly_plan")
    rows = normalized_plan(load(spark, tables_dir), config)
    quarantine = rows.where(F.col("month_start").isNull()).withColumn("failed_rule", F.lit("unreadable_month"))
    replace_table(spark, quarantine, f"{out}/quarantine")
    return replace_table(spark, rows, f"{out}/plan")
