"""The weekly brand scorecard in its forms, its history, and comparisons of its parts.

All forms start from the same measures (``operators.scorecard_runs``).  Sales per
brand and day feed the actuals and the plan's daily profile, so they are written once
and the sales table is read once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, ReportConfig
from shelfwise.operators import analytics, scorecard
from shelfwise.operators.scorecard_runs import Runs, brand_days, forecast_measures, plan_measures, scorecard_measures
from shelfwise.plans.common import load
from shelfwise.plans.plan_reports import normalized_plan
from shelfwise.sources.sinks import read_written, run_dir, stored, write_partitions
from shelfwise.sources.tables import Sources


def brand_rows(src: Sources, config: ReportConfig, run_dates: Sequence[dt.date] = (), weekly: bool = False, as_known: bool = False) -> DataFrame:
    """The additive measures of every brand on each run date (by default the as-of date)."""
    runs = Runs(config, run_dates or [config.as_of], as_known)
    days = stored(src.spark, brand_days(src, config, as_known), "brand_days")
    version = config.weekly_plan_version if weekly else config.plan_version
    measures = scorecard_measures(src, normalized_plan(src, config), version, days, runs, weekly)
    return scorecard.combine_brand_metrics(measures, week_measures(config, weekly), config.horizon_weeks)


def week_measures(config: ReportConfig, weekly: bool) -> list[str]:
    return scorecard.week_column_names(config.run_rate_weeks) if weekly else scorecard.RATE_COLUMNS


def full_scorecard(src: Sources, config: ReportConfig, run_dates: Sequence[dt.date] = (), weekly: bool = False, as_known: bool = False) -> DataFrame:
    """Brand rows and total rows with all rates and ratios, as numbers."""
    rows = scorecard.append_total_row(brand_rows(src, config, run_dates, weekly, as_known), list(run_dates) or [config.as_of], config.total_label)
    return scorecard.with_ratios(scorecard.with_rates(rows, config.horizon_weeks))


def brand_universe(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Every brand the scorecard reports on."""
    return brand_rows(load(spark, tables_dir), config).select("catalog_brand")


def combine_brand_metrics(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """All numeric scorecard measures per brand of the universe, before the total row."""
    return scorecard.with_ratios(scorecard.with_rates(brand_rows(load(spark, tables_dir), config), config.horizon_weeks)).drop("run_date")


def weeks_of_supply(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Weeks of stock cover per brand against the item-forecast and plan run rates."""
    rows = scorecard.with_rates(brand_rows(load(spark, tables_dir), config), config.horizon_weeks)
    return rows.select("catalog_brand", "wos_weeks_im", "wos_weeks_ae")


def forecast_plan_gap(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Gap between item-forecast and plan 13-week totals per brand."""
    im, ae = F.col("fcst_13w_units_total_im"), F.col("fcst_13w_units_total_ae")
    return brand_rows(load(spark, tables_dir), config).select(
        "catalog_brand", im.alias("im_units"), ae.alias("ae_units"), (im - ae).alias("gap_units"), F.when(ae != 0, im / ae).alias("gap_ratio")
    )


def new_brands_without_sales(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Planned or forecast brands that have never sold: new or misspelled brands."""
    src = load(spark, tables_dir)
    forecast = forecast_measures(src, Runs(config, [config.as_of])).select("catalog_brand")
    return analytics.new_brands_without_sales(brand_days(src, config, False), normalized_plan(src, config), forecast, config.plan_version)


def brand_scorecard_numeric(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """The scorecard with numeric columns, the total row first, tagged with its run date."""
    ordered = scorecard.order_scorecard(full_scorecard(load(spark, tables_dir), config))
    return ordered.select(*scorecard.report_columns(scorecard.RATE_COLUMNS), "inv_asof_date", "is_total", "run_date")


def brand_scorecard(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Formatted weekly brand scorecard: 32 columns, total row first."""
    return scorecard.format_scorecard(full_scorecard(load(spark, tables_dir), config), scorecard.RATE_COLUMNS)


def brand_scorecard_weekly(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Formatted scorecard with six separate weeks in place of run rates, on the second plan version."""
    return scorecard.format_scorecard(full_scorecard(load(spark, tables_dir), config, weekly=True), week_measures(config, True))


def numbers_by_run_date(full: DataFrame, weekly_columns: list[str]) -> DataFrame:
    return full.select("run_date", *scorecard.report_columns(weekly_columns), F.col("is_total").cast("int").alias("is_total"))


def brand_scorecard_monday_weeks(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """The numeric scorecard in Monday weeks, with every sale counted once per brand."""
    config = config.with_(monday_weeks=True, count_sales_once=True)
    return numbers_by_run_date(full_scorecard(load(spark, tables_dir), config), scorecard.RATE_COLUMNS)


def brand_scorecard_weekly_numeric(
    spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT, output: str | None = None
) -> DataFrame:
    """The weekly-column scorecard as numbers, loaded into a table whose slice for the run date it replaces."""
    out = output or run_dir(spark, "brand_scorecard_weekly_numeric")
    numbers = numbers_by_run_date(full_scorecard(load(spark, tables_dir), config, weekly=True), week_measures(config, True))
    write_partitions(numbers, out, ["run_date"])
    return read_written(spark, out, numbers.schema).select(*numbers.columns)


def wednesdays(start: dt.date, end: dt.date) -> list[dt.date]:
    first = start + dt.timedelta(days=(2 - start.weekday()) % 7)
    out = []
    d = first
    while d <= end:
        out.append(d)
        d += dt.timedelta(days=7)
    return out


def scorecard_history_backfill(
    spark: SparkSession,
    tables_dir: str,
    config: ReportConfig = DEFAULT,
    start: dt.date | None = None,
    end: dt.date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Numeric scorecards for every Wednesday in ``[start, end]``, one slice per run date.

    By default the range is the last ``history_weeks`` weeks up to the as-of date.  A slice shows what
    was known on the morning of its run date: sales loaded before it and the
    forecast versions then in force, so later rows leave it unchanged.  All slices come
    from one plan, and rerunning a range replaces its slices.
    """
    end = end or config.as_of
    days = wednesdays(start or end - dt.timedelta(days=7 * config.history_weeks - 1), end)
    out = output or run_dir(spark, "scorecard_history")
    numbers = numbers_by_run_date(full_scorecard(load(spark, tables_dir), config, days, as_known=True), scorecard.RATE_COLUMNS)
    write_partitions(numbers, out, ["run_date"])
    return read_written(spark, out, numbers.schema).select(*numbers.columns)
