"""Actual-sales measures of the brand scorecard.

All weekly measures come from one pass over the brand-week relation:
conditional sums generated per window, so Spark runs a single hash
aggregate however many columns the report has.  Rates divide by the fixed
number of weeks in the window, however many weeks had sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import DAY, ReportingCalendar, lit_date, sunday_week
from shelfwise.functions.numbers import growth_rate
from shelfwise.operators.catalog import listing_owners
from shelfwise.sources.tables import Sources

REVENUE = "decimal(28,2)"


def _sum_if(cond: Column, value: str, cast: str) -> Column:
    return F.sum(F.when(cond, F.coalesce(F.col(value), F.lit(0))).otherwise(F.lit(0))).cast(cast)


def _between(col: str, lo, hi) -> Column:
    return F.col(col).between(lit_date(lo), lit_date(hi))


def run_rate_columns(cal: ReportingCalendar) -> list[Column]:
    n = float(cal.run_rate_weeks)
    cur = _between("week_start", cal.run_rate_start, cal.last_week)
    yoy = _between("week_start", cal.run_rate_start_yoy, cal.last_week_yoy)
    return [
        (_sum_if(cur, "revenue", REVENUE).cast("double") / n).alias("last_6w_rev_run_rate"),
        (_sum_if(cur, "units", "bigint").cast("double") / n).alias("last_6w_units_run_rate"),
        (_sum_if(yoy, "revenue", REVENUE).cast("double") / n).alias("last_6w_rev_run_rate_yoy"),
        (_sum_if(yoy, "units", "bigint").cast("double") / n).alias("last_6w_units_run_rate_yoy"),
    ]


def last_week_columns(cal: ReportingCalendar) -> list[Column]:
    cur = F.col("week_start") == lit_date(cal.last_week)
    yoy = F.col("week_start") == lit_date(cal.last_week_yoy)
    return [
        _sum_if(cur, "revenue", REVENUE).alias("last_week_rev"),
        _sum_if(cur, "units", "bigint").alias("last_week_units"),
        _sum_if(yoy, "revenue", REVENUE).alias("last_week_rev_yoy"),
        _sum_if(yoy, "units", "bigint").alias("last_week_units_yoy"),
    ]


def week_columns(cal: ReportingCalendar) -> list[Column]:
    """``rev_wk_k`` / ``units_wk_k`` for the week starting ``L - 7k``; 0 is the latest."""
    ks = range(cal.run_rate_weeks - 1, -1, -1)
    rev = [
        _sum_if(F.col("week_start") == lit_date(cal.last_week - 7 * k * DAY), "revenue", REVENUE).alias(f"rev_wk_{k}")
        for k in ks
    ]
    units = [
        _sum_if(F.col("week_start") == lit_date(cal.last_week - 7 * k * DAY), "units", "bigint").alias(f"units_wk_{k}")
        for k in ks
    ]
    return rev + units


def weekly_metrics(weekly: DataFrame, cal: ReportingCalendar, columns: list[Column]) -> DataFrame:
    """One row per brand with any sale in the history, with the given measures."""
    return weekly.groupBy("catalog_brand").agg(
        lit_date(cal.last_week).alias("last_completed_week_start"), *columns
    )


def trailing_run_rate(weekly: DataFrame, cal: ReportingCalendar) -> DataFrame:
    return weekly_metrics(weekly, cal, run_rate_columns(cal))


def last_week_vs_prior_year(weekly: DataFrame, cal: ReportingCalendar) -> DataFrame:
    return weekly_metrics(weekly, cal, last_week_columns(cal)).drop("last_completed_week_start")


def trailing_week_columns(weekly: DataFrame, cal: ReportingCalendar) -> DataFrame:
    return weekly_metrics(weekly, cal, week_columns(cal)).drop("last_completed_week_start")


def with_week(daily: DataFrame) -> DataFrame:
    """Brand-days tagged with their Sunday week, so weekly windows and day
    windows are summed in the same aggregate without a weekly rollup."""
    return daily.withColumn("week_start", sunday_week(F.col("order_day")))


def ytd_columns(cal: ReportingCalendar) -> list[Column]:
    cur = F.col("order_day").between(lit_date(cal.ytd_start), lit_date(cal.last_week_end))
    yoy = F.col("order_day").between(lit_date(cal.ytd_start_yoy), lit_date(cal.ytd_end_yoy))
    return [
        _sum_if(cur, "revenue", REVENUE).alias("ytd_rev"),
        _sum_if(cur, "units", "bigint").alias("ytd_units"),
        _sum_if(yoy, "revenue", REVENUE).alias("ytd_rev_yoy"),
        _sum_if(yoy, "units", "bigint").alias("ytd_units_yoy"),
    ]


def year_to_date(daily: DataFrame, cal: ReportingCalendar) -> DataFrame:
    """Year to date through the last complete week, and the same span a year earlier."""
    return daily.groupBy("catalog_brand").agg(*ytd_columns(cal))


GROWTH_PAIRS = (
    ("last_6w_rev_run_rate_yoy_pct", "last_6w_rev_run_rate", "last_6w_rev_run_rate_yoy"),
    ("last_6w_units_run_rate_yoy_pct", "last_6w_units_run_rate", "last_6w_units_run_rate_yoy"),
    ("last_week_rev_yoy_pct", "last_week_rev", "last_week_rev_yoy"),
    ("last_week_units_yoy_pct", "last_week_units", "last_week_units_yoy"),
    ("ytd_rev_yoy_pct", "ytd_rev", "ytd_rev_yoy"),
    ("ytd_units_yoy_pct", "ytd_units", "ytd_units_yoy"),
)


def growth_columns() -> list[Column]:
    return [growth_rate(F.col(c), F.col(p)).alias(name) for name, c, p in GROWTH_PAIRS]


def actual_metrics(daily: DataFrame, cal: ReportingCalendar, weekly_columns: list[Column]) -> DataFrame:
    """Every actual-sales measure per brand in one aggregate over brand-days."""
    return with_week(daily).groupBy("catalog_brand").agg(
        lit_date(cal.last_week).alias("last_completed_week_start"),
        *weekly_columns,
        *last_week_columns(cal),
        *ytd_columns(cal),
    )


def brand_growth_rates(daily: DataFrame, cal: ReportingCalendar) -> DataFrame:
    """Year-over-year growth of run rates, last week and year to date per brand."""
    return actual_metrics(daily, cal, run_rate_columns(cal)).select("catalog_brand", *growth_columns())


def account_owner_sales(src: Sources, countries: Sequence[str], cal: ReportingCalendar) -> DataFrame:
    """Sales of last week, this year and the year before per (director, manager).

    A sale counts once for each pair that owns its listing in its country, and for
    the pair of NULLs if there is none.  Sales are summed per listing and
    country before the owners are looked up.
    """
    sales = src.listing_sales.where(F.col("country_code").isin(list(countries))).select(
        "listing_id", "country_code", F.to_date("order_date").alias("order_day"), F.col("converted_revenue").alias("revenue"), F.col("quantity").alias("units")
    )
    last_week = _between("order_day", cal.last_week, cal.last_week_end)
    this_year, year_before = _between("order_day", cal.ytd_start, cal.last_week_end), _between("order_day", cal.ytd_start_yoy, cal.ytd_end_yoy)
    sums = [
        _sum_if(last_week, "revenue", REVENUE).alias("last_week_rev"),
        _sum_if(last_week, "units", "bigint").alias("last_week_units"),
        *ytd_columns(cal),
    ]
    per_listing = sales.where(last_week | this_year | year_before).groupBy("listing_id", "country_code").agg(*sums)
    names = [name for name in per_listing.columns if name not in ("listing_id", "country_code")]
    owned = per_listing.join(listing_owners(src), ["listing_id", "country_code"], "left").groupBy("director_of_ecommerce", "ecommerce_manager")
    totals = owned.agg(*[F.sum(name).cast(per_listing.schema[name].dataType).alias(name) for name in names])
    return totals.withColumn("ytd_rev_yoy_pct", growth_rate(F.col("ytd_rev"), F.col("ytd_rev_yoy")))


def prior_year_horizon_actuals(weekly: DataFrame, cal: ReportingCalendar, weeks: int) -> DataFrame:
    """Units in the forecast horizon shifted back 52 weeks; brands without such weeks are absent."""
    in_range = (F.col("week_start") >= lit_date(cal.horizon_start_yoy)) & (
        F.col("week_start") < lit_date(cal.horizon_end_yoy)
    )
    return (
        weekly.where(in_range)
        .groupBy("catalog_brand")
        .agg(F.sum("units").cast("bigint").alias("units_13w_yoy"))
        .withColumn("run_rate_yoy", F.col("units_13w_yoy").cast("double") / F.lit(float(weeks)))
    )
