"""Scorecard measures per brand for any number of run dates at once.

Every source contributes to the run dates that need it: a sale to those in
whose periods its day falls, a forecast week to those whose horizon it starts in,
a stock snapshot to those it is the latest for.  The row is multiplied by these few run dates
and one aggregate per source does the rest, so a report for one date and a
backfill of years have the same plan, which reads each source once.

With ``as_known`` a run date sees only what was there on its morning: sales
loaded before it and the forecast versions then in force.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import ReportConfig
from shelfwise.functions.dates import DAY, ReportingCalendar, lit_date
from shelfwise.operators.catalog import distinct_listing_brands, listing_brand_weights, master_brand_weights
from shelfwise.operators.forecast import is_monday, weekly_units
from shelfwise.operators.inventory import owned_stock, stock_by_brand
from shelfwise.operators.sales import REVENUE, scorecard_sales, weighted
from shelfwise.sources.tables import Sources

KEY = ["run_date", "catalog_brand"]


def report_periods(cal: ReportingCalendar) -> dict[str, tuple[dt.date, dt.date]]:
    """Start and exclusive end of every period of one run date."""
    year_before = 364 * DAY
    after_last_week = cal.last_week_end + DAY
    weeks = {f"wk_{k}": (cal.last_week - 7 * k * DAY, after_last_week - 7 * k * DAY) for k in range(cal.run_rate_weeks)}
    return weeks | {
        "run_rate": (cal.run_rate_start, after_last_week),
        "run_rate_yoy": (cal.run_rate_start - year_before, after_last_week - year_before),
        "last_week": (cal.last_week, after_last_week),
        "last_week_yoy": (cal.last_week - year_before, after_last_week - year_before),
        "ytd": (cal.ytd_start, after_last_week),
        "ytd_yoy": (cal.ytd_start_yoy, cal.ytd_end_yoy + DAY),
        "horizon": (cal.horizon_start, cal.horizon_end),
        "horizon_yoy": (cal.horizon_start_yoy, cal.horizon_end_yoy),
        "plan": (cal.plan_month_start, cal.plan_month_end),
        "profile": (cal.profile_month_start, cal.profile_month_end),
    }


class Runs:
    """The run dates of a report with their periods, as values that rows are multiplied by."""

    def __init__(self, config: ReportConfig, days: Sequence[dt.date], as_known: bool = False):
        self.config, self.days, self.as_known = config, sorted(set(days)), as_known
        calendar = lambda day: ReportingCalendar(day, config.run_rate_weeks, config.horizon_weeks, config.monday_weeks)
        periods = [report_periods(calendar(day)) for day in self.days]
        bound = lambda day, name: lit_date(day).alias(name)
        self.values = F.array(*[
            F.struct(bound(day, "date"), *[bound(period[name][end], f"{name}_{end}") for name in period for end in (0, 1)])
            for day, period in zip(self.days, periods)
        ])

    def of(self, wanted) -> Column:
        """A row for each run date for which ``wanted`` (a function of its periods) holds, as column ``run``."""
        return F.explode(F.filter(self.values, wanted)).alias("run")


def within(day: Column, run: Column, period: str) -> Column:
    return (day >= run[f"{period}_0"]) & (day < run[f"{period}_1"])


def brand_days(src: Sources, config: ReportConfig, as_known: bool) -> DataFrame:
    """Revenue and units per brand, day and, with ``as_known``, the date on which the rows were loaded."""
    loaded = F.to_date("loaded_at") if as_known else F.lit(None).cast("date")
    per_listing = scorecard_sales(src, config.countries).groupBy("listing_id", F.to_date("order_date").alias("day"), loaded.alias("loaded")).agg(
        F.sum("converted_revenue").alias("revenue"), F.sum("quantity").alias("units")
    )
    once = distinct_listing_brands(src, config.brand_rules).withColumn("weight", F.lit(1))
    brands = once if config.count_sales_once else listing_brand_weights(src, config.brand_rules)
    return per_listing.join(brands, "listing_id", "left").groupBy("catalog_brand", "day", "loaded").agg(
        F.sum(weighted(F.col("revenue"))).cast(REVENUE).alias("revenue"), F.sum(weighted(F.col("units"))).cast("bigint").alias("units")
    )


def known(run: Column) -> Column:
    return F.col("loaded").isNull() | (F.col("loaded") < run["date"])


def sales_measures(days: DataFrame, runs: Runs, weekly: bool) -> DataFrame:
    """Every measure of actual sales, for each brand that had sold by the run date."""
    rows = days.select("*", runs.of(known))
    run, day = F.col("run"), F.col("day")
    total = lambda period, measure, kind: F.sum(F.when(within(day, run, period), F.coalesce(measure, F.lit(0))).otherwise(0)).cast(kind)
    both = (("rev", "revenue", REVENUE), ("units", "units", "bigint"))
    weeks = runs.config.run_rate_weeks
    if weekly:
        columns = [total(f"wk_{k}", column, kind).alias(f"{name}_wk_{k}") for name, column, kind in both for k in range(weeks)]
    else:
        columns = [(total(f"run_rate{before}", column, kind).cast("double") / weeks).alias(f"last_6w_{name}_run_rate{before}") for name, column, kind in both for before in ("", "_yoy")]
    columns += [total(f"{period}{before}", column, kind).alias(f"{period}_{name}{before}") for period in ("last_week", "ytd") for name, column, kind in both for before in ("", "_yoy")]
    return rows.groupBy(run["date"].alias("run_date"), "catalog_brand").agg(
        F.first(run["last_week_0"]).alias("last_completed_week_start"),
        *columns,
        F.sum(F.when(within(day, run, "horizon_yoy"), F.col("units"))).alias("units_13w_yoy"),
    )


def forecast_measures(src: Sources, runs: Runs) -> DataFrame:
    """Item forecast units over each run date's horizon; a week counts with its days inside."""
    config = runs.config
    markets = src.codes("forecast_marketplace").where(F.col("code_name").isin(list(config.forecast_marketplaces)))
    rows = src.demand_forecasts.where(is_monday(F.col("week_start"))).join(markets.select(F.col("code_id").alias("marketplace_id")), "marketplace_id", "left_semi")
    start, end, week = F.col("effective_start_date"), F.col("effective_end_date"), F.col("week_start")
    in_force = (lambda run: (start <= run["date"]) & (end.isNull() | (end >= run["date"]))) if runs.as_known else (lambda run: end.isNull())
    run = F.col("run")
    inside = F.datediff(F.least(F.date_add(week, 7), run["horizon_1"]), week)
    per_item = (
        rows.select("master_id", "week_start", weekly_units(), runs.of(lambda run: within(week, run, "horizon") & in_force(run)))
        .groupBy(run["date"].alias("run_date"), "master_id")
        .agg(F.sum(F.col("weekly_units").cast("double") * inside / F.lit(7.0)).alias("units"))
    )
    units = F.sum(F.col("units") * F.coalesce("weight", F.lit(1))).alias("fcst_13w_units_total_im")
    return per_item.join(master_brand_weights(src, config.brand_rules), "master_id", "left").groupBy(*KEY).agg(units)


def plan_measures(plan_rows: DataFrame, version: str, days: DataFrame, runs: Runs) -> DataFrame:
    """Plan units over each run date's horizon, spread over the days of a month as sales were a year before.

    A brand without sales in that month takes the mean profile of all brands, and a day
    that the month before lacks an even share.
    """
    run, day = F.col("run"), F.col("day")
    of_version = plan_rows.where(F.col("plan_version") == version).select(F.col("partner_brand").alias("catalog_brand"), "month_start", "units")
    planned = of_version.groupBy("catalog_brand", "month_start").agg(F.sum("units").alias("plan_units"))

    sold = days.select("catalog_brand", "day", "units", runs.of(lambda run: within(day, run, "profile") & known(run)))
    per_day = sold.groupBy(run["date"].alias("run_date"), "catalog_brand", "day").agg(F.sum("units").alias("units"))
    by_day = F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("day"), F.coalesce("units", F.lit(0)))))  # 31 entries at the most
    months = per_day.groupBy("run_date", "catalog_brand", F.trunc("day", "month").alias("month")).agg(F.sum("units").alias("month_units"), by_day.alias("by_day")).where("month_units > 0")
    share = F.when(F.col("catalog_brand").isNotNull(), F.col("sold") / F.col("month_units")).otherwise(F.lit(0.0))
    shares = months.select("run_date", "month", "catalog_brand", "month_units", F.explode("by_day").alias("day_no", "sold")).groupBy("run_date", "month", "day_no").agg(F.sum(share).alias("share"))
    mean = (
        shares.groupBy("run_date", "month").agg(F.map_from_entries(F.collect_list(F.struct("day_no", "share"))).alias("all_by_day"))
        .join(months.groupBy("run_date", "month").agg(F.count("*").alias("brands")), ["run_date", "month"])
    )

    month = F.col("month_start")
    spread = planned.select("*", runs.of(lambda run: within(month, run, "plan")))
    spread = spread.withColumn("run_date", run["date"]).withColumn("month", F.add_months(month, -12))
    spread = spread.join(months, ["run_date", "catalog_brand", "month"], "left").join(mean, ["run_date", "month"], "left")
    first, last = F.greatest(month, run["horizon_0"]), F.least(F.last_day(month), F.date_sub(run["horizon_1"], 1))
    inside = F.when(first <= last, F.sequence(F.dayofmonth(first), F.dayofmonth(last))).otherwise(F.array().cast("array<int>"))

    def part(day_no: Column) -> Column:
        there = day_no <= F.dayofmonth(F.last_day("month"))
        own = F.when(F.col("month_units").isNotNull() & there, F.coalesce(F.col("by_day")[day_no], F.lit(0)) / F.col("month_units"))
        others = F.when(F.col("brands").isNotNull() & there, F.coalesce(F.col("all_by_day")[day_no], F.lit(0.0)) / F.col("brands"))
        return F.coalesce(own, others, 1.0 / F.dayofmonth(F.last_day(month)))

    units = F.col("plan_units").cast("double") * F.aggregate(inside, F.lit(0.0), lambda total, day_no: total + part(day_no))
    return spread.groupBy(*KEY).agg(F.sum(units).alias("fcst_13w_units_total_ae"))


def stock_measures(src: Sources, runs: Runs) -> DataFrame:
    """Owned stock on the latest snapshot up to each run date."""
    config, run = runs.config, F.col("run")
    snapshots = src.inventory_snapshots.where(F.col("region").isin(list(config.inventory_regions)))
    dates = snapshots.select("date").distinct().select("date", runs.of(lambda run: F.col("date") <= run["date"]))
    latest = dates.groupBy(run["date"].alias("run_date")).agg(F.max("date").alias("date"))
    rows = snapshots.join(F.broadcast(latest), "date")  # one row per run date
    owned = owned_stock(src, rows, config.inventory_regions, config.not_owned_pattern, config.on_order_pattern)
    stock = stock_by_brand(src, owned, config.brand_rules, keys=("run_date", "date"))
    return stock.withColumnRenamed("date", "inv_asof_date")


def scorecard_measures(src: Sources, plan_rows: DataFrame, version: str, days: DataFrame, runs: Runs, weekly: bool = False) -> DataFrame:
    """One row per run date and brand with sales, forecast, plan or stock, with the measures of all of them.

    ``days`` are the ``brand_days``.  Brands in the plan have a row whichever months are planned.
    The row of sales, forecasts and stock without a brand has no measures.
    """
    planned = plan_rows.where(F.col("plan_version") == version).select(F.col("partner_brand").alias("catalog_brand")).distinct()
    sources = [
        sales_measures(days, runs, weekly),
        forecast_measures(src, runs),
        plan_measures(plan_rows, version, days, runs),
        stock_measures(src, runs),
        planned.select(F.explode(F.lit(runs.days)).alias("run_date"), "catalog_brand"),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    measures = [name for name in stacked.columns if name not in KEY]
    merged = stacked.groupBy(*KEY).agg(*[F.max(name).alias(name) for name in measures])
    return merged.select(*KEY, *[F.when(F.col("catalog_brand").isNotNull(), F.col(name)).alias(name) for name in measures])
