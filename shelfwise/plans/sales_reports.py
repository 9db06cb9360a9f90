"""Jobs over branded actual sales: daily and weekly sales, scorecard actuals,
rankings, catalog gaps, sketches and the smoothed demand series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, ReportConfig
from shelfwise.functions.dates import DAY, lit_date, period_bounds
from shelfwise.operators import analytics, catalog, drivers, metrics, reach, revisions, sales
from shelfwise.operators.learned_forecast import learned_weekly_forecast
from shelfwise.plans.common import calendar, load
from shelfwise.sources.sinks import replace_table, run_dir
from shelfwise.sources.tables import Sources


def branded_daily(src: Sources, config: ReportConfig) -> DataFrame:
    return sales.daily_brand_sales(src, config.countries, config.brand_rules)


def canonical_brand_names(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Terminal catalog brand names with the family each collapses to."""
    return catalog.canonical_brand_names(load(spark, tables_dir), config.brand_rules)


def daily_brand_sales(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Revenue and units per canonical brand and day over all history in the scorecard countries."""
    return branded_daily(load(spark, tables_dir), config)


def weekly_brand_sales(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Revenue and units per canonical brand and Sunday week."""
    return sales.weekly_brand_sales(branded_daily(load(spark, tables_dir), config))


def trailing_run_rate(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Six-week mean weekly revenue and units per brand, now and 52 weeks earlier."""
    daily = branded_daily(load(spark, tables_dir), config)
    cal = calendar(config)
    return metrics.with_week(daily).groupBy("catalog_brand").agg(
        lit_date(cal.last_week).alias("last_completed_week_start"), *metrics.run_rate_columns(cal)
    )


def last_week_vs_prior_year(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Last complete week's revenue and units per brand and the same week 52 weeks earlier."""
    daily = branded_daily(load(spark, tables_dir), config)
    return metrics.with_week(daily).groupBy("catalog_brand").agg(*metrics.last_week_columns(calendar(config)))


def trailing_week_columns(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """The last six complete Sunday weeks pivoted into one column per week."""
    daily = branded_daily(load(spark, tables_dir), config)
    return metrics.with_week(daily).groupBy("catalog_brand").agg(*metrics.week_columns(calendar(config)))


def year_to_date_sales(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Year-to-date revenue and units per brand and the same span a year earlier."""
    return metrics.year_to_date(branded_daily(load(spark, tables_dir), config), calendar(config))


def brand_growth_rates(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Year-over-year growth of run rates, last week and year to date."""
    return metrics.brand_growth_rates(branded_daily(load(spark, tables_dir), config), calendar(config))


def prior_year_horizon_actuals(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Units per brand in the forecast horizon shifted back 52 weeks."""
    cal = calendar(config)
    src = load(spark, tables_dir)
    # Only the prior-year horizon is needed, so the scan is bounded to it.
    daily = sales.daily_brand_sales(
        src, config.countries, config.brand_rules, start=cal.horizon_start_yoy, end=cal.horizon_end_yoy
    )
    weekly = sales.weekly_brand_sales(daily)
    return metrics.prior_year_horizon_actuals(weekly, cal, config.horizon_weeks)


def top_listings_by_brand(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Top three listings by revenue per brand over the last six complete weeks."""
    cal = calendar(config)
    return analytics.top_listings_by_brand(
        load(spark, tables_dir), config.countries, config.brand_rules, cal.run_rate_start, cal.last_week + 7 * DAY
    )


def unmatched_sales_listings(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Sales per listing that resolves to no brand: catalog gaps that fall out of brand reports."""
    return analytics.unmatched_sales_listings(load(spark, tables_dir), config.countries, config.brand_rules)


def listing_price_fanout(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Listings whose sales the price and brand lookups count more than once."""
    return analytics.listing_price_fanout(load(spark, tables_dir), config.countries, config.brand_rules)


def brand_country_month_rollup(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Revenue and units by brand, country and month with brand and month totals."""
    return analytics.brand_country_month_rollup(load(spark, tables_dir), config.brand_rules)


def approx_distinct_listings_by_brand(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Approximate distinct listings sold per brand and month."""
    return analytics.approx_distinct_listings_by_brand(load(spark, tables_dir), config.countries, config.brand_rules)


def heavy_hitter_listings(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Listings carrying at least 1 % of a scorecard country's units."""
    return analytics.heavy_hitter_listings(load(spark, tables_dir), config.countries)


def smoothed_weekly_demand(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Exponentially smoothed weekly units per brand through the last complete week."""
    weekly = sales.weekly_brand_sales(branded_daily(load(spark, tables_dir), config))
    series = analytics.dense_weekly_units(weekly, calendar(config).last_week)
    return analytics.exponential_smoothing(series, config.smoothing_alpha)


def listing_brands(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT, output: str | None = None) -> DataFrame:
    """Every listing with its canonical brand, multiplicity kept; written as a dimension table that later runs replace."""
    out = output or run_dir(spark, "listing_brands")
    rows = catalog.listing_brands(load(spark, tables_dir), config.brand_rules)
    return replace_table(spark, rows, out)


def weekly_sales_revisions(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """How far each brand's weekly sales moved after the scorecard first reported them."""
    return revisions.weekly_sales_revisions(load(spark, tables_dir), config.countries, config.brand_rules)


def revenue_change_drivers(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Each brand's change in year-to-date revenue by new listings, lost listings, volume and price."""
    return drivers.revenue_change_drivers(load(spark, tables_dir), config.countries, config.brand_rules, calendar(config))


def listing_reach_by_period(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT, output: str | None = None) -> DataFrame:
    """Distinct listings sold and typical unit prices per brand and scorecard period, from summaries stored per day."""
    out, src, cal = output or run_dir(spark, "listing_reach"), load(spark, tables_dir), calendar(config)
    reach.store_summaries(spark, reach.daily_summaries(src, src.listing_sales, config.countries, config.brand_rules), out)
    periods = {
        "last_week": (cal.last_week, cal.last_week_end),
        f"last_{config.run_rate_weeks}w": (cal.run_rate_start, cal.last_week_end),
        "ytd": (cal.ytd_start, cal.last_week_end),
        "ytd_yoy": (cal.ytd_start_yoy, cal.ytd_end_yoy),
        "all": None,
    }
    return reach.reach_by_period(spark, out, periods)


def reporting_calendar(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Every scorecard period bound for each date that has sales, so that reports can cover many run dates at once."""
    days = load(spark, tables_dir).listing_sales.select(F.to_date("order_date").alias("run_date")).distinct()
    return days.select("run_date", *period_bounds(F.col("run_date"), config.run_rate_weeks, config.horizon_weeks))


def account_owner_sales(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Last week's and year-to-date sales per account owner and director; sales that nobody owns have neither."""
    return metrics.account_owner_sales(load(spark, tables_dir), config.countries, calendar(config))


def learned_weekly_demand_forecast(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Next thirteen Sunday weeks of units per brand, learned from its sales history."""
    weekly = sales.weekly_brand_sales(branded_daily(load(spark, tables_dir), config))
    return learned_weekly_forecast(weekly, calendar(config), config.smoothing_alpha, config.horizon_weeks)
