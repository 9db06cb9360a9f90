"""Jobs over the item demand forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.config import DEFAULT, ReportConfig
from shelfwise.functions.dates import DAY
from shelfwise.operators import analytics, forecast, sales
from shelfwise.plans.common import calendar, load
from shelfwise.sources.tables import Sources


def resolved(src: Sources, config: ReportConfig) -> DataFrame:
    return forecast.resolve_forecast_overrides(forecast.current_forecast(src, config.forecast_marketplaces))


def current_forecast(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Open-ended forecast versions on the allowed forecast marketplaces."""
    return forecast.current_forecast(load(spark, tables_dir), config.forecast_marketplaces)


def resolved_forecast_units(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Weekly units per current forecast row after overrides."""
    return resolved(load(spark, tables_dir), config)


def daily_forecast_spread(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Current weekly forecasts spread over the days of weeks starting in the horizon."""
    cal = calendar(config)
    return forecast.spread_weekly_to_daily(resolved(load(spark, tables_dir), config), cal.horizon_start, cal.horizon_end)


def demand_forecast_horizon(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Item-forecast units per brand over the 13-week horizon and the weekly run rate."""
    cal = calendar(config)
    src = load(spark, tables_dir)
    return forecast.demand_forecast_horizon(
        src, resolved(src, config), config.brand_rules, cal.horizon_start, cal.horizon_end, config.horizon_weeks
    )


def demand_forecast_horizon_calendar(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Item-forecast units per brand, each week weighted by its true overlap with the horizon."""
    cal = calendar(config)
    src = load(spark, tables_dir)
    return forecast.demand_forecast_horizon(
        src, resolved(src, config), config.brand_rules, cal.horizon_start, cal.horizon_end, config.horizon_weeks,
        align="calendar", suffix="",
    )


def forecast_version_as_of(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Forecast rows whose validity period covers the as-of date."""
    return forecast.forecast_version_as_of(load(spark, tables_dir), config.as_of)


def forecast_vs_actual_weekly(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Current item-forecast units against actual units per brand and Monday week over the past year."""
    cal = calendar(config)
    end = cal.this_monday
    start = end - 364 * DAY
    src = load(spark, tables_dir)
    daily = sales.daily_brand_sales(src, config.countries, config.brand_rules, start=start, end=end)
    return analytics.forecast_vs_actual_weekly(src, daily, resolved(src, config), config.brand_rules, start, end)


def forecast_accuracy_by_lead(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """How far item forecasts missed sales per brand over the past year, by how long before each week they were in force."""
    end = calendar(config).this_monday
    return forecast.forecast_accuracy_by_lead(
        load(spark, tables_dir), config.forecast_marketplaces, config.countries, config.brand_rules, end - 364 * DAY, end, config.forecast_leads
    )
