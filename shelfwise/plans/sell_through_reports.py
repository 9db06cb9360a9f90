"""Sell-through jobs on one marketplace group, and the catalog dimension behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.config import DEFAULT, ReportConfig
from shelfwise.functions.dates import DAY
from shelfwise.operators import catalog, sell_through as st
from shelfwise.plans.common import calendar, load
from shelfwise.sources.sinks import replace_table, run_dir


def active_listing_catalog(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT, output: str | None = None) -> DataFrame:
    """The 15-column catalog dimension of active, priced listings, written as a table that later runs replace."""
    out = output or run_dir(spark, "active_listing_catalog")
    rows = catalog.active_listing_catalog(load(spark, tables_dir), config.marketplace_label)
    return replace_table(spark, rows, out)


def sell_through_since(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Revenue and units by sale hour and brand since the start date, sorted by brand then time."""
    df = st.sell_through(
        load(spark, tables_dir), config.marketplace_label, config.sell_through_country, config.sell_through_group,
        config.sell_through_start,
    )
    return st.sort_sell_through(df)


def sell_through_trailing(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Same, over the last seven complete Monday-to-Sunday weeks."""
    monday = calendar(config).this_monday
    df = st.sell_through(
        load(spark, tables_dir), config.marketplace_label, config.sell_through_country, config.sell_through_group,
        monday - 7 * config.sell_through_weeks * DAY, monday,
    )
    return st.sort_sell_through(df)


def sell_through_daily(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Sell-through since the start date at calendar-day grain."""
    df = st.sell_through(
        load(spark, tables_dir), config.marketplace_label, config.sell_through_country, config.sell_through_group,
        config.sell_through_start, grain="day",
    )
    return st.sort_sell_through(df, "order_day").select("order_day", "catalog_brand", "converted_revenue", "quantity_sold")


def sell_through_deduped(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Daily sell-through counting each sale once per distinct brand of its listing."""
    return st.sell_through_deduped(
        load(spark, tables_dir), config.marketplace_label, config.sell_through_country, config.sell_through_group,
        config.sell_through_start,
    )


def marketplace_sell_through_all(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Daily sell-through for every sale country and marketplace group at once."""
    return st.marketplace_sell_through_all(load(spark, tables_dir), config.marketplace_label, config.sell_through_start)
