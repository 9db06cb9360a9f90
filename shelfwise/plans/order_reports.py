"""Jobs over third-party orders and the data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.config import DEFAULT, ReportConfig
from shelfwise.operators import orders, quality
from shelfwise.plans.common import load
from shelfwise.sources.order_store import store_orders


def enrich_order_lines(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Order lines with local date, channel, status, brand and restored values."""
    return orders.enrich_order_lines(load(spark, tables_dir), config.order_zone)


def daily_order_status(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Quantity, price, discount and gross revenue by local day, brand and status for one channel."""
    report = orders.daily_order_status(
        load(spark, tables_dir), config.order_start, config.order_channel, config.order_zone, config.excluded_brands
    )
    return orders.order_report_sort(report)


def order_size_profile(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Orders, units and value per channel, local month and number of lines, from orders stored by id."""
    return orders.order_size_profile(store_orders(spark, load(spark, tables_dir)), config.order_zone)


def order_items_on(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Every order item row created on the extract day, unchanged."""
    return orders.order_items_on(load(spark, tables_dir).order_items, config.extract_day)


def cancellation_rate_by_brand(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Share of ordered units cancelled per brand and local purchase month."""
    return orders.cancellation_rate_by_brand(load(spark, tables_dir), config.order_zone, config.cancelled_status)


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per sales channel."""
    return orders.approx_order_value_quantiles(load(spark, tables_dir))


def catalog_integrity_check(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Catalog referential and value problems per rule."""
    return quality.catalog_integrity_check(load(spark, tables_dir))


def order_integrity_check(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Order-side referential problems, versions and repeats per rule."""
    return quality.order_integrity_check(load(spark, tables_dir))
