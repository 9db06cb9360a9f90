"""Jobs over inventory snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, ReportConfig
from shelfwise.functions.dates import DAY
from shelfwise.operators import forecast, inventory
from shelfwise.operators.ranking import global_row_number
from shelfwise.plans.common import calendar, load
from shelfwise.plans.forecast_reports import resolved
from shelfwise.sources.tables import Sources


def latest_snapshot(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Rows of the single latest snapshot date on or before the as-of date in the stock regions."""
    return inventory.latest_snapshot(load(spark, tables_dir).inventory_snapshots, config.as_of, config.inventory_regions)


def owned_inventory_by_brand(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Owned, sellable, physical stock units and value per brand on the latest snapshot date."""
    return inventory.owned_inventory_by_brand(
        load(spark, tables_dir), config.as_of, config.inventory_regions, config.brand_rules,
        config.not_owned_pattern, config.on_order_pattern,
    )


def inventory_history_by_brand(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Owned stock units and value per brand for every snapshot date."""
    return inventory.inventory_history_by_brand(
        load(spark, tables_dir), config.inventory_regions, config.brand_rules,
        config.not_owned_pattern, config.on_order_pattern,
    )


def inventory_region_freshness(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Latest snapshot date and lag per inventory region, to catch late reporters."""
    return inventory.inventory_region_freshness(load(spark, tables_dir).inventory_snapshots, config.as_of)


def owned_and_forecast(src: Sources, config: ReportConfig) -> tuple[DataFrame, DataFrame]:
    """Owned stock rows of the latest snapshot, and forecast units per item family over the horizon."""
    cal = calendar(config)
    snapshot = inventory.latest_snapshot(src.inventory_snapshots, config.as_of, config.inventory_regions)
    owned = inventory.owned_stock(src, snapshot, config.inventory_regions, config.not_owned_pattern, config.on_order_pattern)
    return owned, forecast.horizon_units_by_item(resolved(src, config), cal.horizon_start, cal.horizon_end)


def item_weeks_of_supply(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Weeks of owned stock cover per item family against its horizon forecast."""
    owned, items = owned_and_forecast(load(spark, tables_dir), config)
    return inventory.item_weeks_of_supply(owned, items, config.horizon_weeks)


def idle_stock_items(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Item families whose owned stock neither sold for a horizon's length nor has forecast demand."""
    src = load(spark, tables_dir)
    quiet_since = config.as_of - 7 * config.horizon_weeks * DAY
    return inventory.idle_stock_items(*owned_and_forecast(src, config), inventory.last_sale_dates(src, config.as_of), quiet_since)


def projected_stockouts(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """The day each item family's owned stock runs out under the current item forecast."""
    src, cal = load(spark, tables_dir), calendar(config)
    snapshot = inventory.latest_snapshot(src.inventory_snapshots, config.as_of, config.inventory_regions)
    owned = inventory.owned_stock(src, snapshot, config.inventory_regions, config.not_owned_pattern, config.on_order_pattern)
    return inventory.projected_stockouts(owned, resolved(src, config), cal.horizon_start, cal.horizon_end)


def stock_movements(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """How each item family's owned stock moved from snapshot to snapshot, and the receipts or losses that sales don't explain."""
    src = load(spark, tables_dir)
    owned = inventory.owned_stock(src, src.inventory_snapshots, config.inventory_regions, config.not_owned_pattern, config.on_order_pattern)
    return inventory.stock_movements(src, owned, config.inventory_regions)


def stockout_risk_items(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Item families covering fewer than four forecast weeks, ranked by cover (1 = most at risk)."""
    cover = item_weeks_of_supply(spark, tables_dir, config)
    risky = cover.where((F.col("fcst_units") > 0) & (F.col("wos_weeks") < F.lit(config.stockout_weeks)))
    ranked = global_row_number(
        risky, [F.asc("wos_weeks"), F.desc("fcst_units"), F.asc("master_id")], "risk_rank"
    )
    return ranked.select("master_id", "stock_units", "fcst_units", "wos_weeks", F.col("risk_rank").cast("int"))


def load_inventory_snapshots(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT, output: str | None = None) -> DataFrame:
    """Load snapshots into a date-partitioned table; a reload of a date replaces that date."""
    from shelfwise.plans.loads import load_inventory

    return load_inventory(spark, load(spark, tables_dir).inventory_snapshots, output)
