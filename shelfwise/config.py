"""Business parameters of the reports, gathered in one frozen object.

The defaults describe the standard deployment; every job accepts a
``ReportConfig`` so a team can point the same code at other markets,
channels or brand families without touching the logic.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ReportConfig:
    # Reporting date; every period bound is derived from it.
    as_of: dt.date = dt.date(2026, 6, 17)
    # Sale countries the scorecard counts (compared exactly as stored).
    countries: tuple[str, ...] = ("US", "CA", "MX", "BR")
    # Brand families: a name starting (case-insensitively) with the prefix
    # collapses to the family name; the first matching rule wins.
    brand_rules: tuple[tuple[str, str], ...] = (("kestrel", "Kestrel"), ("nordvik", "Nordvik"))
    # Forecast marketplaces whose item forecasts count (exact names).
    forecast_marketplaces: tuple[str, ...] = (
        "Shopwave.us",
        "Shopwave.ca",
        "Shopwave.mx",
        "Shopwave.br",
        "Tradeloop US",
        "Tradeloop CA",
        "Direct Web",
    )
    # Inventory regions counted as stock (exact values).
    inventory_regions: tuple[str, ...] = ("US", "CA")
    # Case-insensitive LIKE patterns that mark stock as not owned / on order.
    not_owned_pattern: str = "%no%ownership%"
    on_order_pattern: str = "%on%order%"
    # Scorecard windows.
    run_rate_weeks: int = 6
    horizon_weeks: int = 13
    # Weeks of the scorecard start on Sunday, or on Monday.
    monday_weeks: bool = False
    # A sale counts once per price, listing and hierarchy row that leads to a brand, or once per brand.
    count_sales_once: bool = False
    # Weeks that the scorecard's history covers when no range is given.
    history_weeks: int = 52
    # Forecasts are judged by the versions in force so many weeks before each week.
    forecast_leads: tuple[int, ...] = (1, 4, 13)
    # Finance plan versions: the main scorecard and the weekly variant.
    plan_version: str = "finance"
    weekly_plan_version: str = "operations"
    total_label: str = "All Brands"
    # Sell-through: sale country, marketplace group and display label.
    sell_through_country: str = "US"
    sell_through_group: str = "Shopwave"
    marketplace_label: str = "Shopwave"
    sell_through_start: dt.date = dt.date(2026, 1, 1)
    sell_through_weeks: int = 7
    # Third-party orders.
    order_channel: str = "Shopwave.us"
    order_zone: str = "America/Los_Angeles"
    order_start: dt.date = dt.date(2026, 1, 1)
    excluded_brands: tuple[str, ...] = ("Xylo Audio", "Vantorre")
    extract_day: dt.date = dt.date(2026, 6, 9)
    cancelled_status: str = "Canceled"
    # Item cover below this many weeks is a stock-out risk.
    stockout_weeks: float = 4.0
    # Exponential smoothing weight of the newest week.
    smoothing_alpha: float = 0.3

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)


DEFAULT = ReportConfig()
