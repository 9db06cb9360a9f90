"""Declared schemas of the raw tables the reports read.

Reading with a declared schema keeps a job from silently picking up a
changed file layout, and lets Spark skip schema inference on large folders.
Money is ``decimal(18,2)``, rates and plan units ``decimal(18,4)``;
timestamps carry no zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, B, D, TS = T.StringType(), T.LongType(), T.BooleanType(), T.DateType(), T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "listing_sales": _schema(
        ("listing_id", S), ("order_date", TS), ("country_code", S),
        ("converted_revenue", MONEY), ("quantity", L), ("loaded_at", TS),
    ),
    "listings": _schema(
        ("id", L), ("listing_id", S), ("product_id", L), ("listing_is_active", B),
        ("listing_mp_page_id", S), ("listing_mp_primary_id", S),
    ),
    "listing_prices": _schema(("l_id", L), ("marketplace_id", L), ("seller_id", L)),
    "products": _schema(("id", L), ("master_id", L), ("partner_id", L), ("name", S)),
    "seller_listings": _schema(("id", L), ("catalog_listing_id", S), ("asin_id", L), ("vendor_id", L)),
    "code_lists": _schema(
        ("code_list", S), ("code_id", L), ("code_name", S), ("country_code", S),
        ("parent_id", L), ("is_terminal_level", B),
    ),
    "brand_assignments": _schema(
        ("vendor_id", L), ("country_code", S), ("ecommerce_manager", S),
        ("ecommerce_manager_email", S), ("director_of_ecommerce", S),
        ("director_of_ecommerce_email", S),
    ),
    "demand_forecasts": _schema(
        ("master_id", L), ("marketplace_id", L), ("week_start", D),
        ("effective_start_date", D), ("effective_end_date", D),
        ("base_rate", RATE), ("base_rate_overwrite", RATE),
        ("promo_increase", RATE), ("promo_increase_overwrite", RATE),
        ("seasonal_increase", RATE), ("seasonal_increase_overwrite", RATE),
    ),
    "monthly_plan": _schema(("plan_version", S), ("partner", S), ("month", S), ("units", RATE)),
    "inventory_snapshots": _schema(
        ("date", D), ("master_id", L), ("region", S), ("subsidiary_id", L),
        ("availability_detail_status_id", L), ("virtual", B), ("quantity", L),
        ("inventory_value_usd", MONEY),
    ),
    "channel_orders": _schema(("id", L), ("purchase_date", TS), ("sales_channel_id", L), ("order_status_id", L)),
    "order_items": _schema(
        ("order_item_id", L), ("order_id", L), ("seller_listing_id", L), ("currency_id", L),
        ("quantity", L), ("initial_quantity", L), ("item_price", MONEY),
        ("initial_item_price", MONEY), ("item_promotion_discount", MONEY),
        ("created_at", TS), ("updated_at", TS),
    ),
}
