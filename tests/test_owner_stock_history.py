"""Hand-worked cases of the run-date calendar, owner sales, idle stock and order line history.

All rows are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from frames import codes, frame, sources
from shelfwise.functions.dates import ReportingCalendar, period_bounds
from shelfwise.operators import inventory, metrics
from shelfwise.operators.scorecard import week_column_names
from shelfwise.plans.loads import order_line_versions

AS_OF = dt.date(2026, 6, 17)


def test_period_bounds_agree_with_the_calendar_of_one_date(spark):
    days = [dt.date(2024, 2, 29) + dt.timedelta(days=k) for k in range(0, 900, 7)] + [dt.date(2024, 3, 3 + k) for k in range(7)]
    for row in spark.createDataFrame([(day,) for day in days], "day date").select("day", *period_bounds(F.col("day"))).collect():
        cal = ReportingCalendar(row["day"])
        assert tuple(row)[1:] == (
            cal.this_week, cal.last_week, cal.last_week_end, cal.run_rate_start, cal.run_rate_start_yoy, cal.last_week_yoy,
            cal.ytd_start, cal.ytd_start_yoy, cal.ytd_end_yoy, cal.horizon_start, cal.horizon_end,
            cal.plan_month_start, cal.plan_month_end, cal.profile_month_start, cal.profile_month_end,
        )


def test_week_columns_follow_the_number_of_weeks():
    assert week_column_names(2) == ["rev_wk_1", "rev_wk_0", "units_wk_1", "units_wk_0"]
    assert len(week_column_names(8)) == 16


def test_a_sale_counts_once_for_each_owner(spark):
    sale = lambda listing, day, revenue: {"listing_id": listing, "order_date": f"{day} 10:00:00", "country_code": "US", "converted_revenue": revenue, "quantity": 1}
    owner = lambda director, manager: {"vendor_id": 7, "country_code": "US", "director_of_ecommerce": director, "ecommerce_manager": manager}
    src = sources(
        spark,
        listing_sales=[sale("L1", "2026-06-08", 10), sale("L1", "2025-02-01", 5), sale("L9", "2026-01-01", 3), sale("L1", "2026-06-14", 99)],
        listings=[{"id": 1, "listing_id": "L1", "product_id": 1}, {"id": 2, "listing_id": "L1", "product_id": 1}],
        products=[{"id": 1, "master_id": 1, "partner_id": 5}],
        code_lists=codes("brand_level", (7, "Brand", 5, True)),
        brand_assignments=[owner("D", "M"), owner("D", "M"), owner("D", None), owner(None, None)],
    )
    rows = metrics.account_owner_sales(src, ["US"], ReportingCalendar(AS_OF)).collect()
    got = {(r["director_of_ecommerce"], r["ecommerce_manager"]): (r["last_week_rev"], r["ytd_rev"], r["ytd_rev_yoy"], r["ytd_rev_yoy_pct"]) for r in rows}
    assert got == {("D", "M"): (10, 10, 5, 1.0), ("D", None): (10, 10, 5, 1.0), (None, None): (0, 3, 0, None)}


def test_idle_stock_has_neither_sales_nor_forecast(spark):
    stock = frame(spark, "inventory_snapshots", [{"master_id": k, "quantity": 4, "inventory_value_usd": 2} for k in (1, 1, 2, 3, 4)])
    wanted = spark.createDataFrame([(2, 1.0), (3, 0.0)], "master_id bigint, units double")
    sold = spark.createDataFrame([(3, dt.date(2026, 3, 17)), (4, dt.date(2026, 3, 18))], "master_id bigint, last_sale_date date")
    got = inventory.idle_stock_items(stock, wanted, sold, dt.date(2026, 3, 18)).collect()
    assert sorted((r["master_id"], r["stock_units"], r["stock_value_usd"]) for r in got) == [(1, 8, 4), (3, 4, 2)]


def test_a_late_version_splits_the_period_of_an_earlier_one(spark, scratch):
    version = lambda day, quantity: {"order_item_id": 1, "order_id": 1, "seller_listing_id": 1, "quantity": quantity, "created_at": "2026-03-01 08:00:00", "updated_at": f"2026-03-0{day} 09:00:00"}
    path = os.path.join(scratch, "history")
    order_line_versions(spark, frame(spark, "order_items", [version(1, 5), version(3, 0)]), path)
    late = frame(spark, "order_items", [version(2, 4), version(3, 0)])
    for _ in range(2):  # a replayed batch changes nothing
        got = order_line_versions(spark, late, path).orderBy("updated_at").collect()
        assert [(r["quantity"], r["valid_to"] and r["valid_to"].day, r["is_current"]) for r in got] == [(5, 2, False), (4, 3, False), (0, None, True)]
