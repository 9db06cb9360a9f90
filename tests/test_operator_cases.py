"""Hand-computed cases for the operators, on small tables built in the test.

All names, ids and amounts below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from frames import codes, sources
from shelfwise.config import ReportConfig
from shelfwise.functions.dates import ReportingCalendar
from shelfwise.operators import forecast, inventory, orders, plan, sales, sell_through
from shelfwise.operators.ranking import global_row_number
from shelfwise.plans.scorecard_reports import full_scorecard
from shelfwise.operators import scorecard

RULES = (("kestrel", "Kestrel"), ("nordvik", "Nordvik"))
AS_OF = dt.date(2001, 6, 13)
CFG = ReportConfig(as_of=AS_OF)

CATALOG = dict(
    listings=[
        {"id": 1, "listing_id": "LA", "product_id": 10, "listing_is_active": True, "listing_mp_page_id": "P1"},
        {"id": 2, "listing_id": "LB", "product_id": 11, "listing_is_active": True, "listing_mp_page_id": "P2"},
        {"id": 3, "listing_id": "LC", "product_id": 10, "listing_is_active": True, "listing_mp_page_id": "P3"},
    ],
    listing_prices=[
        {"l_id": 1, "marketplace_id": 1, "seller_id": 1},
        {"l_id": 2, "marketplace_id": 1, "seller_id": 1},
        {"l_id": 2, "marketplace_id": 2, "seller_id": 1},
    ],
    products=[
        {"id": 10, "master_id": 100, "partner_id": 7},
        {"id": 11, "master_id": 101, "partner_id": 8},
    ],
    code_lists=codes("brand_level", (70, "Kestrel Outdoor", 7, True), (80, "Brand B", 8, True), (81, "Group B", 8, False))
    + codes("seller", (1, "ACCT-1"))
    + codes("catalog_marketplace", (1, "mp-us", 1, None, "US"), (2, "mp-ca", 1, None, "CA"))
    + codes("marketplace_group", (1, "Shopwave")),
)


def sale(listing, when, qty, rev=1.0, country="US"):
    return {"listing_id": listing, "order_date": when, "country_code": country, "converted_revenue": rev, "quantity": qty,
            "loaded_at": when}


def test_price_rows_multiply_sales_and_unknown_listings_keep_null_brand(spark):
    src = sources(spark, listing_sales=[sale("LB", "2001-06-05 09:00:00", 5), sale("LX", "2001-06-05 10:00:00", 3)], **CATALOG)
    daily = {r["catalog_brand"]: r["units"] for r in sales.daily_brand_sales(src, ["US"], RULES).collect()}
    assert daily == {"Brand B": 10, None: 3}


def test_listing_without_price_counts_in_scorecard_but_not_in_sell_through(spark):
    src = sources(spark, listing_sales=[sale("LC", "2001-06-05 09:00:00", 5)], **CATALOG)
    daily = sales.daily_brand_sales(src, ["US"], RULES).collect()
    assert [(r["catalog_brand"], r["units"]) for r in daily] == [("Kestrel", 5)]
    st = sell_through.sell_through(src, "Shopwave", "US", "Shopwave", dt.date(2001, 1, 1)).collect()
    assert st == []


def test_sell_through_grain(spark):
    rows = [sale("LA", "2001-06-05 09:00:00", 1), sale("LA", "2001-06-05 10:00:00", 2)]
    src = sources(spark, listing_sales=rows, **CATALOG)
    raw = sell_through.sell_through(src, "Shopwave", "US", "Shopwave", dt.date(2001, 1, 1)).collect()
    day = sell_through.sell_through(src, "Shopwave", "US", "Shopwave", dt.date(2001, 1, 1), grain="day").collect()
    assert len(raw) == 2 and len(day) == 1 and day[0]["quantity_sold"] == 3
    assert day[0]["catalog_brand"] == "Kestrel Outdoor"


def forecast_rows(weeks, units, **extra):
    return [dict({"master_id": 100, "marketplace_id": 11, "week_start": w, "effective_start_date": "2001-01-01",
                  "base_rate": units}, **extra) for w in weeks]


def test_item_forecast_covers_ninety_days_and_calendar_alignment_ninety_one(spark):
    mondays = [dt.date(2001, 6, 11) + dt.timedelta(days=7 * i) for i in range(15)]
    src = sources(
        spark,
        demand_forecasts=forecast_rows(mondays, 7),
        products=CATALOG["products"],
        code_lists=CATALOG["code_lists"] + codes("forecast_marketplace", (11, "Shopwave.us")),
    )
    cal = ReportingCalendar(AS_OF)
    res = forecast.resolve_forecast_overrides(forecast.current_forecast(src, ["Shopwave.us"]))
    im = forecast.demand_forecast_horizon(src, res, RULES, cal.horizon_start, cal.horizon_end, 13).first()
    assert abs(im["fcst_13w_units_total_im"] - 90) < 1e-9
    cal_total = forecast.demand_forecast_horizon(
        src, res, RULES, cal.horizon_start, cal.horizon_end, 13, align="calendar", suffix=""
    ).first()
    assert abs(cal_total["fcst_13w_units_total"] - 91) < 1e-9
    spread = forecast.spread_weekly_to_daily(res, cal.horizon_start, cal.horizon_end)
    in_weeks = spread.where(F.col("day") < F.lit(cal.horizon_end)).agg(F.sum("daily_units")).first()[0]
    assert abs(in_weeks - 90) < 1e-9


def test_override_of_zero_wins_and_ended_versions_drop(spark):
    week = [dt.date(2001, 6, 18)]
    rows = forecast_rows(week, 10, base_rate_overwrite=0, promo_increase=2) + forecast_rows(
        week, 999, effective_end_date="2001-01-01"
    )
    src = sources(spark, demand_forecasts=rows, code_lists=codes("forecast_marketplace", (11, "Shopwave.us")))
    res = forecast.resolve_forecast_overrides(forecast.current_forecast(src, ["Shopwave.us"])).collect()
    assert [float(r["weekly_units"]) for r in res] == [2.0]


def test_plan_without_history_allocates_evenly(spark):
    src = sources(spark, monthly_plan=[{"plan_version": "finance", "partner": "Newco", "month": "2001-06", "units": 300}])
    cal = ReportingCalendar(AS_OF)
    totals = plan.monthly_plan_totals(plan.normalize_plan_months(src.monthly_plan, RULES), "finance",
                                      cal.plan_month_start, cal.plan_month_end)
    empty = sales.daily_brand_sales(src, ["US"], RULES)
    shares = plan.day_of_month_shares(empty, cal.profile_month_start, cal.profile_month_end)
    alloc = plan.allocate_plan_to_days(spark, totals, shares, plan.average_day_shares(shares), cal.horizon_start, cal.horizon_end)
    assert abs(alloc.agg(F.sum("daily_units")).first()[0] - 140) < 1e-9


def test_leap_day_profile_gives_february_an_extra_share(spark):
    # as_of 2000-01-12: horizon reaches into February 2000, profile is February 1999 (28 days).
    cfg_day = dt.date(2000, 1, 12)
    cal = ReportingCalendar(cfg_day)
    feb = [sale("LA", f"1999-02-{d:02d} 12:00:00", 1) for d in range(1, 29)]
    src = sources(spark, listing_sales=feb, monthly_plan=[{"plan_version": "finance", "partner": "Kestrel", "month": "FEB-2000", "units": 290}],
                  **CATALOG)
    daily = sales.daily_brand_sales(src, ["US"], RULES)
    shares = plan.day_of_month_shares(daily, cal.profile_month_start, cal.profile_month_end)
    totals = plan.monthly_plan_totals(plan.normalize_plan_months(src.monthly_plan, RULES), "finance",
                                      cal.plan_month_start, cal.plan_month_end)
    alloc = plan.allocate_plan_to_days(spark, totals, shares, plan.average_day_shares(shares), cal.horizon_start, cal.horizon_end)
    assert abs(alloc.agg(F.sum("daily_units")).first()[0] - 300) < 1e-9


def test_latest_snapshot_is_global_so_late_regions_drop(spark):
    rows = [
        {"date": "2001-06-12", "master_id": 100, "region": "US", "subsidiary_id": 1, "quantity": 1},
        {"date": "2001-06-14", "master_id": 100, "region": "US", "subsidiary_id": 1, "quantity": 2},
        {"date": "2001-06-11", "master_id": 100, "region": "CA", "subsidiary_id": 1, "quantity": 3},
    ]
    src = sources(spark, inventory_snapshots=rows)
    got = inventory.latest_snapshot(src.inventory_snapshots, AS_OF, ["US", "CA"]).collect()
    assert [(r["region"], r["quantity"]) for r in got] == [("US", 1)]


def test_owned_stock_keeps_null_virtual_and_drops_unknown_codes(spark):
    base = {"date": "2001-06-12", "master_id": 100, "region": "US", "availability_detail_status_id": 1}
    rows = [dict(base, subsidiary_id=1, virtual=None, quantity=4), dict(base, subsidiary_id=9, quantity=5),
            dict(base, subsidiary_id=3, quantity=6), dict(base, subsidiary_id=1, virtual=True, quantity=7)]
    src = sources(spark, inventory_snapshots=rows,
                  code_lists=codes("subsidiary", (1, "Owned"), (3, "No Ownership")) + codes("availability_status", (1, "Sellable")))
    owned = inventory.owned_stock(src, src.inventory_snapshots, ["US", "CA"], "%no%ownership%", "%on%order%").collect()
    assert [r["quantity"] for r in owned] == [4]


def test_restored_order_values(spark):
    items = [
        {"order_item_id": 1, "order_id": 1, "seller_listing_id": 1, "quantity": 0, "initial_quantity": 3, "item_price": None, "initial_item_price": 30},
        {"order_item_id": 2, "order_id": 1, "seller_listing_id": 1, "quantity": None, "initial_quantity": 2, "item_price": 0, "initial_item_price": 20},
        {"order_item_id": 3, "order_id": 1, "seller_listing_id": 1, "quantity": 4, "initial_quantity": 9, "item_price": 40, "initial_item_price": 90,
         "item_promotion_discount": -5},
        {"order_item_id": 4, "order_id": 1, "seller_listing_id": 1, "quantity": None, "initial_quantity": None},
    ]
    src = sources(
        spark,
        channel_orders=[{"id": 1, "purchase_date": "2026-02-01 20:00:00", "sales_channel_id": 1, "order_status_id": 1}],
        order_items=items,
        seller_listings=[{"id": 1, "catalog_listing_id": "LA", "asin_id": 1, "vendor_id": 5}],
        code_lists=codes("sales_channel", (1, "Shopwave.us")) + codes("vendor", (5, "Vendor Five")) + codes("order_status", (1, "Shipped")),
    )
    report = orders.daily_order_status(src, dt.date(2026, 1, 1), "Shopwave.us",
                                            "America/Los_Angeles", ["Xylo Audio"]).collect()
    assert len(report) == 1
    r = report[0]
    assert (r["tot_quantity"], float(r["tot_item_price"]), float(r["total_gross_revenue"])) == (9, 70.0, 65.0)
    assert r["partner_brand"] == "Vendor Five"


def test_vendor_filter_drops_unknown_vendor_and_keeps_null_partner(spark):
    items = [{"order_item_id": 1, "order_id": 1, "seller_listing_id": 1, "quantity": 1},
             {"order_item_id": 2, "order_id": 1, "seller_listing_id": 2, "quantity": 1}]
    src = sources(
        spark,
        channel_orders=[{"id": 1, "purchase_date": "2026-02-01 20:00:00", "sales_channel_id": 1, "order_status_id": 1}],
        order_items=items,
        seller_listings=[{"id": 1, "catalog_listing_id": "LA", "asin_id": 1, "vendor_id": None},
                         {"id": 2, "catalog_listing_id": "LZ", "asin_id": 2, "vendor_id": 5}],
        listings=CATALOG["listings"], products=CATALOG["products"],
        code_lists=codes("sales_channel", (1, "Shopwave.us")) + codes("vendor", (5, "Vendor Five")) + codes("partner", (7, "Partner Seven")),
    )
    report = orders.daily_order_status(src, dt.date(2026, 1, 1), "Shopwave.us",
                                            "America/Los_Angeles", []).collect()
    assert [r["partner_brand"] for r in report] == ["Vendor Five"]


def test_scorecard_null_brand_row_and_total(spark):
    rows = [sale("LA", "2001-06-05 09:00:00", 10), sale("LX", "2001-06-05 10:00:00", 5)]
    src = sources(spark, listing_sales=rows, **CATALOG)
    full, names = full_scorecard(src, CFG), scorecard.RATE_COLUMNS
    got = {r["catalog_brand"]: r["last_week_units"] for r in full.collect()}
    assert got == {"Kestrel": 10, None: 0, "All Brands": 10}
    text = scorecard.format_scorecard(full, names).collect()
    assert text[0]["catalog_brand"] == "All Brands" and len(text[0]) == 32


def test_scorecard_total_row_exists_without_any_data(spark):
    text = scorecard.format_scorecard(full_scorecard(sources(spark), CFG, weekly=True), scorecard.week_column_names(6)).collect()
    assert len(text) == 1 and text[0]["catalog_brand"] == "All Brands" and len(text[0]) == 38
    assert text[0]["ytd_units"] is None


def test_global_row_number_matches_a_single_sort(spark):
    data = [(i % 17, float((i * 7919) % 101), i) for i in range(500)]
    df = spark.createDataFrame(data, "g int, v double, k int")
    order = [F.asc("v"), F.desc("g"), F.asc("k")]
    ranked = {r["k"]: r["rank"] for r in global_row_number(df, order, "rank").collect()}
    expected = sorted(data, key=lambda t: (t[1], -t[0], t[2]))
    assert [ranked[t[2]] for t in expected] == list(range(1, 501))


def test_global_row_number_has_no_gaps_in_a_large_table(spark, scratch):
    rows = spark.range(0, 400_000, 1, 12).select((F.xxhash64("id") % 1000).alias("score"), "id", F.uuid().alias("note"))
    rows.write.parquet(f"{scratch}/rows")
    ranked = global_row_number(spark.read.parquet(f"{scratch}/rows"), [F.desc("score"), F.col("id")], "rank")
    found = ranked.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    assert tuple(found) == (1, 400_000, 400_000)
