"""Reports on one small set of tables made up for the tests, against values worked out by hand.

The as-of date is Wednesday 2026-06-17, so the last complete week is 7 to 13 June and the
horizon starts on 21 June.  Listing LB has two price rows and counts twice.
"""

import datetime as dt
import os

import pytest

from frames import codes, frame, sources
from shelfwise.config import DEFAULT
from shelfwise.plans import forecast_reports, plan_reports, sales_reports, scorecard_reports

LB = [
    ("2026-06-07 00", 1), ("2026-06-13 23", 2), ("2026-06-14 00", 100), ("2026-05-03 00", 3), ("2026-05-02 23", 4), ("2025-12-31 23", 5),
    ("2025-06-14 23", 6), ("2025-06-13 10", 7), ("2025-05-04 00", 8), ("2025-06-22 00", 9), ("2025-09-20 23", 1), ("2025-09-21 00", 50),
]


def sale(listing, hour, units, revenue, country="US", loaded=None):
    return {"listing_id": listing, "order_date": f"{hour}:00:00", "country_code": country, "converted_revenue": revenue, "quantity": units, "loaded_at": f"{loaded or hour}:30:00"}


TABLES = dict(
    listing_sales=[sale("LB", hour, units, 10 * units) for hour, units in LB]
    + [sale("LB", "2026-06-08 10", 1000, 1, "us"), sale("LB", "2026-06-08 10", None, None), sale("LA", "2026-06-08 10", 1, 5), sale("LX", "2026-06-08 10", 3, 9), sale("LC", "2026-06-09 10", 2, None)],
    listings=[{"id": k, "listing_id": name, "product_id": k + 9} for k, name in enumerate(("LA", "LB", "LC"), 1)],
    listing_prices=[{"l_id": 2, "marketplace_id": 1, "seller_id": 1}, {"l_id": 2, "marketplace_id": 2, "seller_id": 1}],
    products=[{"id": k, "master_id": k + 90, "partner_id": partner} for k, partner in ((10, 7), (11, 8), (12, 99), (13, 9))],
    code_lists=codes("brand_level", (70, "Kestrel Outdoor", 7, True), (80, "Brand B", 8, True), (90, "Fresh", 9, True))
    + codes("forecast_marketplace", (11, "Shopwave.us")) + codes("subsidiary", (1, "Main")) + codes("availability_status", (1, "Good")),
    demand_forecasts=[
        {"master_id": item, "marketplace_id": 11, "week_start": week, "effective_start_date": start, "effective_end_date": end, "base_rate": units}
        for item, week, start, end, units in (
            (101, "2026-06-08", "2026-01-01", None, 7), (101, "2026-06-22", "2026-06-16", None, 14), (101, "2026-06-22", "2026-01-01", "2026-06-15", 21), (103, "2026-06-22", "2026-01-01", None, 7),
        )
    ],
    monthly_plan=[{"plan_version": "finance", "partner": name, "month": month, "units": units} for name, month, units in (("kestrel x", "2026-01", 10), ("Newbrand", "TBD", 5), ("Brand B", "2026-05", 8), ("Brand B", "2026-06", 30), ("Brand B", "2026-09", 60))],
    inventory_snapshots=[
        {"date": day, "master_id": 101, "region": "US", "subsidiary_id": 1, "availability_detail_status_id": 1, "quantity": units, "inventory_value_usd": 2 * units}
        for day, units in (("2026-06-07", 50), ("2026-06-14", 28), ("2026-06-21", 99))
    ],
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("listing_sales", "listings", "listing_prices", "products", "code_lists", "demand_forecasts", "monthly_plan", "inventory_snapshots"):
        frame(spark, name, TABLES[name]).write.parquet(os.path.join(folder, name))
    return folder


def by_brand(df, brand):
    return next(row.asDict() for row in df.collect() if row["catalog_brand"] == brand)


def numbers(row, *names):
    return [float(row[name]) for name in names]


def test_periods_end_where_they_should(spark, tables):
    rates = by_brand(sales_reports.trailing_run_rate(spark, tables), "Brand B")
    assert list(rates.values())[1:] == [dt.date(2026, 6, 7), 20.0, 2.0, 70.0, 7.0]
    last_week = sales_reports.last_week_vs_prior_year(spark, tables)
    assert [int(x) for x in list(by_brand(last_week, "Brand B").values())[1:]] == [60, 6, 260, 26]
    assert [int(x) for x in list(by_brand(last_week, None).values())[1:]] == [9, 5, 0, 0]
    assert [int(x) for x in list(by_brand(sales_reports.year_to_date_sales(spark, tables), "Brand B").values())[1:]] == [200, 20, 300, 30]
    weeks = by_brand(sales_reports.trailing_week_columns(spark, tables), "Brand B")
    assert [int(x) for x in list(weeks.values())[1:]] == [60, 0, 0, 0, 0, 60, 6, 0, 0, 0, 0, 6]
    growth = by_brand(sales_reports.brand_growth_rates(spark, tables), "Brand B")
    assert list(growth.values())[1:] == pytest.approx([20 / 70 - 1, 2 / 7 - 1, 60 / 260 - 1, 6 / 26 - 1, 200 / 300 - 1, 20 / 30 - 1])
    assert by_brand(sales_reports.prior_year_horizon_actuals(spark, tables), "Brand B")["units_13w_yoy"] == 20


def test_catalog_gaps_and_multiple_counts(spark, tables):
    unmatched = {row[0]: tuple(row)[1:] for row in sales_reports.unmatched_sales_listings(spark, tables).collect()}
    assert unmatched == {"LX": (1, 9, 3), "LC": (1, None, 2)}
    assert [tuple(row) for row in sales_reports.listing_price_fanout(spark, tables).collect()] == [("LB", 2, 196, 196)]
    top = {row["catalog_brand"]: (row["rank"], row["listing_id"], int(row["revenue"]), row["units"]) for row in sales_reports.top_listings_by_brand(spark, tables).collect()}
    assert top == {"Kestrel": (1, "LA", 5, 1), "Brand B": (1, "LB", 120, 12)}
    rollup = {tuple(row)[:4]: row["units"] for row in sales_reports.brand_country_month_rollup(spark, tables).collect()}
    assert rollup[0, "Brand B", "us", dt.date(2026, 6, 1)] == 2000
    assert rollup[1, "Brand B", None, dt.date(2026, 6, 1)] == 2206 and rollup[2, None, None, dt.date(2026, 6, 1)] == 2212


def test_plans_and_forecasts_meet_actuals(spark, tables):
    new = {tuple(row) for row in scorecard_reports.new_brands_without_sales(spark, tables).collect()}
    assert new == {("Newbrand", True, False), ("Fresh", False, True)}
    weekly = {(row[0], row[1]): tuple(row)[2:] for row in forecast_reports.forecast_vs_actual_weekly(spark, tables).collect()}
    assert weekly["Brand B", dt.date(2026, 6, 8)] == (7.0, 204, 197.0)
    monthly = {(row[0], row[1]): tuple(row)[2:] for row in plan_reports.plan_vs_actual_monthly(spark, tables).collect()}
    assert monthly["Brand B", dt.date(2026, 5, 1)] == (8, 14, 6, 1.75)
    smoothed = {row["week_start"]: row["smoothed_units"] for row in sales_reports.smoothed_weekly_demand(spark, tables).collect() if row["catalog_brand"] == "Brand B"}
    assert smoothed[dt.date(2025, 5, 4)] == 16 and smoothed[dt.date(2025, 5, 11)] == pytest.approx(11.2) and max(smoothed) == dt.date(2026, 6, 7)


def test_scorecard_values(spark, tables):
    rows = scorecard_reports.brand_scorecard_numeric(spark, tables)
    brand = by_brand(rows, "Brand B")
    # June 2025: units of days 13, 14 and 22 are 7, 6 and 9 of 22; September 2025: 1 on day 20, after the horizon's end, and 50 on day 21.
    plan = 30 * 9 / 22
    expected = dict(
        last_6w_units_run_rate=2, last_week_units=6, last_week_rev_yoy=260, ytd_units=20, ytd_units_yoy=30, fcst_13w_units_total_im=14, fcst_13w_units_run_rate_yoy_im=20 / 13,
        fcst_13w_units_total_ae=plan, inventory_units=28, inventory_value_usd=56, wos_weeks_im=26, wos_weeks_ae=28 / (plan / 13),
    )
    assert numbers(brand, *expected) == pytest.approx(list(expected.values()))
    total = by_brand(rows, "All Brands")
    assert numbers(total, "last_week_units", "ytd_units", "fcst_13w_units_total_im", "wos_weeks_im") == pytest.approx([7, 21, 21, 28 / (21 / 13)])
    assert by_brand(rows, None)["last_week_units"] == 0


def test_monday_weeks_count_sales_once(spark, tables):
    brand = by_brand(scorecard_reports.brand_scorecard_monday_weeks(spark, tables), "Brand B")
    assert brand["last_completed_week_start"] == dt.date(2026, 6, 8)
    assert numbers(brand, "last_week_units", "last_week_units_yoy", "last_6w_units_run_rate", "ytd_units", "ytd_units_yoy") == pytest.approx([102, 13, 103 / 6, 110, 21])


def test_history_shows_what_was_known_on_each_run_date(spark):
    days = [dt.date(2026, 6, 3), dt.date(2026, 6, 10), dt.date(2026, 6, 17)]
    later = dict(TABLES, listing_sales=[*TABLES["listing_sales"], sale("LB", "2026-05-20 10", 500, 1, loaded="2026-06-12 09"), sale("LA", "2025-06-20 10", 40, 1, loaded="2026-06-12 09")])
    rows = lambda df: sorted((tuple(row[name] for name in sorted(df.columns)) for row in df.collect()), key=str)
    slices = scorecard_reports.full_scorecard(sources(spark, **later), DEFAULT, days, as_known=True)
    for day in days:
        # The tables as they were on that morning.
        known = dict(later)
        known["listing_sales"] = [row for row in later["listing_sales"] if row["loaded_at"] < str(day)]
        known["demand_forecasts"] = [
            dict(row, effective_end_date=None) for row in later["demand_forecasts"] if row["effective_start_date"] <= str(day) <= (row["effective_end_date"] or "9999")
        ]
        single = scorecard_reports.full_scorecard(sources(spark, **known), DEFAULT.with_(as_of=day))
        assert rows(slices.where(slices.run_date == day)) == rows(single)


def test_history_is_replaced_slice_by_slice(spark, tables, scratch):
    run = lambda start: scorecard_reports.scorecard_history_backfill(spark, tables, start=start, output=scratch)
    assert run(dt.date(2026, 6, 4)).select("run_date").distinct().count() == 2
    again = run(dt.date(2026, 6, 11))
    assert again.where("is_total = 1").count() == 2
