"""Stock movements, forecast accuracy, revenue drivers, stored summaries and order totals, on rows made up for the tests."""

import datetime as dt
import os

from frames import codes, frame, sources
from test_loads_and_streams import item, write_batches
from shelfwise.config import DEFAULT
from shelfwise.functions.dates import ReportingCalendar
from shelfwise.operators.drivers import revenue_change_drivers
from shelfwise.operators.forecast import forecast_accuracy_by_lead
from shelfwise.operators.inventory import stock_movements
from shelfwise.operators.reach import daily_summaries, reach_by_period, store_summaries
from shelfwise.streaming.streams import merge_order_totals, stream_order_totals

# L1 has two products of item family 100 and one of 200; L2 counts twice by its price rows.
CATALOG = dict(
    listings=[{"id": 1, "listing_id": "L1", "product_id": 10}, {"id": 2, "listing_id": "L1", "product_id": 11}, {"id": 3, "listing_id": "L1", "product_id": 12}, {"id": 4, "listing_id": "L2", "product_id": 10}],
    listing_prices=[{"l_id": 4, "marketplace_id": 1, "seller_id": 1}, {"l_id": 4, "marketplace_id": 2, "seller_id": 1}],
    products=[{"id": 10, "master_id": 100, "partner_id": 7}, {"id": 11, "master_id": 100, "partner_id": 7}, {"id": 12, "master_id": 200, "partner_id": 8}],
    code_lists=codes("brand_level", (70, "Brand A", 7, True), (80, "KESTREL kids", 8, True)) + codes("forecast_marketplace", (1, "Shopwave.us"), (2, "Elsewhere")),
)


def sale(listing, when, units, revenue=10, country="US"):
    return {"listing_id": listing, "order_date": when, "country_code": country, "quantity": units, "converted_revenue": revenue}


def test_stock_movements_explain_stock_by_sales(spark):
    sales = [
        sale("L1", "2026-05-01 23:00:00", 50),  # on the first snapshot's day: before the period
        sale("L1", "2026-05-02 00:00:00", 2), sale("L1", "2026-05-08 23:59:59", 1), sale("L1", "2026-05-09 00:00:00", 4),
        sale("L2", "2026-05-10 00:00:00", None), sale("L2", "2026-05-10 00:00:00", 5, country="CA"), sale("LX", "2026-05-10 00:00:00", 9), sale("L1", "2026-06-01 00:00:00", 99),
    ]
    stock = [(100, "US", "2026-05-01", 10), (100, "US", "2026-05-08", 4), (100, "US", "2026-05-08", None), (100, "US", "2026-05-20", 20), (200, "US", "2026-05-08", 1), (300, "CA", "2026-05-01", 5), (300, "CA", "2026-05-08", 5)]
    owned = frame(spark, "inventory_snapshots", [dict(zip(("master_id", "region", "date", "quantity"), row)) for row in stock])
    found = stock_movements(sources(spark, listing_sales=sales, **CATALOG), owned, ["US", "CA"]).collect()
    assert sorted((row[0], row[1], row[2].day, row[3].day, *row[4:]) for row in found) == [
        (100, "US", 8, 1, 10, 4, 3, -3), (100, "US", 20, 8, 4, 20, 4, 20), (300, "CA", 8, 1, 5, 5, 0, 0),
    ]


def test_forecasts_are_judged_by_the_version_in_force(spark):
    week = dict(master_id=100, marketplace_id=1, week_start="2026-06-08")
    versions = [
        dict(week, effective_start_date="2026-03-09", effective_end_date="2026-05-10", base_rate=10),  # in force 13 weeks before, not 4
        dict(week, effective_start_date="2026-05-11", effective_end_date="2026-06-01", base_rate=6, promo_increase=9, promo_increase_overwrite=1),  # both ends count
        dict(week, effective_start_date="2026-06-02", base_rate=99),  # too late for any lead
        dict(week, marketplace_id=2, effective_start_date="2026-01-01", base_rate=99),
        dict(week, week_start="2026-06-09", effective_start_date="2026-01-01", base_rate=99),
        dict(week, master_id=999, effective_start_date="2026-06-01", base_rate=3),  # no product and no sales
    ]
    sales = [sale("L1", "2026-06-08 00:00:00", 4), sale("L2", "2026-06-14 23:00:00", 5), sale("L1", "2026-06-15 00:00:00", 99), sale("L1", "2026-06-10 00:00:00", 99, country="us")]
    src = sources(spark, demand_forecasts=versions, listing_sales=sales, **CATALOG)
    found = forecast_accuracy_by_lead(src, ["Shopwave.us"], DEFAULT.countries, DEFAULT.brand_rules, dt.date(2026, 6, 1), dt.date(2026, 6, 15), (1, 4, 13)).collect()
    assert {(row[0], row[1]): tuple(row[2:]) for row in found} == {
        ("Brand A", 1): (1, 7.0, 9, 2.0, 2 / 9), ("Brand A", 4): (1, 7.0, 9, 2.0, 2 / 9), ("Brand A", 13): (1, 10.0, 9, 1.0, 1 / 9), (None, 1): (1, 3.0, 0, 3.0, None),
    }


def test_revenue_changes_add_up_by_driver(spark):
    now, before = "2026-06-13 23:00:00", "2025-06-13 23:00:00"
    only_brand_a = [{"id": k, "listing_id": f"P{k}", "product_id": 10} for k in range(10, 16)]
    sales = [
        sale("P10", now, 1, 100), sale("P11", before, 1, 40),  # new and lost
        sale("P12", now, 6, 90), sale("P12", before, 4, 40),  # two more units at 10 each, the rest is price
        sale("P13", now, 0, 7), sale("P13", before, 2, 5),  # no units to tell a price from
        sale("P14", "2026-06-14 00:00:00", 1, 999), sale("P14", "2025-06-14 00:00:00", 1, 999),  # outside both periods
        sale("L2", now, None, None), sale("L2", before, 1, 3), sale("LX", now, 1, 8),
    ]
    src = sources(spark, listing_sales=sales, **{**CATALOG, "listings": CATALOG["listings"] + only_brand_a})
    found = {row[0]: [float(x) for x in row[1:]] for row in revenue_change_drivers(src, DEFAULT.countries, DEFAULT.brand_rules, ReportingCalendar(DEFAULT.as_of)).collect()}
    assert found == {"Brand A": [100 - 40 + 50 + 2 - 6, 100, -40, 20, 30, 2 - 6], None: [8, 8, 0, 0, 0, 0]}


def test_periods_are_answered_from_stored_days(spark, scratch):
    day = lambda k: f"2026-06-{k:02d} 10:00:00"
    sales = [sale(f"P{k % 40}", day(1 + k % 3), 1, 1 + k) for k in range(300)] + [sale("P1", day(3), 0, 5), sale("L1", day(3), 1, None), sale("L1", day(9), 2, 6, country="us")]
    listings = CATALOG["listings"] + [{"id": 50 + k, "listing_id": f"P{k}", "product_id": 10} for k in range(40)]
    src = sources(spark, **{**CATALOG, "listings": listings})
    load = lambda rows: store_summaries(spark, daily_summaries(src, frame(spark, "listing_sales", rows), DEFAULT.countries, DEFAULT.brand_rules), scratch + "/days")
    ask = lambda: {(row[0], row[1]): tuple(row[2:]) for row in reach_by_period(spark, scratch + "/days", {"first": (dt.date(2026, 6, 1), dt.date(2026, 6, 1)), "all": None}).collect()}
    load(sales)
    found = ask()
    assert {key: row[:2] for key, row in found.items()} == {("Brand A", "first"): (100, 40.0), ("Brand A", "all"): (302, 41.0), ("Kestrel", "all"): (1, 1.0)}
    assert abs(found["Brand A", "all"][2] - 150) <= 3 and abs(found["Brand A", "all"][3] - 270) <= 3 and found["Kestrel", "all"][2:] == (None, None)
    load(sales)
    assert ask() == found
    # The first day comes again with nothing that counts: its old summary must go.
    load([sale("P1", day(1), 1, 1, country="us")])
    assert {key: row[0] for key, row in ask().items()} == {("Brand A", "all"): 202, ("Kestrel", "all"): 1}


ORDERS = [{"id": k, "purchase_date": "2026-03-01 08:00:00", "sales_channel_id": 1, "order_status_id": k} for k in (1, 2)]
# Line 1 is cancelled by its last version; order 3 never arrives.
LINES = [item(1, "2026-03-02 09:00:00", 2, 10), item(1, "2026-03-03 09:00:00", None, 4), item(2, "2026-03-01 09:00:00", 3, 5), {**item(9, "2026-03-09 09:00:00", 7, 7), "order_id": 3}]
TOTALS = [(1, "Web", "Shipped", 2, 1, 3, 9.0, 3), (2, "Web", None, 0, 0, 0, 0.0, None)]


def totals(df):
    return sorted((row[0], row[2], row[3], *row[4:7], float(row[7]), row[8] and row[8].day) for row in df.collect())


def test_order_totals_wait_for_either_side_and_restart(spark, scratch):
    tables, out = os.path.join(scratch, "raw"), os.path.join(scratch, "out")
    frame(spark, "code_lists", codes("sales_channel", (1, "Web")) + codes("order_status", (1, "Shipped"))).write.parquet(os.path.join(tables, "code_lists"))
    write_batches(spark, tables, "channel_orders", [ORDERS[1:]])
    write_batches(spark, tables, "order_items", [LINES[1:]])
    assert totals(stream_order_totals(spark, tables, output=out)) == TOTALS[1:]
    write_batches(spark, tables, "channel_orders", [ORDERS[:1]])
    write_batches(spark, tables, "order_items", [LINES[:1]])
    assert totals(stream_order_totals(spark, tables, output=out)) == TOTALS
    assert totals(stream_order_totals(spark, tables, output=out)) == TOTALS


def test_order_totals_survive_replayed_batches(spark, scratch):
    orders = frame(spark, "channel_orders", ORDERS).withColumnRenamed("id", "order_id").select("order_id", "purchase_date", "sales_channel_id", "order_status_id")
    lines = frame(spark, "order_items", LINES)
    for batch in ((orders.limit(0), lines), (orders, lines.limit(0)), (orders, lines)):
        merge_order_totals(spark, *batch, scratch, orders_per_range=2)
    found = spark.read.parquet(f"{scratch}/totals").select("order_id", "lines", "cancelled_lines", "units").collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1, 3), (2, 0, 0, 0)]
