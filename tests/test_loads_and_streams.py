"""Rerun, batch-order and restart behaviour of the table loads and streams.

Sales rows and order lines here are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from frames import codes, frame
from shelfwise.plans.loads import ingest_listing_sales, load_inventory, merge_order_items, merge_sales
from shelfwise.plans.plan_reports import load_monthly_plan
from shelfwise.streaming import streams


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def sale(listing, hour, country, rev, qty, loaded):
    return {"listing_id": listing, "order_date": f"2026-03-0{hour} 10:00:00", "country_code": country,
            "converted_revenue": rev, "quantity": qty, "loaded_at": f"2026-03-0{loaded} 12:00:00"}


SALES = [
    sale("L1", 1, "US", 10, 1, 1),
    sale("L1", 1, "US", 12, 1, 5),  # restatement arriving later
    sale("L1", 1, "US", 12, 1, 5),  # exact repeat
    sale("L2", 2, "us", 5, 1, 2),  # bad country code
    sale("L3", 2, "CA", None, 1, 2),  # no revenue
    sale("L4", 3, "MX", -3, -1, 3),  # a return stays valid
]


def test_ingest_is_rerun_safe_and_batch_order_free(spark, scratch):
    df = frame(spark, "listing_sales", SALES)
    once = os.path.join(scratch, "once")
    merge_sales(spark, df, once)
    merge_sales(spark, df, once)
    first, second = df.limit(0), df
    split = os.path.join(scratch, "split")
    merge_sales(spark, df.where(F.col("loaded_at") >= F.lit(dt.datetime(2026, 3, 3))), split)
    merge_sales(spark, df.where(F.col("loaded_at") < F.lit(dt.datetime(2026, 3, 3))), split)
    a = spark.read.parquet(f"{once}/sales").drop("sale_date")
    b = spark.read.parquet(f"{split}/sales").drop("sale_date")
    assert rows(a) == rows(b)
    got = {(r["listing_id"], r["country_code"]): float(r["converted_revenue"]) for r in a.collect()}
    assert got == {("L1", "US"): 12.0, ("L4", "MX"): -3.0}
    quarantine = spark.read.parquet(f"{once}/quarantine")
    assert sorted(r["failed_rule"] for r in quarantine.collect()) == ["country_code_not_two_upper_letters", "revenue_null"]
    assert first.count() == 0 and second.count() == 6


def item(line, updated, qty, price, created="2026-03-01 08:00:00"):
    return {"order_item_id": line, "order_id": 1, "seller_listing_id": 1, "quantity": qty, "item_price": price,
            "created_at": created, "updated_at": updated}


def test_order_item_upserts_replay_in_any_order(spark, scratch):
    batch1 = frame(spark, "order_items", [item(1, "2026-03-01 09:00:00", 2, 10), item(2, "2026-03-01 09:00:00", 1, 5)])
    batch2 = frame(spark, "order_items", [item(1, "2026-03-02 09:00:00", 0, 0), item(1, "2026-03-02 09:00:00", None, 0)])
    forward, backward = os.path.join(scratch, "f"), os.path.join(scratch, "b")
    merge_order_items(spark, batch1, forward)
    merge_order_items(spark, batch2, forward)
    merge_order_items(spark, batch2, backward)
    merge_order_items(spark, batch1, backward)
    merge_order_items(spark, batch1, backward)
    f = spark.read.parquet(forward).drop("id_range")
    assert rows(f) == rows(spark.read.parquet(backward).drop("id_range"))
    latest = {r["order_item_id"]: r["quantity"] for r in f.collect()}
    assert latest == {1: None, 2: 1}


def test_inventory_reload_replaces_its_date(spark, scratch):
    day1 = [{"date": "2026-06-01", "master_id": 1, "region": "US", "subsidiary_id": 1, "quantity": 5}] * 2
    day2 = [{"date": "2026-06-02", "master_id": 1, "region": "US", "subsidiary_id": 1, "quantity": 7},
            {"date": "2026-06-02", "master_id": 2, "region": None, "subsidiary_id": 1, "quantity": 1}]
    out = os.path.join(scratch, "inv")
    load_inventory(spark, frame(spark, "inventory_snapshots", day1 + day2), out)
    again = load_inventory(spark, frame(spark, "inventory_snapshots", day1), out)
    assert sorted((str(r["date"]), r["quantity"]) for r in again.collect()) == [
        ("2026-06-01", 5), ("2026-06-01", 5), ("2026-06-02", 7)
    ]
    # A date whose rows are all bad this time has no good rows left.
    emptied = load_inventory(spark, frame(spark, "inventory_snapshots", day2[1:]), out)
    assert {str(r["date"]) for r in emptied.collect()} == {"2026-06-01"}


def write_batches(spark, folder, table, batches):
    """Each batch becomes one new Parquet file in the table folder, as a feed would deliver it."""
    target = os.path.join(folder, table)
    os.makedirs(target, exist_ok=True)
    for b in batches:
        n = len(os.listdir(target))
        staging = os.path.join(folder, f"_staging_{table}_{n}")
        frame(spark, table, b).coalesce(1).write.parquet(staging)
        part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
        os.rename(os.path.join(staging, part), os.path.join(target, f"batch-{n:04d}.parquet"))


def test_latest_inventory_stream_ignores_older_late_dates_and_restarts(spark, scratch):
    tables = os.path.join(scratch, "raw")
    base = {"master_id": 1, "region": "US", "subsidiary_id": 1}
    write_batches(spark, tables, "inventory_snapshots", [
        [dict(base, date="2026-06-10", quantity=3), dict(base, date="2026-06-10", quantity=4)],
        [dict(base, date="2026-06-03", quantity=100)],
    ])
    out = os.path.join(scratch, "out")
    got = streams.stream_latest_inventory(spark, tables, output=out).collect()
    assert [(str(r["latest_date"]), r["units"], r["row_count"]) for r in got] == [("2026-06-10", 7, 2)]
    write_batches(spark, tables, "inventory_snapshots", [[], [], [dict(base, date="2026-06-10", quantity=None)]])
    got = streams.stream_latest_inventory(spark, tables, output=out).collect()
    assert [(str(r["latest_date"]), r["units"], r["row_count"]) for r in got] == [("2026-06-10", 7, 3)]


def test_daily_brand_stream_counts_late_rows_once_across_restarts(spark, scratch):
    tables = os.path.join(scratch, "raw")
    s1 = [sale("L1", 1, "US", 10, 1, 1)]
    s2 = [sale("L1", 1, "US", 10, 2, 9)]  # a late row for an earlier day
    write_batches(spark, tables, "listing_sales", [s1])
    for t in ("listings", "listing_prices", "products", "code_lists"):
        frame(spark, t, []).write.parquet(os.path.join(tables, t))
    out = os.path.join(scratch, "out")
    streams.stream_daily_brand_sales(spark, tables, output=out)
    write_batches(spark, tables, "listing_sales", [[], s2])
    got = streams.stream_daily_brand_sales(spark, tables, output=out).collect()
    assert [(r["catalog_brand"], r["units"]) for r in got] == [(None, 3)]


def test_merge_finishes_a_write_that_was_stopped_midway(spark, scratch):
    first = frame(spark, "order_items", [item(1, "2026-03-01 09:00:00", 2, 10), item(2, "2026-03-01 09:00:00", 1, 5)])
    path = os.path.join(scratch, "lines")
    merge_order_items(spark, first, path)
    # A stop after the merged rows were complete and the old partition was gone.
    held = spark.read.parquet(path).select(*first.columns, "id_range")
    held.write.parquet(f"{path}_pending/stopped")
    spark.createDataFrame([], held.schema).write.mode("overwrite").partitionBy("id_range").parquet(path)
    merge_order_items(spark, frame(spark, "order_items", [item(3, "2026-03-02 09:00:00", 1, 1)]), path)
    merge_order_items(spark, frame(spark, "order_items", [item(2, "2026-03-03 09:00:00", 9, 1)]), path)
    got = {r["order_item_id"]: r["quantity"] for r in spark.read.parquet(path).collect()}
    assert got == {1: 2, 2: 9, 3: 1}


def test_recent_order_lines_leave_older_partitions_alone(spark, scratch):
    path = os.path.join(scratch, "lines")
    merge_order_items(spark, frame(spark, "order_items", [item(k, "2026-03-01 09:00:00", 1, 1) for k in (5, 105, 205)]), path, lines_per_range=100)
    files = lambda part: sorted(os.listdir(os.path.join(path, f"id_range={part}")))
    before = {part: files(part) for part in (0, 1, 2)}
    merge_order_items(spark, frame(spark, "order_items", [item(206, "2026-03-02 09:00:00", 1, 1)]), path, lines_per_range=100)
    assert [files(part) == before[part] for part in (0, 1, 2)] == [True, True, False]


def test_all_bad_sales_give_an_empty_table(spark, scratch):
    tables = os.path.join(scratch, "raw")
    write_batches(spark, tables, "listing_sales", [[sale("L1", 1, "us", 1, 1, 1)]])
    assert ingest_listing_sales(spark, tables, output=os.path.join(scratch, "out")).count() == 0


def test_merge_ignores_a_pending_write_whose_deletion_was_stopped(spark, scratch):
    path = os.path.join(scratch, "lines")
    lines = [item(k, "2026-03-01 09:00:00", 1, 1) for k in range(40)]
    merge_order_items(spark, frame(spark, "order_items", lines), path, lines_per_range=10)
    # Stop after the merged rows are in place, with some files of the pending folder gone.
    held = spark.read.parquet(path)
    pending = f"{path}_pending/stopped"
    held.repartition(4).write.parquet(pending)
    open(f"{pending}/_APPLIED", "w").close()
    os.remove(os.path.join(pending, next(f for f in os.listdir(pending) if f.endswith(".parquet"))))
    merge_order_items(spark, frame(spark, "order_items", [item(99, "2026-03-02 09:00:00", 1, 1)]), path, lines_per_range=10)
    assert spark.read.parquet(path).count() == 41


def test_a_finished_merge_leaves_no_complete_pending_write(spark, scratch):
    path = os.path.join(scratch, "lines")
    for day in (1, 2):
        merge_order_items(spark, frame(spark, "order_items", [item(1, f"2026-03-0{day} 09:00:00", day, 1)]), path)
    assert os.listdir(f"{path}_pending") == []


def test_current_sales_stream_restarts_without_loss(spark, scratch):
    tables, out = os.path.join(scratch, "raw"), os.path.join(scratch, "out")
    write_batches(spark, tables, "listing_sales", [SALES[:1]])
    assert streams.stream_current_sales(spark, tables, output=out).count() == 1
    write_batches(spark, tables, "listing_sales", [SALES[1:]])
    got = {r["listing_id"]: float(r["converted_revenue"]) for r in streams.stream_current_sales(spark, tables, output=out).collect()}
    assert got == {"L1": 12.0, "L4": -3.0}


def test_order_status_stream_restarts_without_double_counting(spark, scratch):
    tables, out = os.path.join(scratch, "raw"), os.path.join(scratch, "out")
    small = {
        "channel_orders": [{"id": 1, "purchase_date": "2026-03-02 12:00:00", "sales_channel_id": 1, "order_status_id": 1}],
        "code_lists": codes("sales_channel", (1, "Shopwave.us")) + codes("order_status", (1, "Shipped")) + codes("vendor", (5, "Vendor A")),
        "seller_listings": [{"id": 1, "catalog_listing_id": "L1", "vendor_id": 5}], "listings": [], "products": [], "listing_prices": [],
    }
    for name, rows_of in small.items():
        frame(spark, name, rows_of).write.parquet(os.path.join(tables, name))
    write_batches(spark, tables, "order_items", [[item(1, "2026-03-02 13:00:00", 2, 10)]])
    first = streams.stream_order_status_daily(spark, tables, output=out).collect()
    write_batches(spark, tables, "order_items", [[item(2, "2026-03-02 14:00:00", 3, 5)]])
    second = streams.stream_order_status_daily(spark, tables, output=out).collect()
    assert [r["tot_quantity"] for r in first] == [2] and [r["tot_quantity"] for r in second] == [5]


def test_a_later_run_replaces_the_table(spark, scratch):
    tables, out = os.path.join(scratch, "raw"), os.path.join(scratch, "out")
    plan = lambda units: [{"plan_version": "finance", "partner": "A", "month": "2026-01", "units": units}]
    write_batches(spark, tables, "monthly_plan", [plan(1)])
    load_monthly_plan(spark, tables, output=out)
    os.makedirs(f"{out}/plan/v2")  # a version that was stopped before it was complete
    write_batches(spark, tables, "monthly_plan", [plan(2)])
    assert sorted(int(r["units"]) for r in load_monthly_plan(spark, tables, output=out).collect()) == [1, 2]
