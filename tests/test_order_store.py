"""Orders and lines stored by order id: same rows, and no shuffle between the two."""

import datetime as dt
import decimal
import os

from frames import codes, sources
from shelfwise.operators import orders
from shelfwise.sources.order_store import store_orders
from shelfwise.sources.tables import Sources

ZONE = "America/Los_Angeles"


def item(order_id, item_id, quantity, price, updated="2026-01-05 10:00:00", **more):
    return {"order_id": order_id, "order_item_id": item_id, "seller_listing_id": 1, "quantity": quantity, "item_price": price,
            "created_at": "2026-01-05 09:00:00", "updated_at": updated, **more}


def test_sizes_count_the_latest_version_of_each_line(spark):
    src = sources(
        spark,
        code_lists=codes("sales_channel", (7, "Web")),
        channel_orders=[
            {"id": 1, "sales_channel_id": 7, "purchase_date": "2026-01-05 12:00:00"},
            {"id": 2, "sales_channel_id": 7, "purchase_date": "2026-02-01 03:00:00"},  # still January in the zone
            {"id": 3, "sales_channel_id": None, "purchase_date": "2026-02-10 12:00:00"},
        ],
        order_items=[
            item(1, 11, 5, 50),
            item(1, 11, 2, 20, updated="2026-01-06 10:00:00"),
            item(1, 12, 0, None, initial_quantity=4, initial_item_price=8, item_promotion_discount=-1),
            item(2, 21, 1, 3),
            item(2, 21, 1, 3),
            item(9, 91, 1, 3),
        ],
    )
    rows = orders.order_size_profile(store_orders(spark, src, buckets=3), ZONE).collect()
    assert {tuple(row) for row in rows} == {
        ("Web", dt.date(2026, 1, 1), 2, 1, 6, decimal.Decimal("27.00")),
        ("Web", dt.date(2026, 1, 1), 1, 1, 1, decimal.Decimal("3.00")),
        (None, dt.date(2026, 2, 1), 0, 1, 0, decimal.Decimal("0.00")),
    }


def test_stored_orders_join_their_lines_where_they_lie(spark, data_dir):
    src = Sources.load(spark, os.path.join(data_dir, "sf0.001"))
    stored = store_orders(spark, src, buckets=4)
    key, before = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set(key, "-1")
    try:
        exchanges = []
        for tables in (src, stored):
            joined = tables.channel_orders.withColumnRenamed("id", "order_id").join(tables.order_items, "order_id")
            exchanges.append(joined._jdf.queryExecution().executedPlan().toString().count("Exchange"))
        assert exchanges == [2, 0]
    finally:
        spark.conf.set(key, before)
    for report in (orders.enrich_order_lines, orders.order_size_profile):
        here, there = report(src, ZONE), report(stored, ZONE)
        assert here.exceptAll(there).isEmpty() and there.exceptAll(here).isEmpty()
