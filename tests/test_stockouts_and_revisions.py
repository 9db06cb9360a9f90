"""When stock runs out, how reported sales moved, and the maintained brand-day table, on rows made up for the tests."""

import datetime as dt
import os

from frames import codes, frame, sources
from test_loads_and_streams import write_batches
from shelfwise.config import DEFAULT
from shelfwise.operators.inventory import projected_stockouts
from shelfwise.operators.revisions import weekly_sales_revisions
from shelfwise.streaming.streams import maintain_brand_day_sales, merge_brand_days

CATALOG = dict(
    listings=[{"id": 1, "listing_id": "L1", "product_id": 10}, {"id": 2, "listing_id": "L1", "product_id": 11}, {"id": 3, "listing_id": "L2", "product_id": 10}],
    listing_prices=[{"l_id": 3, "marketplace_id": 1, "seller_id": 1}] * 2,
    products=[{"id": 10, "partner_id": 7}, {"id": 11, "partner_id": 8}],
    code_lists=codes("brand_level", (70, "Brand A", 7, True), (80, "KESTREL kids", 8, True)),
)


def test_stock_runs_out_on_the_first_day_above_it(spark):
    weeks = [dt.date(2026, 6, 22), dt.date(2026, 6, 29), dt.date(2026, 7, 6)]
    demand = {
        1: (7, 14, 0),  # 7 by the first Sunday, then 2 a day
        2: (70, -70, 7),  # above its stock in the first week only
        3: (7, 7, 7),  # no stock
        4: (0, 0, 0),  # neither stock nor demand
        5: (7, 7, 7),  # exactly enough
    }
    rows = [(item, week, float(units)) for item, own in demand.items() for week, units in zip(weeks, own)]
    rows += [(1, dt.date(2026, 6, 24), 999.0), (1, dt.date(2026, 9, 21), 999.0), (1, dt.date(2026, 6, 15), 999.0)]  # no Monday, too late, too early
    resolved = spark.createDataFrame(rows, "master_id long, week_start date, weekly_units double")
    stock = spark.createDataFrame([(1, 5), (1, 5), (2, 35), (3, None), (5, 21), (6, 9)], "master_id long, quantity long")
    found = {row[0]: tuple(row)[1:] for row in projected_stockouts(stock, resolved, dt.date(2026, 6, 21), dt.date(2026, 9, 20)).collect()}
    assert found == {
        1: (10, 21.0, dt.date(2026, 6, 30), 11.0),
        2: (35, 7.0, dt.date(2026, 6, 25), 0.0),
        3: (0, 21.0, dt.date(2026, 6, 22), 21.0),
        4: (0, 0.0, None, 0.0),
        5: (21, 21.0, None, 0.0),
    }


def sale(listing, hour, revenue, units, loaded, country="US"):
    return {"listing_id": listing, "order_date": f"2026-03-{hour}:00:00", "country_code": country, "converted_revenue": revenue, "quantity": units, "loaded_at": f"2026-03-{loaded}:00:00"}


# The week starts on 1 March; the scorecard first reports it on 11 March at midnight.
SALES = [
    sale("L2", "02 10", 10, 1, "02 12"),
    sale("L2", "02 10", 12, 2, "10 23"),  # restated in time
    sale("L2", "02 10", 15, 2, "11 00"),  # restated after the report
    sale("L1", "07 23", 20, 4, "12 09"),  # late; two brands
    sale("LX", "03 08", 5, 1, "03 09"),  # in no catalog
    sale("L2", "02 10", None, 9, "20 00"),  # unusable
    sale("L2", "02 10", 99, 9, "05 00", "us"),  # no scorecard country
    sale("L2", "08 00", 1, 1, "08 01"),  # next week
]


def test_revisions_split_into_late_and_restated(spark):
    found = weekly_sales_revisions(sources(spark, listing_sales=SALES, **CATALOG), DEFAULT.countries, DEFAULT.brand_rules).collect()
    first_week = {row["catalog_brand"]: [int(x) for x in row[2:]] for row in found if row["week_start"] == dt.date(2026, 3, 1)}
    assert first_week == {"Brand A": [12, 20, 3, 35, 2, 4, 0, 6], "Kestrel": [0, 20, 0, 20, 0, 4, 0, 4], None: [5, 0, 0, 5, 1, 0, 0, 1]}
    assert len(found) == 4
    for row in found:
        assert row["final_revenue"] == row["first_revenue"] + row["late_revenue"] + row["restated_revenue"]
        assert row["final_units"] == row["first_units"] + row["late_units"] + row["restated_units"]


def brand_days(df):
    return sorted(((row["catalog_brand"] or "", row["order_day"].day, int(row["revenue"]), row["units"], row["sales"]) for row in df.collect()))


EXPECTED = [("", 3, 5, 1, 1), ("Brand A", 2, 15, 2, 1), ("Brand A", 7, 20, 4, 1), ("Brand A", 8, 1, 1, 1), ("Kestrel", 7, 20, 4, 1)]


def test_restated_sales_replace_their_figures_in_any_batch_order(spark, scratch):
    src = sources(spark, **CATALOG)
    for name, batches in {"forward": [SALES[:2], SALES[2:], SALES[:2]], "backward": [SALES[5:], SALES[2:5], SALES[:2]]}.items():
        out = os.path.join(scratch, name)
        for batch in batches:
            merge_brand_days(spark, src, frame(spark, "listing_sales", batch), out, DEFAULT)
        assert brand_days(spark.read.parquet(f"{out}/brand_days")) == EXPECTED


def test_a_batch_changes_only_its_days_and_a_restart_counts_once(spark, scratch):
    tables, out = os.path.join(scratch, "raw"), os.path.join(scratch, "out")
    for name, rows in CATALOG.items():
        frame(spark, name, rows).write.parquet(os.path.join(tables, name))
    write_batches(spark, tables, "listing_sales", [SALES[:2], SALES[4:]])
    maintain_brand_day_sales(spark, tables, output=out)
    files = lambda day: sorted(os.listdir(os.path.join(out, "brand_days", f"order_day=2026-03-0{day}")))
    before = {day: files(day) for day in (2, 3, 8)}
    write_batches(spark, tables, "listing_sales", [SALES[2:4]])
    assert brand_days(maintain_brand_day_sales(spark, tables, output=out)) == EXPECTED
    assert [files(day) == before[day] for day in (2, 3, 8)] == [False, True, True]
