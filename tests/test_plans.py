"""Physical plans: filters reach the scan, no Python in batch plans, no single-task windows."""

import os

from shelfwise.plans import order_reports, scorecard_reports, sell_through_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sell_through_pushes_country_and_date_into_the_sales_scan(spark, data_dir):
    df = sell_through_reports.sell_through_since(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    scan = next(line for line in text.splitlines() if "listing_sales" in line and "FileScan" in line)
    assert "country_code" in scan and "order_date" in scan and "PushedFilters" in scan
    assert "loaded_at" not in scan.split("ReadSchema")[1]


def test_scorecard_has_no_python_evaluation_and_no_unpartitioned_window(spark, data_dir):
    df = scorecard_reports.brand_scorecard(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SinglePartition" not in text or "Window" not in text


def test_order_report_filters_orders_before_the_fact_join(spark, data_dir):
    df = order_reports.daily_order_status(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    scan = next(line for line in text.splitlines() if "channel_orders" in line and "FileScan" in line)
    assert "purchase_date" in scan.split("PushedFilters")[1]
