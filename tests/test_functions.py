"""Column expressions and the reporting calendar."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions.brands import canonical_brand
from shelfwise.functions.dates import ReportingCalendar, local_date, monday_on_or_before, sunday_on_or_before
from shelfwise.functions.months import month_start_of_label
from shelfwise.functions.numbers import format_percent, format_whole, growth_rate

RULES = (("kestrel", "Kestrel"), ("nordvik", "Nordvik"))


def test_canonical_brand_prefix_rules(spark):
    names = ["Kestrel Outdoor", "KESTREL Kids", "kestrel", " kestrel padded", "Nordvik Home", "Alderpeak", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(canonical_brand(F.col("n"), RULES)).collect()]
    assert got == ["Kestrel", "Kestrel", "Kestrel", " kestrel padded", "Nordvik", "Alderpeak", None]


def test_growth_rate_cases(spark):
    df = spark.createDataFrame([(10, 10), (5, 0), (0, 10), (5, None), (3, -2)], "c int, p int")
    got = [r[0] for r in df.select(growth_rate(F.col("c"), F.col("p"))).collect()]
    assert got == [0.0, None, -1.0, None, -2.5]


def test_format_whole_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-0.4,), (-1234.5,), (None,), (0.0,), (1234567.0,)], "x double")
    got = [r[0] for r in df.select(format_whole(F.col("x"))).collect()]
    assert got == ["3", "0", "-1,235", None, "0", "1,234,567"]


def test_format_percent(spark):
    df = spark.createDataFrame([(10.0, 10.0), (5.0, 0.0), (0.0, 10.0), (12.85, 10.0)], "c double, p double")
    got = [r[0] for r in df.select(format_percent(F.col("c"), F.col("p"))).collect()]
    assert got == ["0%", None, "-100%", "29%"]


def test_month_labels(spark):
    labels = ["2026-01-15", "2026-01", "202601", "JAN-2026", "jan 2026", "01/01/2026", "2026-01-15 10:00:00", "TBD", "Q3 2026", " 2026-01"]
    df = spark.createDataFrame([(v,) for v in labels], "m string")
    got = [r[0] for r in df.select(month_start_of_label(F.col("m"))).collect()]
    jan = dt.date(2026, 1, 1)
    assert got == [jan] * 7 + [None, None, None]


def test_calendar_bounds_midweek():
    c = ReportingCalendar(dt.date(2001, 6, 13))
    assert c.this_week == dt.date(2001, 6, 10)
    assert (c.last_week, c.last_week_end) == (dt.date(2001, 6, 3), dt.date(2001, 6, 9))
    assert c.run_rate_start == dt.date(2001, 4, 29)
    assert (c.run_rate_start_yoy, c.last_week_yoy) == (dt.date(2000, 4, 30), dt.date(2000, 6, 4))
    assert (c.ytd_start, c.ytd_start_yoy, c.ytd_end_yoy) == (dt.date(2001, 1, 1), dt.date(2000, 1, 1), dt.date(2000, 6, 9))
    assert (c.horizon_start, c.horizon_end) == (dt.date(2001, 6, 17), dt.date(2001, 9, 16))
    assert (c.horizon_start_yoy, c.horizon_end_yoy) == (dt.date(2000, 6, 18), dt.date(2000, 9, 17))
    assert (c.plan_month_start, c.plan_month_end) == (dt.date(2001, 6, 1), dt.date(2001, 10, 1))
    assert (c.profile_month_start, c.profile_month_end) == (dt.date(2000, 6, 1), dt.date(2000, 10, 1))


def test_calendar_on_a_sunday_and_in_early_january():
    c = ReportingCalendar(dt.date(2001, 6, 10))
    assert c.last_week == dt.date(2001, 6, 3) and c.horizon_start == dt.date(2001, 6, 17)
    m = monday_on_or_before(dt.date(2001, 6, 10))
    assert (m - dt.timedelta(days=49), m) == (dt.date(2001, 4, 16), dt.date(2001, 6, 4))
    jan = ReportingCalendar(dt.date(2001, 1, 3))
    assert (jan.ytd_start, jan.last_week_end) == (dt.date(2000, 1, 1), dt.date(2000, 12, 30))
    assert sunday_on_or_before(dt.date(2026, 6, 17)) == dt.date(2026, 6, 14)


def test_local_date_follows_daylight_saving(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 11, 2, 7, 30),), (dt.datetime(2025, 11, 3, 7, 30),)], "ts timestamp_ntz"
    )
    got = [r[0] for r in df.select(local_date(F.col("ts"), "America/Los_Angeles")).collect()]
    assert got == [dt.date(2025, 11, 2), dt.date(2025, 11, 2)]


def test_local_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 7, 1, 3, 0),)], "ts timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = df.select(local_date(F.col("ts"), "America/Los_Angeles")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2025, 6, 30)
