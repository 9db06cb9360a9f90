"""Calendar arithmetic.

Two week conventions coexist in the reports: scorecards bucket days into
weeks starting on Sunday, while sell-through and the item forecast key weeks
by their Monday.  ``ReportingCalendar`` turns one as-of date into every
period bound as Python dates, so they reach Spark as literals: filters on
them fold to constants and are pushed into the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = dt.timedelta(days=1)


def sunday_on_or_before(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.isoweekday() % 7)


def monday_on_or_before(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.isoweekday() - 1)


def add_years(d: dt.date, years: int) -> dt.date:
    """Calendar-year shift; 29 February clamps to the 28th."""
    year = d.year + years
    day = min(d.day, calendar.monthrange(year, d.month)[1])
    return dt.date(year, d.month, day)


def add_months(d: dt.date, months: int) -> dt.date:
    total = d.year * 12 + d.month - 1 + months
    year, month = divmod(total, 12)
    day = min(d.day, calendar.monthrange(year, month + 1)[1])
    return dt.date(year, month + 1, day)


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def sunday_week(c: Column) -> Column:
    """Sunday on or before a date (Spark's dayofweek is 1 on Sunday)."""
    return F.date_sub(c, F.dayofweek(c) - 1)


def monday_week(c: Column) -> Column:
    """Monday on or before a date."""
    return F.trunc(c, "week")


def local_date(utc_ts: Column, zone: str) -> Column:
    """Calendar date, in ``zone``, of a zone-less timestamp holding UTC time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts).cast("date")


def lit_date(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def day_range(start: dt.date, end_exclusive: dt.date) -> Column:
    """Array of the days in ``[start, end)``; empty when ``start >= end``."""
    if start >= end_exclusive:
        return F.array().cast("array<date>")
    return F.sequence(lit_date(start), lit_date(end_exclusive - DAY), F.expr("interval 1 day"))


def period_bounds(run_date: Column, run_rate_weeks: int = 6, horizon_weeks: int = 13) -> list[Column]:
    """The scorecard's period bounds for a column of run dates; ``ReportingCalendar`` has them for one date."""
    this_week = sunday_week(run_date)
    last_week, last_end = F.date_sub(this_week, 7), F.date_sub(this_week, 1)
    start, end = F.date_add(this_week, 7), F.date_add(this_week, 7 * (horizon_weeks + 1))
    first_month, after_months = F.trunc(start, "month"), F.add_months(F.trunc(F.date_sub(end, 1), "month"), 1)
    year_before = lambda day: F.add_months(day, -12)
    bounds = {
        "this_week_start": this_week,
        "last_week_start": last_week,
        "last_week_end": last_end,
        "start_6w": F.date_sub(last_week, 7 * (run_rate_weeks - 1)),
        "start_6w_yoy": F.date_sub(last_week, 7 * (run_rate_weeks - 1) + 364),
        "end_6w_yoy": F.date_sub(last_week, 364),
        "ytd_start": F.trunc(last_end, "year"),
        "ytd_start_yoy": year_before(F.trunc(last_end, "year")),
        "last_week_end_yoy": year_before(last_end),
        "start_13w": start,
        "end_13w_excl": end,
        "ae_month_start": first_month,
        "ae_month_end_excl": after_months,
        "prev_month_start": year_before(first_month),
        "prev_month_end_excl": year_before(after_months),
    }
    return [bound.alias(name) for name, bound in bounds.items()]


@dataclass(frozen=True)
class ReportingCalendar:
    """Every period bound of the weekly scorecard for one as-of date.

    ``this_week`` is the Sunday (with ``monday_weeks`` the Monday) on or before ``as_of``; the last complete week
    starts seven days earlier.  Weekly comparisons go back 364 days (same
    weekday); year-to-date comparisons go back one calendar year.
    """

    as_of: dt.date
    run_rate_weeks: int = 6
    horizon_weeks: int = 13
    monday_weeks: bool = False

    @property
    def this_week(self) -> dt.date:
        return monday_on_or_before(self.as_of) if self.monday_weeks else sunday_on_or_before(self.as_of)

    @property
    def last_week(self) -> dt.date:
        return self.this_week - 7 * DAY

    @property
    def last_week_end(self) -> dt.date:
        return self.last_week + 6 * DAY

    @property
    def run_rate_start(self) -> dt.date:
        return self.last_week - 7 * (self.run_rate_weeks - 1) * DAY

    @property
    def run_rate_start_yoy(self) -> dt.date:
        return self.run_rate_start - 364 * DAY

    @property
    def last_week_yoy(self) -> dt.date:
        return self.last_week - 364 * DAY

    @property
    def ytd_start(self) -> dt.date:
        return dt.date(self.last_week_end.year, 1, 1)

    @property
    def ytd_start_yoy(self) -> dt.date:
        return add_years(self.ytd_start, -1)

    @property
    def ytd_end_yoy(self) -> dt.date:
        return add_years(self.last_week_end, -1)

    @property
    def horizon_start(self) -> dt.date:
        return self.this_week + 7 * DAY

    @property
    def horizon_end(self) -> dt.date:
        """Exclusive end of the forecast horizon."""
        return self.this_week + 7 * (self.horizon_weeks + 1) * DAY

    @property
    def horizon_start_yoy(self) -> dt.date:
        return self.horizon_start - 364 * DAY

    @property
    def horizon_end_yoy(self) -> dt.date:
        return self.horizon_end - 364 * DAY

    @property
    def plan_month_start(self) -> dt.date:
        return month_start(self.horizon_start)

    @property
    def plan_month_end(self) -> dt.date:
        """Exclusive end: first day after the last month touching the horizon."""
        return add_months(month_start(self.horizon_end - DAY), 1)

    @property
    def profile_month_start(self) -> dt.date:
        return add_years(self.plan_month_start, -1)

    @property
    def profile_month_end(self) -> dt.date:
        return add_years(self.plan_month_end, -1)

    @property
    def this_monday(self) -> dt.date:
        return monday_on_or_before(self.as_of)
