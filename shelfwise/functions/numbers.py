"""Growth rates and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def growth_rate(current: Column, prior: Column) -> Column:
    """``(current - prior) / prior`` as a double; NULL when prior is NULL or 0.

    A negative prior is used as it is, and equal values give 0.
    """
    c, p = current.cast("double"), prior.cast("double")
    return F.when(p != 0, (c - p) / p)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    d = den.cast("double")
    return F.when(d != 0, num.cast("double") / d)


def format_whole(x: Column) -> Column:
    """Round half away from zero, then print with thousands separators.

    ``2.5`` prints ``3``, ``-0.4`` prints ``0`` and ``-1234.5`` prints
    ``-1,235``; NULL stays NULL.
    """
    return F.format_number(F.round(x, 0).cast("long"), 0)


def format_percent(current: Column, prior: Column) -> Column:
    """Whole-percent change with a ``%`` sign; NULL when prior is NULL or 0.

    The percentage is computed as ``100 * (c - p) / p`` from the sums so the
    rounding sees the exact quotient.
    """
    # Exact decimal arithmetic, so a change of exactly 28.5 % prints 29 %.
    c, p = current.cast("decimal(38,10)"), prior.cast("decimal(38,10)")
    pct = F.round(F.lit(100) * (c - p) / p, 0).cast("long")
    return F.when(p != 0, F.concat(F.format_number(pct, 0), F.lit("%")))
