"""Reading loosely typed month labels of the finance plan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label layouts the plan accepts, tried in this order; month names are
# English abbreviations in any case.  The whole label must match.
MONTH_PATTERNS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "MM/dd/yyyy",
    "yyyy-MM",
    "yyyyMM",
    "MMM-yyyy",
    "MMM yyyy",
)


def month_start_of_label(label: Column, patterns=MONTH_PATTERNS) -> Column:
    """First day of the month a label names, NULL when no pattern reads it."""
    parsed = F.coalesce(*[F.try_to_date(label, p) for p in patterns])
    return F.trunc(parsed, "month")
