"""Assembly of the weekly brand scorecard from its measures.

``scorecard_runs`` gives one row per run date and brand.  Here missing measures
become 0, a total row per run date is added, and rates and ratios are worked out for brands
and totals alike.  All relations are brand-sized; the heavy work happened upstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numbers import format_percent, format_whole, growth_rate, safe_ratio

RATE_COLUMNS = [
    "last_6w_rev_run_rate",
    "last_6w_units_run_rate",
    "last_6w_rev_run_rate_yoy",
    "last_6w_units_run_rate_yoy",
]
LAST_WEEK_COLUMNS = ["last_week_rev", "last_week_units", "last_week_rev_yoy", "last_week_units_yoy"]
YTD_COLUMNS = ["ytd_rev", "ytd_units", "ytd_rev_yoy", "ytd_units_yoy"]


def week_column_names(weeks: int) -> list[str]:
    """Revenue and unit columns of the last ``weeks`` complete weeks, oldest first."""
    return [f"{measure}_wk_{k}" for measure in ("rev", "units") for k in range(weeks - 1, -1, -1)]


def brand_universe(*brand_frames: DataFrame) -> DataFrame:
    """Distinct brands across the given relations; NULL appears once if any has it."""
    frames = [f.select("catalog_brand") for f in brand_frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def combine_brand_metrics(measures: DataFrame, weekly_columns: list[str], weeks: int) -> DataFrame:
    """The additive measures of every brand, 0 where a brand has none.

    The prior-horizon rate stays NULL without prior-year weeks.
    """
    kinds = {name: "double" if name.startswith("last_6w") else "bigint" if "units" in name else "decimal(28,2)" for name in [*weekly_columns, *LAST_WEEK_COLUMNS, *YTD_COLUMNS]}
    kinds |= {"fcst_13w_units_total_im": "double", "fcst_13w_units_total_ae": "double"}
    filled = lambda name, kind, alias: F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(alias)
    return measures.select(
        "run_date",
        "catalog_brand",
        "last_completed_week_start",
        *[filled(name, kind, name) for name, kind in kinds.items()],
        (F.col("units_13w_yoy").cast("double") / F.lit(float(weeks))).alias("fcst_13w_units_run_rate_yoy_im"),
        "inv_asof_date",
        filled("inv_units", "bigint", "inventory_units"),
        filled("inv_value_usd", "decimal(28,2)", "inventory_value_usd"),
    )


def with_rates(rows: DataFrame, weeks: int) -> DataFrame:
    """Add forecast run rates and weeks of supply, of brands and totals alike."""
    rate = lambda name: F.col(f"fcst_13w_units_total_{name}") / F.lit(float(weeks))
    return rows.select(
        "*",
        *[rate(name).alias(f"fcst_13w_units_run_rate_{name}") for name in ("im", "ae")],
        F.col("fcst_13w_units_run_rate_yoy_im").alias("fcst_13w_units_run_rate_yoy_ae"),
        *[safe_ratio(F.col("inventory_units"), rate(name)).alias(f"wos_weeks_{name}") for name in ("im", "ae")],
    )


# (ratio column, current, prior) in report order.
PCT_PAIRS = [
    ("last_6w_rev_run_rate_yoy_pct", "last_6w_rev_run_rate", "last_6w_rev_run_rate_yoy"),
    ("last_6w_units_run_rate_yoy_pct", "last_6w_units_run_rate", "last_6w_units_run_rate_yoy"),
    ("last_week_rev_yoy_pct", "last_week_rev", "last_week_rev_yoy"),
    ("last_week_units_yoy_pct", "last_week_units", "last_week_units_yoy"),
    ("ytd_rev_yoy_pct", "ytd_rev", "ytd_rev_yoy"),
    ("ytd_units_yoy_pct", "ytd_units", "ytd_units_yoy"),
    ("fcst_13w_units_run_rate_yoy_pct_im", "fcst_13w_units_run_rate_im", "fcst_13w_units_run_rate_yoy_im"),
    ("fcst_13w_units_run_rate_yoy_pct_ae", "fcst_13w_units_run_rate_ae", "fcst_13w_units_run_rate_yoy_ae"),
]


def report_columns(weekly_columns: list[str]) -> list[str]:
    """Scorecard columns in report order for the given weekly block."""
    pct = {p[1]: p[0] for p in PCT_PAIRS}
    cols = ["catalog_brand", "last_completed_week_start"]
    if weekly_columns == RATE_COLUMNS:
        cols += RATE_COLUMNS + [pct["last_6w_rev_run_rate"], pct["last_6w_units_run_rate"]]
    else:
        cols += list(weekly_columns)
    cols += LAST_WEEK_COLUMNS + [pct["last_week_rev"], pct["last_week_units"]]
    cols += YTD_COLUMNS + [pct["ytd_rev"], pct["ytd_units"]]
    cols += [
        "fcst_13w_units_total_im", "fcst_13w_units_run_rate_im", "fcst_13w_units_run_rate_yoy_im",
        "fcst_13w_units_run_rate_yoy_pct_im",
        "fcst_13w_units_total_ae", "fcst_13w_units_run_rate_ae", "fcst_13w_units_run_rate_yoy_ae",
        "fcst_13w_units_run_rate_yoy_pct_ae",
        "inventory_units", "inventory_value_usd", "wos_weeks_im", "wos_weeks_ae",
    ]
    return cols


def with_ratios(df: DataFrame) -> DataFrame:
    """Add every growth ratio whose current and prior columns are present."""
    present = set(df.columns)
    return df.select(
        "*",
        *[growth_rate(F.col(c), F.col(p)).alias(name) for name, c, p in PCT_PAIRS if c in present and p in present],
    )


def append_total_row(brands: DataFrame, run_dates: list, label: str) -> DataFrame:
    """Brand rows plus one total row per run date, which exists even when there are no brands.

    Every brand row also counts towards the total, so one aggregate gives both.
    The total takes a missing prior-horizon rate as 0.
    """
    prior, dates = "fcst_13w_units_run_rate_yoy_im", ("last_completed_week_start", "inv_asof_date")
    totals = brands.sparkSession.range(1).select(F.explode(F.lit(run_dates)).alias("run_date"), F.lit(True).alias("is_total"))
    rows = brands.select("*", F.lit(True).alias("_brand"), F.explode(F.array(F.lit(False), F.lit(True))).alias("is_total"))
    rows = rows.unionByName(totals, allowMissingColumns=True).withColumn("catalog_brand", F.when(~F.col("is_total"), F.col("catalog_brand")))
    rows = rows.withColumn(prior, F.when(F.col("is_total") & F.col("_brand"), F.coalesce(prior, F.lit(0.0))).otherwise(F.col(prior)))
    keys = ["run_date", "is_total", "catalog_brand"]
    sums = [F.sum(name).cast(brands.schema[name].dataType).alias(name) for name in brands.columns if name not in (*keys, *dates)]
    both = rows.groupBy(*keys).agg(*[F.max(name).alias(name) for name in dates], *sums)
    return both.withColumn("catalog_brand", F.when(F.col("is_total"), F.lit(label)).otherwise(F.col("catalog_brand")))


def order_scorecard(df: DataFrame) -> DataFrame:
    """Total first, then year-to-date units descending, then brand."""
    return df.orderBy(F.desc("is_total"), F.desc_nulls_last("ytd_units"), F.asc_nulls_last("catalog_brand"))


def format_scorecard(brands_and_total: DataFrame, weekly_columns: list[str]) -> DataFrame:
    """Printable scorecard: whole numbers with separators, growth as whole percents."""
    ordered = order_scorecard(brands_and_total)
    pct_for = {name: (c, p) for name, c, p in PCT_PAIRS}
    out = []
    for name in report_columns(weekly_columns):
        if name in ("catalog_brand", "last_completed_week_start"):
            out.append(F.col(name))
        elif name in pct_for:
            c, p = pct_for[name]
            out.append(format_percent(F.col(c), F.col(p)).alias(name))
        else:
            out.append(format_whole(F.col(name)).alias(name))
    return ordered.select(*out)
