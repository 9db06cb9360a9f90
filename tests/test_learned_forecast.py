"""The learned weekly forecast: cases with a known answer, and accuracy on weeks it hasn't seen."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from shelfwise.config import ReportConfig
from shelfwise.functions.dates import ReportingCalendar
from shelfwise.operators import sales
from shelfwise.operators.learned_forecast import fit_mix, learned_weekly_forecast
from shelfwise.sources.tables import Sources

RULES = (("kestrel", "Kestrel"), ("nordvik", "Nordvik"))
CAL = ReportingCalendar(dt.date(2026, 3, 18))


def series(spark, **brands):
    """Weekly rows that end at the last complete week."""
    rows = [
        (brand or None, CAL.last_week - dt.timedelta(weeks=len(units) - 1 - k), int(n))
        for brand, units in brands.items()
        for k, n in enumerate(units)
    ]
    return spark.createDataFrame(rows, "catalog_brand string, week_start date, units bigint")


def forecasts(spark, **brands):
    found = {}
    for row in learned_weekly_forecast(series(spark, **brands), CAL, 0.3).orderBy("week_start").collect():
        found.setdefault(row["catalog_brand"], []).append(row)
    return found


def test_steady_new_and_unsold_brands(spark):
    found = forecasts(spark, Steady=[40] * 120, New=[7], Unsold=[0] * 30, **{"": [5] * 60})
    assert set(found) == {"Steady", "New", "Unsold"}
    for brand, units in (("Steady", 40), ("New", 7), ("Unsold", 0)):
        assert [row["week_start"] for row in found[brand]] == [CAL.horizon_start + dt.timedelta(weeks=k) for k in range(13)]
        assert np.allclose([row["forecast_units"] for row in found[brand]], units)
    assert found["New"][0]["trial_weeks"] == 0 and found["New"][0]["recent_weight"] == 0.25


def test_a_brand_that_sells_by_season_is_forecast_by_season(spark):
    weeks = np.arange(208 + 14)
    units = np.round(500 + 400 * np.sin(2 * np.pi * weeks / 52))
    rows = forecasts(spark, Seasonal=units[:208])["Seasonal"]
    lead = (CAL.horizon_start - CAL.last_week).days // 7
    sold = units[207 + lead :][:13]
    missed = np.abs(np.array([row["forecast_units"] for row in rows])[: len(sold)] - sold).mean()
    assert rows[0]["seasonal_weight"] > 0.8
    assert missed < 0.2 * np.abs(units[202:208].mean() - sold).mean()


def test_weights_are_the_best_that_are_not_negative():
    rng = np.random.default_rng(3)
    said = rng.uniform(1, 9, (400, 4))
    assert np.allclose(fit_mix(said, said @ [0.5, 0, 0.2, 0.3], 1e-9), [0.5, 0, 0.2, 0.3], atol=1e-3)
    sold = said @ [1.2, -0.4, 0.1, 0.1]
    best = fit_mix(said, sold, 1e-9)
    error = np.square(said @ best - sold).sum()
    assert best.min() == 0
    for _ in range(300):
        assert np.square(said @ np.maximum(best + rng.normal(0, 0.05, 4), 0) - sold).sum() >= error - 1e-6


def test_the_forecast_beats_a_flat_recent_mean_on_later_weeks(spark, data_dir):
    src = Sources.load(spark, os.path.join(data_dir, "sf0.01"))
    weekly = sales.weekly_brand_sales(sales.daily_brand_sales(src, ReportConfig().countries, RULES)).persist()
    actual = weekly.select("catalog_brand", "week_start", F.col("units").alias("actual"))
    learned = flat = 0.0
    for as_of in (dt.date(2025, 9, 17), dt.date(2025, 12, 17), dt.date(2026, 3, 18)):
        cal = ReportingCalendar(as_of)
        recent = (
            weekly.where(F.col("week_start").between(F.lit(cal.run_rate_start), F.lit(cal.last_week)))
            .groupBy("catalog_brand").agg((F.sum("units") / 6.0).alias("flat"))
        )
        sold = F.coalesce("actual", F.lit(0))
        errors = (
            learned_weekly_forecast(weekly, cal, 0.3)
            .join(actual, ["catalog_brand", "week_start"], "left").join(recent, "catalog_brand", "left")
            .agg(F.sum(F.abs(F.col("forecast_units") - sold)), F.sum(F.abs(F.coalesce("flat", F.lit(0.0)) - sold)))
            .first()
        )
        learned, flat = learned + errors[0], flat + errors[1]
    weekly.unpersist()
    assert learned < flat, (learned, flat)
