"""A weekly unit forecast whose weights are learned per brand from its own past.

Four simple forecasts are mixed: the recent mean, an exponentially smoothed
level, the mean of the last year, and the same weeks a year earlier.  Every past
week of a brand serves as a trial run date: what the four would have said then is
compared with what was sold since, and the mix that would have missed least is
used from now on.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shelfwise.functions.dates import ReportingCalendar
from shelfwise.operators.analytics import dense_weekly_units

YEAR = 52
PARTS = ("recent", "smoothed", "yearly", "seasonal")
SCHEMA = "catalog_brand string, week_start date, forecast_units double, trial_weeks int, " + ", ".join(f"{part}_weight double" for part in PARTS)


def simple_forecasts(units: np.ndarray, leads: np.ndarray, alpha: float, recent: int) -> np.ndarray:
    """What each of PARTS says at the end of every week for each lead: weeks x leads x parts.

    Means over more weeks than there are use those there are.  Without sales a
    year earlier the yearly mean stands in for the season.
    """
    n = len(units)
    sums, week = np.append(0.0, np.cumsum(units)), np.arange(1, n + 1)

    def mean(first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (sums[end] - sums[first]) / np.maximum(end - first, 1)

    smoothed = np.empty(n)
    level = units[0]
    for at, sold in enumerate(units):
        level = alpha * sold + (1 - alpha) * level
        smoothed[at] = level
    yearly = mean(np.maximum(week - YEAR, 0), week)
    # Three weeks around the target, a year earlier; none of them lies after the run date.
    middle = week[:, None] - 1 + leads - YEAR
    season = np.where(middle >= 0, mean(np.clip(middle - 1, 0, n), np.clip(np.minimum(middle + 2, week[:, None]), 0, n)), yearly[:, None])
    flat = np.stack([mean(np.maximum(week - recent, 0), week), smoothed, yearly], axis=1)
    return np.concatenate([np.repeat(flat[:, None], len(leads), axis=1), season[:, :, None]], axis=2)


def fit_mix(said: np.ndarray, sold: np.ndarray, trust: float) -> np.ndarray:
    """Weights of at least 0 with the least squared error; ``trust`` trial weeks' worth of pull towards equal weights."""
    parts = said.shape[1]
    equal = np.full(parts, 1 / parts)
    if not len(sold) or not said.any():
        return equal
    pull = trust * np.square(said).mean()
    products, target = said.T @ said + pull * np.eye(parts), said.T @ sold + pull * equal
    weights = equal.copy()
    for _ in range(200):  # one weight at a time; the error is convex, so this settles at its minimum
        for k in range(parts):
            weights[k] = max(0.0, weights[k] + (target[k] - products[k] @ weights) / products[k, k])
    return weights


def learned_weekly_forecast(weekly: DataFrame, cal: ReportingCalendar, alpha: float, weeks: int = 13, trust: float = 26.0) -> DataFrame:
    """Units per brand for ``weeks`` Sunday weeks from the start of the horizon, with the weights behind them.

    ``weekly`` has catalog_brand, week_start and units; weeks after the last
    complete one are not looked at, and sales without a brand are left out.
    ``trial_weeks`` counts the past forecasts that could be judged; a brand
    without any gets equal weights.  Forecasts are never negative.  A group
    holds one row per week of a brand's history, however much it sold.
    """
    first, recent = cal.horizon_start, cal.run_rate_weeks
    leads = (first - cal.last_week).days // 7 + np.arange(weeks)

    def forecast(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("week_start")
        units = series["units"].to_numpy(float)
        said = simple_forecasts(units, leads, alpha, recent)
        target = np.arange(len(units))[:, None] + leads
        judged = (target < len(units)) & (np.arange(len(units))[:, None] >= recent - 1)
        if target[-1, 0] >= YEAR:  # last year's weeks are known now, so only trials that knew them tell what they are worth
            judged &= target >= YEAR
        weights = fit_mix(said[judged], units[target[judged]], trust)
        return pd.DataFrame(
            {
                "catalog_brand": series["catalog_brand"].iloc[0],
                "week_start": [first + dt.timedelta(weeks=week) for week in range(weeks)],
                "forecast_units": np.maximum(said[-1] @ weights, 0.0),
                "trial_weeks": int(judged.sum()),
                **{f"{part}_weight": weight for part, weight in zip(PARTS, weights)},
            }
        )

    return dense_weekly_units(weekly, cal.last_week).groupBy("catalog_brand").applyInPandas(forecast, SCHEMA)
