"""Helpers shared by the jobs: loading sources and deriving the calendar."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfwise.config import DEFAULT, ReportConfig
from shelfwise.functions.dates import ReportingCalendar
from shelfwise.sources.tables import Sources


def load(spark: SparkSession, tables_dir: str) -> Sources:
    return Sources.load(spark, tables_dir)


def calendar(config: ReportConfig = DEFAULT) -> ReportingCalendar:
    return ReportingCalendar(config.as_of, config.run_rate_weeks, config.horizon_weeks, config.monday_weeks)
