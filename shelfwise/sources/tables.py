"""Readers for the raw tables and a bundle that hands them to operators.

Tables are read lazily: a report that never touches inventory never scans it,
and Catalyst prunes every scan to the columns and rows the plan needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """A table is either ``<dir>/<name>.parquet`` (file or folder) or ``<dir>/<name>``."""
    base = tables_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Sources:
    """The raw tables of one environment, read on first use.

    ``Sources.from_frames`` builds a bundle from ready DataFrames, which is
    how tests feed hand-made rows through the same operators.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Sources":
        return cls(spark, tables_dir=tables_dir)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Sources":
        return cls(spark, frames=frames)

    def with_tables(self, **frames: DataFrame) -> "Sources":
        """The same bundle with some tables replaced."""
        return Sources(self.spark, self.tables_dir, {**self._frames, **frames})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.tables_dir is None:
                df = self.spark.createDataFrame([], SCHEMAS[name])
            else:
                df = read_table(self.spark, self.tables_dir, name)
            self._frames[name] = df
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def codes(self, code_list: str) -> DataFrame:
        """Rows of one code list from the shared lookup table."""
        return self.table("code_lists").where(F.col("code_list") == F.lit(code_list))

    def code_names(self, code_list: str, id_alias: str, name_alias: str) -> DataFrame:
        """``(id, name)`` pairs of one code list, renamed for a join."""
        return self.codes(code_list).select(
            F.col("code_id").alias(id_alias), F.col("code_name").alias(name_alias)
        )
