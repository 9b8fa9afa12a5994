"""Readers for the tables a store starts from.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder.
Columns are selected by name so the scan reads only what a query uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("currencies", "rate_history", "staged_rates", "api_responses", "forecast_log")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the tables of one folder."""

    spark: SparkSession
    tables_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
