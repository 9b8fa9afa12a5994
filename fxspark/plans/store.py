"""The Parquet rate store: declared datasets under one root folder.

Each dataset has a declared schema and partition columns. Reading a dataset
that was never written gives an empty frame with its schema.

Replacing a whole dataset writes a new version folder beside the current one.
Readers follow the newest version with a completion marker, so a write that
fails part way changes nothing, and running readers keep the version they
opened. Superseded versions stay; ``superseded`` lists them for whoever frees
the storage.

Replacing part of a dataset uses dynamic partition overwrite within the
current version; a frame that reads the same dataset is checkpointed first, so
the new rows are complete before any old file is replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxspark import schemas

FORECAST_STORE = T.StructType(schemas.FORECASTS.fields + [T.StructField("forecast_id", T.LongType())])

STAGED_REJECTS = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

# name -> (schema, partition columns)
DATASETS: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "currencies": (schemas.CURRENCIES, ()),
    "rates": (schemas.RATES, ("rate_date",)),
    "staging": (schemas.STAGED_RATES, ("run_date",)),
    "responses": (schemas.RESPONSES, ("run_date",)),
    "loaded_rates": (schemas.LOADED_RATES, ("run_date",)),
    "runs": (schemas.RUNS, ()),
    "forecasts": (FORECAST_STORE, ("run_date",)),
    "metrics": (schemas.METRICS, ("run_date",)),
    "metric_states": (schemas.METRIC_STATES, ("run_date",)),
    "stale_states": (schemas.STALE_STATES, ()),
    "rejects": (schemas.REJECTS, ("run_date",)),
    "staged_rejects": (STAGED_REJECTS, ("run_date",)),
    "features": (schemas.FEATURES, ("feature_table",)),
    "latest_forecast": (schemas.LATEST_FORECAST, ()),
    "metrics_report": (schemas.METRICS_REPORT, ()),
}


@dataclass(frozen=True)
class RateStore:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def schema(self, name: str) -> T.StructType:
        return DATASETS[name][0]

    def _versions(self, name: str) -> list[str]:
        """Names of the dataset's complete versions, oldest first."""
        pattern = self._hadoop_path(f"{self.path(name)}/_complete/*")
        found = pattern.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern)
        return sorted(status.getPath().getName() for status in found or ())

    def _hadoop_path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _current(self, name: str) -> str | None:
        """The folder that holds the dataset's rows, or None if never written."""
        versions = self._versions(name)
        return f"{self.path(name)}/{versions[-1]}" if versions else None

    def superseded(self) -> list[str]:
        """Folders of all datasets that no read starting now needs.

        Age says nothing about it: a dataset that only grows keeps its first
        version for ever. Folders without a completion marker may belong to a
        write that is still running and are not listed.
        """
        return [f"{self.path(name)}/{version}" for name in DATASETS for version in self._versions(name)[:-1]]

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def read(self, name: str) -> DataFrame:
        schema, _ = DATASETS[name]
        current = self._current(name)
        if current is None:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(current)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def _writer(self, name: str, df: DataFrame):
        schema, parts = DATASETS[name]
        ordered = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if parts:
            # A small partition value is written by one task as one file; a
            # large one is split over several tasks at run time.
            ordered = ordered.hint("rebalance", *parts)
        writer = ordered.write.format("parquet")
        if parts:
            writer = writer.partitionBy(*parts)
        return writer

    def create(self, name: str) -> None:
        """Create an empty dataset with its declared schema, if missing."""
        if not self.exists(name):
            self.replace(name, self.spark.createDataFrame([], self.schema(name)))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the whole dataset with ``df``, which may read the dataset itself."""
        versions = self._versions(name)
        number = int(versions[-1].split("-")[0]) + 1 if versions else 1
        version = f"{number:010d}-{uuid.uuid4().hex[:12]}"
        self._writer(name, df).parquet(f"{self.path(name)}/{version}")
        marker = self._hadoop_path(f"{self.path(name)}/_complete/{version}")
        marker.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).create(marker).close()

    def replace_partitions(self, name: str, df: DataFrame, materialize: bool = True, values: Iterable | None = None) -> None:
        """Replace the partitions that ``df`` has rows for.

        ``values`` names the partition values that ``df`` stands for: those
        without rows in it are emptied. They are dates, listed on the driver.
        """
        current = self._current(name)
        if current is None:
            self.replace(name, df)
            return
        if materialize or values is not None:
            df = df.checkpoint(eager=True)
        self._writer(name, df).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(current)
        if values is None:
            return
        schema, (part,) = DATASETS[name]
        values = set(values)
        listed = F.col(part).isin([v for v in values if v is not None]) | F.col(part).isNull()
        written = {r[0] for r in df.select(F.col(part)).distinct().collect()}
        held = {r[0] for r in self.read(name).where(listed).select(part).distinct().collect()}
        nothing = self.spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != part]))
        for value in (held & values) - written:
            folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
            nothing.write.mode("overwrite").parquet(f"{current}/{part}={folder}")

    def append(self, name: str, df: DataFrame) -> None:
        current = self._current(name)
        if current is None:
            self.replace(name, df)
        else:
            self._writer(name, df).mode("append").parquet(current)
