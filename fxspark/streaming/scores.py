"""Score logged forecasts while rates and forecasts arrive, in any order.

Both feeds are read as one stream with one checkpoint. What arrived is kept in
per-batch folders, partitioned by target month: rates collapsed to the first
and the last publication of each currency and day, forecasts as they are. A
batch scores only the months it touches, from these folders, so late rates,
corrections and forecasts all take effect, and no state is held in executor
memory. A retried batch rewrites its own folders and the same months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.functions.rates import latest_fetch, nan_to_null
from fxspark.operators.scoring import ACTUAL_VS_PREDICTED_SQL
from fxspark.schemas import FORECAST_LOG, RATES
from fxspark.streaming.responses import _run

_SCORES = (
    "forecast_id long, run_date date, date date, currency_id long, predicted double, "
    "first_actual double, actual double, first_error double, error double"
)
_FORECASTS = "forecast_id long, run_date date, date date, currency_id long, predicted double"
_ACTUALS = (
    "currency_id long, date date, first struct<fetched_at: timestamp, missing: boolean, negated: double>, "
    "last struct<fetched_at: timestamp, rate: double>"
)


def _published(rates: DataFrame) -> DataFrame:
    """First and last publication of each currency and day; in a tie the larger rate counts, and a null only if alone."""
    first = F.struct("fetched_at", F.col("rate").isNull().alias("missing"), (-F.col("rate")).alias("negated"))
    return rates.groupBy("month", "currency_id", "date").agg(
        F.min(first).alias("first"), latest_fetch(F.col("fetched_at"), F.col("rate")).alias("last")
    )


def _scored(forecasts: DataFrame, published: DataFrame, currencies: DataFrame) -> DataFrame:
    actuals = (
        published.groupBy("month", "currency_id", "date")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .join(currencies.select("currency_id"), "currency_id")
    )
    first, last = -F.col("first.negated"), F.col("last.rate")
    return forecasts.join(actuals, ["month", "currency_id", "date"]).select(
        "forecast_id", "run_date", "date", "currency_id", "predicted", first.alias("first_actual"), last.alias("actual"),
        (F.col("predicted") - first).alias("first_error"), (F.col("predicted") - last).alias("error"), "month",
    )


def stream_score_forecasts(
    spark: SparkSession, rates_source: str, forecasts_source: str, out_root: str, checkpoint: str, currencies: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every logged forecast with the rate first published for its target day, the latest correction, and its error against each.

    Processes all that landed in both folders since ``checkpoint``, then stops.
    Forecasts whose target day has no rate yet are kept and scored once one
    arrives.
    """

    def feed(source: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(source)

    rates = feed(rates_source, RATES).select(
        F.col("rate_date").alias("date"), "currency_id", nan_to_null(F.col("rate")).alias("rate"), "fetched_at", F.lit(False).alias("forecast")
    )
    logged = feed(forecasts_source, FORECAST_LOG).withColumn("forecast", F.lit(True))
    arriving = rates.unionByName(logged, allowMissingColumns=True).where(F.col("date").isNotNull() & F.col("currency_id").isNotNull())
    scores = f"{out_root}/scores"
    spark.createDataFrame([], f"{_SCORES}, month date").write.mode("ignore").partitionBy("month").parquet(scores)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("month", F.trunc("date", "month")).persist()
        new = {
            "actuals": _published(rows.where(~F.col("forecast"))),
            "forecasts": rows.where("forecast").select("forecast_id", "run_date", "date", "currency_id", F.col("rate").alias("predicted"), "month"),
        }
        for name, frame in new.items():
            frame.repartition("month").write.mode("overwrite").partitionBy("month").parquet(f"{out_root}/{name}/batch={batch_id}")
        months = [r[0] for r in rows.select("month").distinct().collect()]  # at most as many as the calendar has
        rows.unpersist()

        def arrived(name: str, schema: str) -> DataFrame:
            kept = spark.read.schema(f"{schema}, batch long, month date").parquet(f"{out_root}/{name}")
            return kept.where((F.col("batch") <= batch_id) & F.col("month").isin(months)).drop("batch")

        scored = _scored(arrived("forecasts", _FORECASTS), arrived("actuals", _ACTUALS), currencies)
        scored.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(scores)

    _run(arriving.writeStream.foreachBatch(each_batch), checkpoint)
    return spark.read.schema(f"{_SCORES}, month date").parquet(scores).drop("month")


STREAM_SCORE_FORECASTS_SQL = f"""
WITH published AS (
    SELECT currency_id, rate_date AS date, CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate, fetched_at
    FROM rate_history WHERE currency_id IS NOT NULL AND rate_date IS NOT NULL
),
firsts AS (
    SELECT currency_id, date, rate AS first_actual FROM published
    QUALIFY row_number() OVER (PARTITION BY currency_id, date ORDER BY fetched_at ASC NULLS FIRST, rate DESC NULLS LAST) = 1
)
SELECT forecast_id, run_date, date, currency_id, predicted, first_actual, actual,
       predicted - first_actual AS first_error, predicted - actual AS error
FROM ({ACTUAL_VS_PREDICTED_SQL}) p JOIN firsts USING (currency_id, date)
"""
