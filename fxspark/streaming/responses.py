"""Streaming jobs over the landed-response feed.

The feed is a landing folder of Parquet response files (optionally only the
files matching a name). Each job runs with
``trigger(availableNow=True)``: it processes everything landed since its
checkpoint, in as many micro-batches as ``max_files_per_trigger`` allows,
then stops, so a daily scheduler can call it and a restart resumes exactly
where the checkpoint left off.

No watermark is used: late landings and refetches of old dates must update
the store however late they arrive. State therefore lives where it is
bounded: in the store's date partitions (upserts), in per-batch output
folders (idempotent rewrites when a batch is retried), or in aggregates keyed
by currency or run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.plans import jobs
from fxspark.plans.store import RateStore
from fxspark.schemas import RESPONSES
from fxspark.session import new_work_dir
from fxspark.sources import api
from fxspark.sources.api import RESPONSE_COLUMNS



def response_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, file_name: str | None = None
) -> DataFrame:
    """The landed responses under the folder ``source`` as a stream.

    ``file_name`` restricts the watched files to one name pattern, for a
    landing folder shared with other datasets.
    """
    reader = spark.readStream.schema(RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(source)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def _read_batches(spark: SparkSession, root: str, schema_columns: list[str]) -> DataFrame:
    return spark.read.parquet(root).select(*schema_columns)


def stream_ingest_rates(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, currencies: DataFrame, max_files_per_trigger=None,
    file_name: str | None = None,
) -> DataFrame:
    """Flatten rate payloads as they land; write each batch's rejects.

    Each micro-batch overwrites its own ``batch=<id>`` folder, so a retried
    batch replaces its earlier partial output instead of adding to it.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        flat = api.flatten_responses(api.route_responses(batch)).persist()
        api.rate_entries(flat).write.mode("overwrite").parquet(_batch_path(f"{out_root}/rates", batch_id))
        api.flattened_rejects(flat, currencies).write.mode("overwrite").partitionBy("run_date").parquet(
            _batch_path(f"{out_root}/rejects", batch_id)
        )
        flat.unpersist()

    stream = response_stream(spark, source, max_files_per_trigger, file_name)
    _run(stream.writeStream.foreachBatch(each_batch), checkpoint)
    columns = ["run_date", "endpoint", "fetched_at", "currency", "date", "rate"]
    return _read_batches(spark, f"{out_root}/rates", columns)


def stream_latest_rates(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, currencies: DataFrame, max_files_per_trigger=None,
    file_name: str | None = None,
) -> DataFrame:
    """Latest landed rate per code, kept as streaming aggregate state.

    The greatest payload date wins, then the latest fetch, then the larger
    rate; a late row for an old date never replaces a newer date. State is
    one row per code, and each batch rewrites the snapshot from it.
    """
    stream = response_stream(spark, source, max_files_per_trigger, file_name)
    entries = api.valid_entries(api.ingest_rates(api.route_responses(stream)), currencies).where(
        F.col("rate").isNotNull()
    )
    latest = entries.groupBy("currency").agg(F.max(F.struct("rate_date", "fetched_at", "rate")).alias("l"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("currency", "l.rate_date", "l.rate", "l.fetched_at").write.mode("overwrite").parquet(out_path)

    _run(latest.writeStream.outputMode("complete").foreachBatch(each_batch), checkpoint)
    return spark.read.parquet(out_path)


def outcome_column() -> F.Column:
    return F.when(F.col("kind") == "reject", F.concat(F.lit("reject:"), F.col("reason"))).otherwise(F.col("kind"))


def stream_response_counts(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, max_files_per_trigger=None, file_name: str | None = None
) -> DataFrame:
    """Responses per run date and outcome; late landings count toward their own day."""
    stream = response_stream(spark, source, max_files_per_trigger, file_name)
    counts = api.route_responses(stream).groupBy("run_date", outcome_column().alias("outcome")).agg(
        F.count(F.lit(1)).alias("responses")
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    _run(counts.writeStream.outputMode("complete").foreachBatch(each_batch), checkpoint)
    return spark.read.parquet(out_path)


def stream_dedupe_responses(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, max_files_per_trigger=None, file_name: str | None = None
) -> DataFrame:
    """Keep each distinct landed response once, whichever batch a repeat comes in.

    The output itself is the deduplication state: a batch keeps the rows that
    no earlier batch wrote, looking only at the run-date partitions it
    touches. Unlike a streaming ``dropDuplicates`` without a watermark, no
    state grows in executor memory.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*RESPONSE_COLUMNS).dropDuplicates().persist()
        fresh = rows
        if batch_id > 0:
            try:
                earlier = spark.read.parquet(out_root).where(F.col("batch") < batch_id).select(*RESPONSE_COLUMNS)
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                    raise
                earlier = None
            if earlier is not None:
                # The batch's run dates: a set of calendar days, listed so that
                # only those partitions of earlier batches are read.
                days = [r[0] for r in rows.select("run_date").distinct().collect()]
                earlier = earlier.where(F.col("run_date").isin(days))
                fresh = rows.join(earlier, RESPONSE_COLUMNS, "left_anti")
        fresh.write.mode("overwrite").partitionBy("run_date").parquet(_batch_path(out_root, batch_id))
        rows.unpersist()

    stream = response_stream(spark, source, max_files_per_trigger, file_name)
    _run(stream.writeStream.foreachBatch(each_batch), checkpoint)
    return spark.read.parquet(out_root).select(*RESPONSE_COLUMNS)


def incremental_catchup(
    spark: SparkSession,
    source: str,
    store: RateStore,
    checkpoint: str,
    max_files_per_trigger=None,
    refresh_derived: bool = True,
    file_name: str | None = None,
) -> DataFrame:
    """Keep the rate store current from the response feed, restartably.

    Per micro-batch: route the responses, write that batch's rejects, upsert
    loadable entries into the touched date partitions of the store (the
    latest-fetch rule is idempotent, so a retried batch changes nothing), then
    recompute forecasts and metrics from the earliest touched date and the
    feature tables of the touched currencies.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        flat = api.flatten_responses(api.route_responses(batch)).checkpoint(eager=True)
        rejects = api.flattened_rejects(flat, store.read("currencies"))
        rejects.write.mode("overwrite").partitionBy("run_date").parquet(_batch_path(store.path("rejects_batches"), batch_id))
        candidates = jobs.landed_candidates(flat, store.read("currencies")).checkpoint(eager=True)
        earliest = candidates.agg(F.min("rate_date")).first()[0]
        if earliest is None:
            return
        jobs.upsert_rates(store, candidates)
        if refresh_derived:
            refresh_from(store, earliest, candidates.select("currency_id").distinct())

    stream = response_stream(spark, source, max_files_per_trigger, file_name)
    _run(stream.writeStream.foreachBatch(each_batch), checkpoint)
    return store.read("rates")


def refresh_from(store: RateStore, earliest, touched_currencies: DataFrame) -> None:
    """Recompute what a late rate for ``earliest`` changes: forecasts of runs
    from that date (their windows reach back 30 days), cumulative metrics of
    runs from that date, and the touched currencies' feature tables."""
    from fxspark.functions.dates import as_date
    from fxspark.operators import forecast as forecast_ops

    start = as_date(earliest)
    # Written once, since each step below reads the series, some several times.
    series = new_work_dir(store.spark, "clean")
    jobs.store_clean(store).write.parquet(series)
    clean = store.spark.read.parquet(series)
    recent = clean.where(F.col("rate_date") >= F.date_sub(start, forecast_ops.LOOKBACK_DAYS))
    forecasts = forecast_ops.backfill_forecasts(recent).where(F.col("run_date") >= start).select(
        "run_date", "date", "currency_id", "rate", F.lit(None).cast("long").alias("forecast_id")
    )
    store.replace_partitions("forecasts", forecasts)
    jobs.refresh_metrics(store, earliest, clean=clean)
    jobs.write_features(store, touched_currencies, clean)


def _statements() -> dict[str, str]:
    from fxspark.plans.jobs import MERGE_LANDED_RATES_SQL
    from fxspark.sources.api import _ENTRIES_SQL, _ISO, _ISO_OK, _ROUTED_SQL, INGEST_RATES_SQL

    latest = f"""
    SELECT currency, rate_date, rate, fetched_at FROM (
        SELECT e.currency, {_ISO.format(c="e.date")} AS rate_date, e.rate, e.fetched_at,
               row_number() OVER (PARTITION BY e.currency
                   ORDER BY {_ISO.format(c="e.date")} DESC, e.fetched_at DESC, e.rate DESC) AS rn
        FROM ({_ENTRIES_SQL}) e
        WHERE {_ISO_OK.format(c="e.date")} AND e.rate IS NOT NULL
          AND e.currency IN (SELECT currency FROM currencies)
    ) WHERE rn = 1
    """
    counts = f"""
    SELECT run_date, CASE WHEN kind = 'reject' THEN 'reject:' || reason ELSE kind END AS outcome, count(*) AS responses
    FROM ({_ROUTED_SQL}) r GROUP BY ALL
    """
    return {
        "STREAM_INGEST_RATES_SQL": INGEST_RATES_SQL,
        "STREAM_LATEST_RATES_SQL": latest,
        "STREAM_RESPONSE_COUNTS_SQL": counts,
        "STREAM_DEDUPE_RESPONSES_SQL": "SELECT DISTINCT run_date, endpoint, status, body, fetched_at FROM api_responses",
        "INCREMENTAL_CATCHUP_SQL": MERGE_LANDED_RATES_SQL,
    }


_SQL = _statements()
STREAM_INGEST_RATES_SQL = _SQL["STREAM_INGEST_RATES_SQL"]
STREAM_LATEST_RATES_SQL = _SQL["STREAM_LATEST_RATES_SQL"]
STREAM_RESPONSE_COUNTS_SQL = _SQL["STREAM_RESPONSE_COUNTS_SQL"]
STREAM_DEDUPE_RESPONSES_SQL = _SQL["STREAM_DEDUPE_RESPONSES_SQL"]
INCREMENTAL_CATCHUP_SQL = _SQL["INCREMENTAL_CATCHUP_SQL"]
