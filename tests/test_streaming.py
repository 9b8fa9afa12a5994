"""Streaming jobs: any batching and any restart give the batch result."""

import datetime as dt
import json
import tempfile

from fxspark import schemas
from fxspark.plans import jobs
from fxspark.plans.store import RateStore
from fxspark.sources import api
from fxspark.streaming import responses as streams
from tests.helpers import currencies_df, day, history_df

CODES = ["USD", "EUR", "GBP"]


def _responses(spark):
    # Made-up landed answers: normal days, a refetch of an old date, a repeat, a rejected call.
    rows = []
    for i, d in enumerate([6, 7, 8, 9]):
        run = day(11, d)
        for j, code in enumerate(CODES):
            body = json.dumps({"success": True, "historical": True, "date": run.isoformat(), "rates": {code: float(10 * d + j)}})
            rows.append((run, f"{run}?symbols={code}&base=USD", 200, body,
                         dt.datetime(2022, 11, d, 20, j, tzinfo=dt.timezone.utc)))
    refetch = json.dumps({"success": True, "date": "2022-11-04", "rates": {"EUR": 1.25}})
    rows.append((day(11, 9), "2022-11-04?symbols=EUR&base=USD", 200, refetch, dt.datetime(2022, 11, 10, 1, tzinfo=dt.timezone.utc)))
    rows.append(rows[0])
    rows.append((day(11, 9), "2022-11-09?symbols=GBP&base=USD", 429, '{"message": "limit"}',
                 dt.datetime(2022, 11, 9, 21, tzinfo=dt.timezone.utc)))
    return spark.createDataFrame(rows, schemas.RESPONSES)


def _land(responses, folder, parts):
    """Write the responses as ``parts`` files, in landing order, one per write."""
    ordered = responses.orderBy("fetched_at").collect()
    size = -(-len(ordered) // parts)
    spark = responses.sparkSession
    for k in range(parts):
        chunk = ordered[k * size:(k + 1) * size]
        spark.createDataFrame(chunk, schemas.RESPONSES).coalesce(1).write.mode("append").parquet(folder)


def _seeded(spark):
    store = RateStore(spark, tempfile.mkdtemp(prefix="fxspark-stream-"))
    history = [(c, day(11, d), float(d)) for c in CODES for d in (4, 5)]
    store.replace("currencies", currencies_df(spark, CODES))
    store.replace("rates", jobs.compact(history_df(spark, history, CODES), currencies_df(spark, CODES)))
    return store


def _rates(df):
    return sorted((r["currency_id"], r["rate_date"], r["rate"]) for r in df.collect())


def test_incremental_catchup_restart_equals_batch_merge(spark):
    responses = _responses(spark)
    batch_store = _seeded(spark)
    expected = _rates(jobs.merge_landed_rates(batch_store, responses))

    root = tempfile.mkdtemp(prefix="fxspark-landing-")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    store = _seeded(spark)
    ordered = responses.orderBy("fetched_at").collect()
    half = len(ordered) // 2
    _land(spark.createDataFrame(ordered[:half], schemas.RESPONSES), landing, 2)
    streams.incremental_catchup(spark, landing, store, checkpoint, max_files_per_trigger=1)
    _land(spark.createDataFrame(ordered[half:], schemas.RESPONSES), landing, 2)
    result = _rates(streams.incremental_catchup(spark, landing, store, checkpoint, max_files_per_trigger=1))
    assert result == expected
    assert (2, day(11, 4), 1.25) in result
    assert _rates(streams.incremental_catchup(spark, landing, store, checkpoint)) == expected
    assert store.read("features").count() > 0
    # The late refetch of the first day made every run from that day be recomputed.
    from fxspark.operators import forecast

    backfill = {
        (r["run_date"], r["currency_id"]): (r["date"], r["rate"])
        for r in forecast.backfill_forecasts(jobs.store_clean(store)).collect()
    }
    logged = {(r["run_date"], r["currency_id"]): (r["date"], r["rate"]) for r in store.read("forecasts").collect()}
    assert logged == backfill
    from fxspark.operators import scoring
    from fxspark.schemas import METRIC_NAMES

    expected = {
        (r["run_date"], r["currency_id"]): r
        for r in scoring.backfill_metrics(jobs.store_forecast_log(store), jobs.store_clean(store)).collect()
    }
    stored = {(r["run_date"], r["currency_id"]): r for r in store.read("metrics").collect()}
    assert set(stored) == set(expected)
    assert all(stored[k][m] == expected[k][m] for k in expected for m in METRIC_NAMES + ["date"])


def test_stream_queries_equal_their_batch_versions(spark):
    responses = _responses(spark)
    root = tempfile.mkdtemp(prefix="fxspark-streams-")
    landing = f"{root}/landing"
    _land(responses, landing, 4)
    dims = currencies_df(spark, CODES)

    flat = streams.stream_ingest_rates(spark, landing, f"{root}/ingest", f"{root}/c1", dims, max_files_per_trigger=1)
    expected = api.ingest_rates(api.route_responses(responses))
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, expected.select(*flat.columns).collect()))

    distinct = streams.stream_dedupe_responses(spark, landing, f"{root}/dedupe", f"{root}/c2", max_files_per_trigger=1)
    assert distinct.count() == responses.distinct().count() == responses.count() - 1

    counts = streams.stream_response_counts(spark, landing, f"{root}/counts", f"{root}/c3", max_files_per_trigger=1)
    got = {(r["run_date"], r["outcome"]): r["responses"] for r in counts.collect()}
    assert got[(day(11, 9), "reject:http_status")] == 1 and got[(day(11, 6), "rates")] == 4

    latest = streams.stream_latest_rates(spark, landing, f"{root}/latest", f"{root}/c4", dims, max_files_per_trigger=1)
    got = {r["currency"]: (r["rate_date"], r["rate"]) for r in latest.collect()}
    assert got == {"USD": (day(11, 9), 90.0), "EUR": (day(11, 9), 91.0), "GBP": (day(11, 9), 92.0)}
