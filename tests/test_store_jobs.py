"""Store jobs: reruns change nothing, partial rewrites leave other partitions alone."""

import datetime as dt
import json
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fxspark import schemas
from fxspark.plans import jobs
from fxspark.plans.store import RateStore
from fxspark.streaming import responses as streams
from tests.helpers import currencies_df, day, history_df, ts

CODES = ["USD", "EUR", "GBP"]


def _store(spark, label):
    return RateStore(spark, tempfile.mkdtemp(prefix=f"fxspark-{label}-"))


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _response(run_date, code, payload_date, rate, minute, status=200):
    # Made-up rate-service answers in the shape the service sends.
    body = json.dumps({"success": True, "historical": True, "base": "USD", "date": payload_date, "rates": {code: rate}})
    endpoint = f"{run_date.isoformat()}?symbols={code}&base=USD"
    fetched = dt.datetime(run_date.year, run_date.month, run_date.day, 12, minute, tzinfo=dt.timezone.utc)
    return (run_date, endpoint, status, body, fetched)


@pytest.fixture()
def seeded(spark):
    store = _store(spark, "jobs")
    history = [(c, day(11, d), float(i + d)) for i, c in enumerate(CODES) for d in (4, 5, 6)]
    store.replace("currencies", currencies_df(spark, CODES))
    store.replace("rates", jobs.compact(history_df(spark, history, CODES), currencies_df(spark, CODES)))
    return store


def test_read_missing_dataset_is_empty_with_schema(spark):
    store = _store(spark, "empty")
    df = store.read("forecasts")
    assert df.count() == 0 and [f.name for f in df.schema.fields] == [f.name for f in store.schema("forecasts").fields]


def test_merge_landed_rates_is_idempotent_and_latest_wins(spark, seeded):
    responses = spark.createDataFrame(
        [
            _response(day(11, 7), "EUR", "2022-11-07", 9.0, 1),
            _response(day(11, 7), "EUR", "2022-11-07", 9.0, 1),
            _response(day(11, 8), "EUR", "2022-11-05", 7.5, 2),
            _response(day(11, 8), "ZZZ", "2022-11-08", 1.0, 3),
            _response(day(11, 8), "GBP", "2022-11-08", 1.0, 4, status=503),
        ],
        schemas.RESPONSES,
    )
    first = _rows(jobs.merge_landed_rates(seeded, responses), "currency_id", "rate_date", "rate")
    again = _rows(jobs.merge_landed_rates(seeded, responses), "currency_id", "rate_date", "rate")
    assert first == again
    assert (2, day(11, 5), 7.5) in first and (2, day(11, 7), 9.0) in first
    assert (1, day(11, 4), 4.0) in first and len(first) == 10
    reasons = sorted(r["reason"] for r in seeded.read("rejects").collect())
    assert reasons == ["http_status", "unknown_currency"]


def test_append_forecasts_replaces_only_its_run(spark, seeded):
    first = _rows(jobs.append_forecasts(seeded, day(11, 6)), "currency_id", "date", "rate")
    jobs.append_forecasts(seeded, day(11, 6))
    jobs.append_forecasts(seeded, day(11, 7))
    log = seeded.read("forecasts")
    assert log.where(F.col("run_date") == day(11, 6)).count() == len(first) == 3
    assert log.where(F.col("run_date") == day(11, 7)).count() == 3


def test_append_metrics_and_snapshots_rerun(spark, seeded):
    jobs.backfill_forecasts(seeded)
    once = _rows(jobs.append_metrics(seeded, day(11, 6)), "currency_id", "mse")
    twice = _rows(jobs.append_metrics(seeded, day(11, 6)), "currency_id", "mse")
    assert once == twice and len(once) == 3
    snap1 = _rows(jobs.refresh_snapshots(seeded), "currency_id", "rate")
    snap2 = _rows(jobs.refresh_snapshots(seeded), "currency_id", "rate")
    assert snap1 == snap2 and seeded.read("metrics_report").count() == 3


def test_stage_and_load_rates(spark, seeded):
    responses = spark.createDataFrame(
        [_response(day(11, 7), "EUR", "2022-11-07", 3.0, 1), _response(day(11, 8), "GBP", "x", 3.0, 2)],
        schemas.RESPONSES,
    )
    assert jobs.stage_rates(seeded, responses).count() == 2
    assert jobs.stage_rates(seeded, responses).count() == 2
    stored = _rows(jobs.load_rates(seeded), "currency_id", "rate_date", "rate")
    assert (2, day(11, 7), 3.0) in stored and len(stored) == 10
    assert seeded.read("staging").count() == 0
    assert [r["reason"] for r in seeded.read("staged_rejects").collect()] == ["bad_date"]
    assert _rows(jobs.load_rates(seeded), "currency_id", "rate_date", "rate") == stored


def test_compact_rates_rerun_gives_same_rows(spark, seeded):
    before = _rows(seeded.read("rates"), "currency_id", "rate_date", "rate", "fetched_at")
    assert _rows(jobs.compact_rates(seeded), "currency_id", "rate_date", "rate", "fetched_at") == before


def test_load_currencies_appends_only_new_codes(spark, seeded):
    listing = json.dumps({"success": True, "symbols": {"JPY": "Yen", "EUR": "Euro", "CHF": "Franc"}})
    responses = spark.createDataFrame(
        [(day(11, 9), "symbols", 200, listing, ts(day(11, 9)))], schemas.RESPONSES
    )
    from fxspark.sources import api

    routed = api.route_responses(responses)
    first = _rows(jobs.load_currencies(seeded, routed), "currency_id", "currency")
    assert first == [(1, "USD"), (2, "EUR"), (3, "GBP"), (4, "JPY"), (5, "CHF")]
    assert _rows(jobs.load_currencies(seeded, routed), "currency_id", "currency") == first


def test_daily_run_rerun_is_a_no_op(spark, seeded):
    responses = spark.createDataFrame(
        [_response(day(11, 7), c, "2022-11-07", 2.0, i) for i, c in enumerate(CODES)], schemas.RESPONSES
    )
    first = _rows(jobs.daily_run(seeded, responses, day(11, 7)), "currency_id", "date", "rate")
    assert len(first) == 3 and all(d == day(11, 8) for _, d, _ in first)
    assert _rows(jobs.daily_run(seeded, responses, day(11, 7)), "currency_id", "date", "rate") == first
    assert seeded.read("features").where(F.col("feature_table") == "eur_features").count() == 4
    assert _rows(jobs.daily_run(seeded, responses, day(11, 9)), "currency_id") == []


def _counted(monkeypatch):
    """Each time that the clean series of a store is deduplicated."""
    calls, original = [], jobs.store_clean
    monkeypatch.setattr(jobs, "store_clean", lambda store: calls.append(1) or original(store))
    return calls


def test_rebuild_does_not_deduplicate_what_it_wrote(spark, monkeypatch):
    history = [(c, day(11, d), float(i + d)) for i, c in enumerate(CODES) for d in (4, 5, 5, 6)]
    store, calls = _store(spark, "rebuild"), _counted(monkeypatch)
    tables = SimpleNamespace(
        currencies=currencies_df(spark, CODES),
        rate_history=history_df(spark, history, CODES),
        staged_rates=spark.createDataFrame([], schemas.STAGED_RATES),
        api_responses=spark.createDataFrame([_response(day(11, 7), "EUR", "2022-11-07", 9.0, 1)], schemas.RESPONSES),
    )
    assert jobs.rebuild_store(store, tables).count() == 10
    assert calls == []
    assert _rows(store.read("features"), "currency", "rate_date") == _rows(jobs.store_clean(store), "currency", "rate_date")


def test_late_rates_deduplicate_the_series_once(spark, seeded, monkeypatch):
    calls = _counted(monkeypatch)
    streams.refresh_from(seeded, day(11, 5), currencies_df(spark, CODES).select("currency_id"))
    assert calls == [1]
    assert seeded.read("features").count() == 9 and seeded.read("forecasts").count() == 6
