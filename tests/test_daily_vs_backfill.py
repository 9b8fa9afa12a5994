"""Consecutive daily runs leave the forecast and metrics logs that the backfills compute."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from fxspark import schemas
from fxspark.operators import features, forecast, scoring
from fxspark.plans import jobs
from fxspark.plans.store import RateStore
from tests.helpers import close, currencies_df, day, history_df

CODES = ["USD", "EUR", "GBP"]
RATES = {"USD": [1.0] * 6, "EUR": [1.0, 2.0, 6.0, 1.0, 5.0, 4.0], "GBP": [2.0, 4.0, None, 6.0, 2.0, 3.0]}


def test_daily_runs_equal_backfills(spark):
    store = RateStore(spark, tempfile.mkdtemp(prefix="fxspark-daily-"))
    history = [(c, day(11, 4 + i), RATES[c][i]) for c in CODES for i in range(2) if RATES[c][i] is not None]
    store.replace("currencies", currencies_df(spark, CODES))
    store.replace("rates", jobs.compact(history_df(spark, history, CODES), currencies_df(spark, CODES)))
    # Made-up landed answers, one per code and day, in the service's payload shape.
    landed = []
    for i in range(2, 6):
        run = day(11, 4 + i)
        for j, code in enumerate(CODES):
            if RATES[code][i] is None:
                continue
            body = json.dumps({"success": True, "historical": True, "date": run.isoformat(), "rates": {code: RATES[code][i]}})
            landed.append((run, f"{run}?symbols={code}&base=USD", 200, body, dt.datetime(2022, 11, 4 + i, 20, j, tzinfo=dt.timezone.utc)))
    responses = spark.createDataFrame(landed, schemas.RESPONSES)
    runs = [day(11, 4 + i) for i in range(2, 6)]
    for run in runs:
        jobs.daily_run(store, responses, run)

    clean = jobs.store_clean(store)
    logged = {(r["run_date"], r["currency_id"]): (r["date"], r["rate"]) for r in store.read("forecasts").collect()}
    backfill = forecast.backfill_forecasts(clean).where(F.col("run_date").isin(runs))
    expected = {(r["run_date"], r["currency_id"]): (r["date"], r["rate"]) for r in backfill.collect()}
    assert set(logged) == set(expected)
    for key, (target, rate) in expected.items():
        assert logged[key][0] == target and close(logged[key][1], rate)

    log = store.read("forecasts").select(
        F.lit(0).cast("long").alias("forecast_id"), "run_date", "date", "currency_id", "rate"
    )
    scored = scoring.backfill_metrics(log, clean).where(F.col("run_date").isin(runs))
    expected = {(r["run_date"], r["currency_id"]): r for r in scored.collect()}
    stored = {(r["run_date"], r["currency_id"]): r for r in store.read("metrics").collect()}
    assert set(stored) == set(expected)
    for key, row in expected.items():
        for m in schemas.METRIC_NAMES + ["date"]:
            assert close(stored[key][m], row[m]), (key, m)

    stored_features = sorted(map(tuple, store.read("features").collect()))
    fresh = features.features(clean)
    assert stored_features == sorted(map(tuple, fresh.select(*store.read("features").columns).collect()))
