"""Scores carried on from stored statistics equal scoring everything again."""

import datetime as dt
import random

from fxspark import schemas
from fxspark.operators import scoring
from fxspark.plans import jobs
from fxspark.plans.store import RateStore
from fxspark.session import new_work_dir
from tests.helpers import close, rows_by, ts

START = dt.date(2024, 1, 1)


def made_up(seed):
    """Rates and forecasts with gaps, nulls, zeros, a pegged currency and targets on either side of their run."""
    draw = random.Random(seed)
    days = [START + dt.timedelta(d) for d in range(40)]
    rates = [(d, c, draw.choice([None, 0.0]) if draw.random() < 0.05 else 7.0 if c == 1 else draw.uniform(90, 110), ts(d)) for d in days for c in range(1, 5) if draw.random() < 0.8]
    log = [(d, d + dt.timedelta(draw.choice([1, 1, 1, 0, -3, 5])), c, draw.uniform(90, 110) if draw.random() < 0.95 else None, k) for k, (d, c) in enumerate((d, c) for d in days for c in range(1, 5) if c < 4 or d < days[15])]
    return rates, log


def agree(got, want):
    got, want = (rows_by(x, "run_date", "currency_id") for x in (got, want))
    assert got.keys() == want.keys() and want
    for key, row in want.items():
        assert all(close(got[key][c], row[c]) for c in row.asDict()), (key, got[key], row)


def test_carried_on_scores_equal_a_backfill(spark):
    store = RateStore(spark, new_work_dir(spark, "states"))
    store.replace("currencies", spark.createDataFrame([(c, f"C{c}") for c in range(1, 5)], schemas.CURRENCIES))
    rates, log = made_up(1)

    def whole():
        return scoring.backfill_metrics(jobs.store_forecast_log(store), jobs.store_clean(store))

    cut = START + dt.timedelta(25)
    store.replace("rates", spark.createDataFrame([r for r in rates if r[0] < cut], schemas.RATES))
    store.replace("forecasts", spark.createDataFrame([r for r in log if r[0] < cut], store.schema("forecasts")))
    jobs.refresh_metrics(store, START)  # no statistics yet
    agree(store.read("metrics"), whole())
    # New days and a correction of an earlier one: only runs from the correction on are scored again.
    corrected = START + dt.timedelta(20)
    new = [r for r in rates if r[0] >= cut] + [(corrected, c, 55.0, ts(cut)) for c in range(1, 4)]
    store.append("forecasts", spark.createDataFrame([r for r in log if r[0] >= cut], store.schema("forecasts")))
    jobs.upsert_rates(store, spark.createDataFrame(new, schemas.RATES))
    jobs.refresh_metrics(store, corrected)
    agree(store.read("metrics"), whole())
    # A correction that nobody scored makes the stored statistics stale.
    jobs.upsert_rates(store, spark.createDataFrame([(START + dt.timedelta(5), 2, 1.0, ts(START + dt.timedelta(50)))], schemas.RATES))
    jobs.refresh_metrics(store, START + dt.timedelta(30))
    late = whole().where(f"run_date >= date'{START + dt.timedelta(30)}'")
    agree(store.read("metrics").where(f"run_date >= date'{START + dt.timedelta(30)}'"), late)


def test_only_superseded_versions_are_listed(spark):
    store = RateStore(spark, new_work_dir(spark, "versions"))
    codes = spark.createDataFrame([(1, "EUR")], schemas.CURRENCIES)
    for _ in range(3):
        store.replace("currencies", codes)
    store.append("stale_states", spark.createDataFrame([(START,)], schemas.STALE_STATES))
    listed = store.superseded()
    assert len(listed) == 2 and all("/currencies/" in path for path in listed)
    assert all(store._current(name) not in listed for name in ("currencies", "stale_states"))
