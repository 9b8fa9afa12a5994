"""Scores that keep up with arriving rates and forecasts equal those over all rows at once."""

import datetime as dt
import tempfile

import pytest

from fxspark import queries as q
from fxspark import schemas
from fxspark.streaming.scores import STREAM_SCORE_FORECASTS_SQL, stream_score_forecasts
from tests.helpers import currencies_df, day, ts
from tests.oracle import differences, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    assert differences(q.stream_score_forecasts(spark, path), duck(path), STREAM_SCORE_FORECASTS_SQL) == []


def test_late_rows_take_effect_in_any_order(spark):
    root = tempfile.mkdtemp(prefix="fxspark-scores-")
    dims = currencies_df(spark, ["USD", "EUR"])

    def land(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}")

    def scored():
        out = stream_score_forecasts(spark, f"{root}/rates", f"{root}/log", f"{root}/out", f"{root}/checkpoint", dims, max_files_per_trigger=1)
        return {r.forecast_id: (r.first_actual, r.actual, r.first_error, r.error) for r in out.collect()}

    target, next_month = day(11, 30), day(12, 1)
    land("log", [(1, day(11, 29), target, 2, 5.0), (2, day(11, 30), next_month, 2, None)], schemas.FORECAST_LOG)
    land("rates", [(target, 2, 4.0, ts(target, 12))], schemas.RATES)
    assert scored() == {1: (4.0, 4.0, 1.0, 1.0)}
    land("rates", [(target, 2, 3.0, ts(target, 9)), (target, 2, 3.5, ts(target, 9)), (target, 9, 1.0, None)], schemas.RATES)
    land("rates", [(target, 2, 6.0, ts(target, 12) + dt.timedelta(days=40)), (next_month, 2, float("nan"), None)], schemas.RATES)
    land("log", [(3, day(11, 29), target, 2, 7.0), (4, day(11, 29), target, 9, 7.0), (5, None, None, 2, 7.0)], schemas.FORECAST_LOG)
    expected = {1: (3.5, 6.0, 1.5, -1.0), 2: (None, None, None, None), 3: (3.5, 6.0, 3.5, 1.0)}
    assert scored() == expected
    assert scored() == expected  # nothing new
