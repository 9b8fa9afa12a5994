"""Physical plans: built-in expressions only, pushed filters, few shuffles."""

import contextlib
import io
import re

import pytest

from fxspark import queries as q
from fxspark.operators import features
from tests.test_sql_oracles import FRAMES

PYTHON_NODES = re.compile(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonMapInArrow")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", sorted(FRAMES))
def test_no_python_evaluation(spark, tables, name):
    assert not PYTHON_NODES.search(plan(FRAMES[name][0](spark, tables)))


def test_forecast_window_reaches_the_scan(spark, tables):
    text = plan(q.next_day_forecast(spark, tables))
    assert "GreaterThanOrEqual(rate_date" in text and "LessThanOrEqual(rate_date" in text


def test_features_share_one_window_shuffle(spark, tables):
    text = plan(features.features(q.clean_rates(spark, tables)))
    shuffles = re.findall(r"^\(\d+\) Exchange\s*$", text, re.M)
    assert len(shuffles) == 2, text
    assert len(re.findall(r"^\(\d+\) Window\s*$", text, re.M)) == 1


def test_scans_read_only_needed_columns(spark, tables):
    text = plan(q.late_arrivals(spark, tables))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "rate:" not in schema
    text = plan(q.currency_list(spark, tables))
    assert "currency_id" not in re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)


def test_backfills_have_no_cartesian_products(spark, tables):
    for df in (q.backfill_forecasts_frame(spark, tables), q.backfill_metrics_frame(spark, tables), q.request_plan(spark, tables)):
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_forecasts_held_once_are_dropped_before_distinct_counts(spark, tables):
    nodes = re.findall(r"^\(\d+\) (\w+)", plan(q.stale_forecast_repeats(spark, tables)), re.M)
    assert "Filter" in nodes[: nodes.index("HashAggregate")], nodes


def test_each_response_body_is_parsed_once(spark, tables):
    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")

    once = parses(q.route_responses(spark, tables))
    assert once > 0
    for query in (q.ingest_rates, q.ingest_symbols, q.response_rejects_frame, q.correction_diffs, q.date_mismatches):
        assert parses(query(spark, tables)) == once, query.__name__
