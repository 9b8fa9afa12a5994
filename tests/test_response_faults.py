"""Feeds stored as folders, damaged bodies, and codes that share a feature table."""

from datetime import date, datetime

from fxspark import queries, schemas
from fxspark.plans import jobs
from fxspark.plans.store import RateStore
from fxspark.session import new_work_dir
from fxspark.sources import api

NOW = datetime(2024, 9, 2, 3)


def landed(spark, bodies):
    return spark.createDataFrame([(date(2024, 9, 1), f"e{k}", 200, body, NOW) for k, body in enumerate(bodies)], schemas.RESPONSES)


def test_streams_read_a_table_that_is_a_folder(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    for name in ("api_responses", "currencies"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (queries.stream_response_counts, queries.stream_latest_rates):
        alone, parted = (sorted(map(str, query(spark, d).collect())) for d in (source, str(tmp_path)))
        assert alone == parted and alone


def test_only_one_whole_object_with_numbers_loads(spark):
    # Damaged and misleading bodies made up for the test.
    good = '{"success": true, "date": "2024-09-01", "rates": {"EUR": 9e-1, "GBP": true, "CHF": "1.5", "JPY": null, "SEK": 10}}'
    routed = api.route_responses(landed(spark, [good, good + " trailing", good + '{"x": 1}', good + ', {"x": 1}', good[:-1], "[1]", None]))
    assert [r.reason for r in routed.orderBy("endpoint").select("reason").collect()] == [None, *["bad_json"] * 6]
    rates = {r.currency: r.rate for r in api.ingest_rates(routed).collect()}
    assert rates == {"EUR": 0.9, "GBP": None, "CHF": None, "JPY": None, "SEK": 10.0}


def test_objects_that_repeat_a_key_load_their_last_value(spark):
    # Made-up bodies: valid JSON, although keys occur twice.
    rates = '{"success": false, "success": true, "date": "2024-09-01", "rates": {"EUR": 1, "GBP": 2, "EUR": 3}}'
    listing = '{"success": true, "symbols": {"EUR": "a", "GBP": "b", "EUR": "c"}}'
    routed = api.route_responses(landed(spark, [rates, listing]))
    assert [r.kind for r in routed.orderBy("endpoint").select("kind").collect()] == ["rates", "symbols"]
    assert {r.currency: r.rate for r in api.ingest_rates(routed).collect()} == {"EUR": 3.0, "GBP": 2.0}
    assert sorted((r.position, r.currency) for r in api.symbol_listings(routed).collect()) == [(0, "EUR"), (1, "GBP")]


def test_currencies_that_share_a_feature_table_keep_their_features(spark):
    store = RateStore(spark, new_work_dir(spark, "features"))
    store.replace("currencies", spark.createDataFrame([(1, "EUR"), (2, "eur"), (3, "GBP")], schemas.CURRENCIES))
    rates = [(date(2024, 8, 31), k, 1.0 + k, NOW) for k in (1, 2, 3)]
    store.replace("rates", spark.createDataFrame(rates, "rate_date date, currency_id long, rate double, fetched_at timestamp"))
    body = '{"success": true, "date": "2024-09-01", "rates": {"EUR": 2.5}}'
    for _ in range(2):  # the first run finds no features and writes all
        jobs.daily_run(store, landed(spark, [body]), "2024-09-01")
        assert {r.currency for r in store.read("features").collect()} == {"EUR", "eur", "GBP"}
