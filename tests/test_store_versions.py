"""The store keeps old rows until new ones are complete, empties rerun partitions and splits large ones."""

import tempfile

import pytest
from pyspark.sql import functions as F

from fxspark import schemas
from fxspark.plans import jobs
from fxspark.plans.store import RateStore
from tests.helpers import day

RATES = "rate_date date, currency_id long, rate double, fetched_at timestamp"
STAGED = "run_date date, currency string, date string, rates double, fetched_at timestamp"


@pytest.fixture()
def store(spark):
    return RateStore(spark, tempfile.mkdtemp(prefix="fxspark-versions-"))


def test_a_failed_replacement_leaves_the_old_rows(spark, store):
    store.replace("rates", spark.createDataFrame([(day(11, 4), 1, 1.0, None)], RATES))
    broken = store.read("rates").withColumn("rate", F.when(F.lit(True), F.raise_error(F.lit("stopped"))).cast("double"))
    with pytest.raises(Exception, match="stopped"):
        store.replace("rates", broken)
    assert [r["rate"] for r in store.read("rates").collect()] == [1.0]


def test_a_dataset_can_be_replaced_by_rows_read_from_it(spark, store):
    store.append("currencies", spark.createDataFrame([(1, "USD"), (2, "EUR")], schemas.CURRENCIES))
    before = store.read("currencies")
    store.replace("currencies", before.where("currency_id = 2"))
    assert [r["currency"] for r in store.read("currencies").collect()] == ["EUR"]
    assert before.count() == 2


def test_partitions_without_new_rows_are_emptied(spark, store):
    rows = [(day(11, d), "EUR", "2022-11-04", 1.0, None) for d in (4, 5, 6)] + [(None, "EUR", "2022-11-04", 1.0, None)]
    store.replace("staging", spark.createDataFrame(rows, STAGED))
    again = spark.createDataFrame([(day(11, 5), "GBP", "2022-11-05", 2.0, None)], STAGED)
    store.replace_partitions("staging", again, values=[day(11, 4), day(11, 5), None])
    assert sorted((r["run_date"], r["currency"]) for r in store.read("staging").collect()) == [(day(11, 5), "GBP"), (day(11, 6), "EUR")]


def test_staging_a_run_again_without_rates_leaves_none(spark, store):
    # Made-up answers: the first run holds a rate, the rerun only a failure.
    good = (day(11, 4), "2022-11-04?symbols=EUR&base=USD", 200, '{"success": true, "historical": true, "base": "USD", "date": "2022-11-04", "rates": {"EUR": 1.5}}', None)
    failed = (day(11, 4), "2022-11-04?symbols=EUR&base=USD", 503, "busy", None)
    assert jobs.stage_rates(store, spark.createDataFrame([good], schemas.RESPONSES)).count() == 1
    assert jobs.stage_rates(store, spark.createDataFrame([failed], schemas.RESPONSES)).count() == 0
    assert store.read("staging").count() == 0


def test_a_large_run_date_is_written_as_several_files(spark, store):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        rows = spark.range(300_000, numPartitions=8).select(
            F.when(F.col("id") < 10, day(11, 5)).otherwise(day(11, 4)).alias("run_date"), F.sha2(F.col("id").cast("string"), 256).alias("currency"),
            F.lit("2022-11-04").alias("date"), F.rand(1).alias("rates"), F.lit(None).cast("timestamp").alias("fetched_at"),
        )
        store.replace("staging", rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = store.read("staging").inputFiles()
    assert sum("run_date=2022-11-04" in f for f in files) > 1
    assert sum("run_date=2022-11-05" in f for f in files) == 1
