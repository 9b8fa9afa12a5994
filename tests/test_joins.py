"""The dimension lookup gives the same rows on its broadcast and salted paths."""

import pytest

from fxspark.functions.joins import lookup


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_salted_path_equals_broadcast_path(spark, how):
    # One hot code holding most rows, a few others, a null and an unknown code.
    rows = spark.createDataFrame(
        [("HOT", i) for i in range(300)] + [("EUR", 1), ("GBP", 2), (None, 3), ("zzz", 4), ("HOT", 0)],
        "currency string, n int",
    )
    dims = spark.createDataFrame([("HOT", 1), ("EUR", 2), ("GBP", 3)], "currency string, currency_id long")
    small = lookup(rows, dims, "currency", how)
    salted = lookup(rows, dims, "currency", how, max_broadcast_rows=0, salt_buckets=4)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, small.select(*small.columns).collect()), key=key) == sorted(
        map(tuple, salted.select(*small.columns).collect()), key=key
    )
