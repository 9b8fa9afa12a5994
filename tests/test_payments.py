import datetime as dt

from fxspark.operators import payments as payment_ops
from fxspark.operators.payments import convert_payments


def test_last_rate_on_or_before_the_day_and_no_payment_lost(spark):
    day = lambda d: dt.date(2024, 1, d)
    rates = [(day(2), 1, 2.0), (day(4), 1, None), (day(5), 1, 0.0), (day(9), 1, 4.0)]
    clean = spark.createDataFrame(rates, "rate_date date, currency_id long, rate double")
    paid = [(1, 1, day(1), 8.0), (2, 1, day(2), 8.0), (3, 1, day(6), 8.0), (3, 1, day(6), 8.0), (4, 1, day(30), 8.0),
            (5, 1, day(9), float("nan")), (6, None, day(9), 8.0), (7, 1, None, 8.0), (8, 2, day(9), 8.0), (9, 1, day(9), None)]
    payments = spark.createDataFrame(paid, "event_id long, currency_id long, day date, amount double")
    got = sorted((r.event_id, r.rate_date, r.amount_usd) for r in convert_payments(payments, clean).collect())
    assert got == [(1, None, None), (2, day(2), 4.0), (3, day(2), 4.0), (3, day(2), 4.0), (4, day(9), 2.0), (5, day(9), None), (6, None, None),
                   (7, None, None), (8, None, None), (9, day(9), None)]


def test_rates_are_looked_up_once_and_only_for_days_with_payments(spark, monkeypatch):
    found = []

    def lookup(rows, dimension, *args):
        found.append(dimension)
        return original(rows, dimension, *args)

    original = payment_ops.lookup
    monkeypatch.setattr(payment_ops, "lookup", lookup)
    rates = [(dt.date(2024, 1, 1) + dt.timedelta(d), c, 2.0) for d in range(50) for c in range(1, 5)]
    clean = spark.createDataFrame(rates, "rate_date date, currency_id long, rate double")
    payments = spark.createDataFrame([(k, 1, dt.date(2024, 1, 9), 8.0) for k in range(3)], "event_id long, currency_id long, day date, amount double")
    assert [r.amount_usd for r in convert_payments(payments, clean).collect()] == [4.0] * 3
    assert found[0].count() == 1
    assert "Window" not in found[0]._jdf.queryExecution().optimizedPlan().toString()
