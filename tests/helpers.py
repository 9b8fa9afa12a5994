"""Small-table builders and comparisons for the tests."""

from __future__ import annotations

import datetime as dt
import math

from fxspark import schemas

D = dt.date


def day(month: int, d: int, year: int = 2022) -> dt.date:
    return dt.date(year, month, d)


def ts(value: dt.date, hour: int = 12) -> dt.datetime:
    return dt.datetime(value.year, value.month, value.day, hour, tzinfo=dt.timezone.utc)


def currencies_df(spark, codes):
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(codes)], schemas.CURRENCIES)


def history_df(spark, rows, codes):
    """rows: (code, date, rate[, fetched_at]) -> rate_history rows with ids."""
    ids = {c: i + 1 for i, c in enumerate(codes)}
    out = []
    for n, row in enumerate(rows):
        code, d, rate = row[:3]
        fetched = row[3] if len(row) > 3 else ts(d)
        out.append((n + 1, d, ids.get(code, 999), rate, fetched))
    return spark.createDataFrame(out, schemas.RATE_HISTORY)


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def rows_by(df, *keys):
    """Rows keyed by one column's value, or by a tuple of several."""
    if len(keys) == 1:
        return {r[keys[0]]: r for r in df.collect()}
    return {tuple(r[k] for k in keys): r for r in df.collect()}
