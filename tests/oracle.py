"""Compare a Spark query with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("currencies", "rate_history", "staged_rates", "api_responses", "forecast_log")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, f"{x:.4g}" if isinstance(x, float) else str(x)) for x in row)


def differences(spark_df, con, sql: str, ignore=()) -> list[str]:
    cols = [c for c in spark_df.columns if c not in ignore]
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()), key=_key)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in cols]
    want = sorted((tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()), key=_key)
    problems = []
    if len(got) != len(want):
        problems.append(f"rows: spark {len(got)} sql {len(want)}")
    for a, b in zip(got, want):
        for c, x, y in zip(cols, a, b):
            same = (
                math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(x, float) and isinstance(y, float)
                else x == y
            )
            if not same:
                problems.append(f"{c}: spark {x!r} sql {y!r} in {a}")
                break
        if len(problems) > 3:
            break
    return problems
