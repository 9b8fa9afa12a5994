"""The seven forecast error metrics, defined once over shared sums.

Scoring aggregates a handful of sums per currency (the sufficient statistics)
and finishes the metrics from them. The grouped scorer, the cumulative
backfill and the windowed variants all use these two functions, so their
formulas cannot drift apart.

Signed formulas, the default (kept so the logged metric history stays comparable):

* mae   = sum(p - a) / n             a signed bias, not an absolute error
* mape  = (100 div n) * sum((a - p) / a)   integer division: 0 from n = 101
* mse   = sum((a - p)^2) / n
* rmse  = sqrt(mse)
* nrmse = rmse / (max a - min a)
* wmape = sum(a - p) / sum(a)        a signed ratio, not a percentage
* r2    = 1 - sum((a - p)^2) / sum((a - mean a)^2)

``n`` counts non-null actuals even where the prediction is null, so a sum over
``n`` is not an average. r2 and nrmse are withheld for a flat series (max a =
min a), decided per currency. mape is null when any actual is zero, wmape when
the actuals sum to zero, and every metric is null when ``n`` is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxspark.schemas import METRIC_NAMES

STAT_NAMES = ["n", "s_err", "s_pct", "zeros", "sse", "s_a", "max_a", "min_a", "var_a", "last_date"]


def signed_stats(a: Column, p: Column, d: Column) -> dict[str, Column]:
    """Aggregates behind the signed metrics for actual ``a``, predicted ``p``
    and pair date ``d``, keyed by STAT_NAMES. Sums skip pairs whose term is
    null. Each entry is a single aggregate function, so the same statistics run
    grouped or as running window aggregates. The squared deviations of the
    actuals come from ``var_a`` (n * var_pop(a)), which stays accurate for
    pegged series where the expanded sum-of-squares form cancels."""
    return {
        "n": F.count(a),
        "s_err": F.sum(p - a),
        "s_pct": F.sum(F.when(a != 0, F.try_divide(a - p, a))),
        "zeros": F.count(F.when(a == 0, 1)),
        "sse": F.sum(F.pow(a - p, 2)),
        "s_a": F.sum(a),
        "max_a": F.max(a),
        "min_a": F.min(a),
        "var_a": F.var_pop(a),
        "last_date": F.max(d),
    }


def merged_stats(prefix: str) -> list[Column]:
    """The statistics of two sets of pairs together: one set's in the columns
    named in STAT_NAMES, the other's, or nulls, in those with ``prefix``. The
    variances are merged around both means, so pegged series stay exact."""

    def both(name: str, zero=0) -> tuple[Column, Column]:
        return F.coalesce(F.col(name), F.lit(zero)), F.coalesce(F.col(prefix + name), F.lit(zero))

    def total(name: str) -> Column:
        mine, other = F.col(name), F.col(prefix + name)
        return F.coalesce(mine + other, mine, other)

    (n, m), (s, t), (v, w) = both("n"), both("s_a", 0.0), both("var_a", 0.0)
    apart = F.when((n > 0) & (m > 0), s / n - t / m).otherwise(F.lit(0.0))
    variance = F.when(n + m > 0, (n * v + m * w) / (n + m) + apart * apart * (n / (n + m)) * (m / (n + m)))
    merged = {name: total(name) for name in ("n", "s_err", "s_pct", "zeros", "sse", "s_a")}
    merged |= {"max_a": F.greatest("max_a", prefix + "max_a"), "min_a": F.least("min_a", prefix + "min_a"), "var_a": variance}
    merged["last_date"] = F.greatest("last_date", prefix + "last_date")
    return [merged[name].alias(name) for name in STAT_NAMES]


def textbook_stats(a: Column, p: Column, d: Column) -> dict[str, Column]:
    """Aggregates behind the textbook metrics; callers pass complete pairs only."""
    return {
        "n": F.count(a),
        "s_err": F.sum(F.abs(a - p)),
        "s_pct": F.sum(F.when(a != 0, F.abs(F.try_divide(a - p, a)))),
        "zeros": F.count(F.when(a == 0, 1)),
        "sse": F.sum(F.pow(a - p, 2)),
        "s_a": F.sum(F.abs(a)),
        "max_a": F.max(a),
        "min_a": F.min(a),
        "var_a": F.var_pop(a),
        "last_date": F.max(d),
    }


def _div(num: Column, den: Column) -> Column:
    return F.when(den != 0, F.try_divide(num, den))


def finish_metrics(formulas: str = "signed") -> list[Column]:
    """The seven metric columns from the stats columns named in STAT_NAMES."""
    n = F.col("n")
    has = n > 0
    spread = F.col("max_a") - F.col("min_a")
    varies = spread > 0
    mse = _div(F.col("sse"), n.cast("double"))
    rmse = F.sqrt(mse)
    if formulas == "signed":
        mae = _div(F.col("s_err"), n.cast("double"))
        mape = F.when(F.col("zeros") == 0, F.expr("100 div n").cast("double") * F.col("s_pct"))
        wmape = _div(-F.col("s_err"), F.col("s_a"))
    elif formulas == "textbook":
        mae = _div(F.col("s_err"), n.cast("double"))
        mape = F.when(F.col("zeros") == 0, 100.0 * _div(F.col("s_pct"), n.cast("double")))
        wmape = _div(F.col("s_err"), F.col("s_a"))
    else:
        raise ValueError(f"unknown formulas {formulas!r}")
    m2 = n.cast("double") * F.col("var_a")
    r2 = F.when(varies, 1 - _div(F.col("sse"), m2))
    nrmse = F.when(varies, _div(rmse, spread))
    values = {"r2": r2, "mae": mae, "mape": mape, "mse": mse, "rmse": rmse, "nrmse": nrmse, "wmape": wmape}
    return [F.when(has, values[m]).alias(m) for m in METRIC_NAMES]
