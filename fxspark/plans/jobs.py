"""Store jobs: loads, upserts, log appends, backfills, snapshots, the daily run.

Every job is a composition of the operators over datasets of a RateStore.
Upserts read only the date partitions they touch, merge them with the new
candidates under the latest-fetch rule and rewrite just those partitions, so
a rerun with the same input leaves the store unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.functions.dates import as_date
from fxspark.functions.ids import consecutive_ids
from fxspark.functions.rates import nan_to_null
from fxspark.operators import clean as clean_ops
from fxspark.operators import features as feature_ops
from fxspark.operators import forecast as forecast_ops
from fxspark.operators import restate, scoring
from fxspark.plans.store import DATASETS, RateStore
from fxspark.sources import api, staging
from fxspark.sources.tables import Tables

# Earlier than any rate.
FIRST_DATE = "0001-01-01"
RATE_COLUMNS = ["rate_date", "currency_id", "rate", "fetched_at"]


# --- reading the store -------------------------------------------------------

def store_clean(store: RateStore) -> DataFrame:
    """The clean series of the store (already one row per key; deduplicating
    again is a cheap partial aggregate and guards against concurrent appends)."""
    return clean_ops.clean_rates(store.read("rates"), store.read("currencies"))


def store_forecast_log(store: RateStore) -> DataFrame:
    return store.read("forecasts").select("forecast_id", "run_date", "date", "currency_id", "rate")


# --- seeding a store from existing tables -------------------------------------

def compact(rate_history: DataFrame, currencies: DataFrame) -> DataFrame:
    """The clean series without the code: the rows of a compacted rate store."""
    return clean_ops.clean_rates(rate_history, currencies).select(*RATE_COLUMNS)


def seed_store(store: RateStore, tables: Tables, datasets=("currencies", "rates")) -> RateStore:
    """Migrate existing tables into the store's datasets."""
    if "currencies" in datasets:
        store.replace("currencies", tables.currencies.select("currency_id", "currency"))
    if "rates" in datasets:
        store.replace("rates", compact(tables.rate_history, tables.currencies))
    if "staging" in datasets:
        store.replace("staging", tables.staged_rates)
    if "forecasts" in datasets:
        store.replace("forecasts", tables.forecast_log)
    if "metrics" in datasets:
        metrics = scoring.backfill_metrics(tables.forecast_log, clean_ops.clean_rates(tables.rate_history, tables.currencies))
        store.replace("metrics", metrics)
    return store


def compact_rates(store: RateStore, rate_history: DataFrame | None = None, currencies: DataFrame | None = None) -> DataFrame:
    """Rewrite the rate store deduplicated and partitioned by date.

    By default the store's own rates are compacted in place; given
    ``rate_history`` (and optionally ``currencies``), that history becomes the
    store. Until the new rows are complete, readers see the old ones.
    """
    source = store.read("rates") if rate_history is None else rate_history
    dims = store.read("currencies") if currencies is None else currencies
    store.replace("rates", compact(source, dims))
    mark_stale(store, FIRST_DATE)
    return store.read("rates")


# --- the dimension -------------------------------------------------------------

def new_codes(symbols: DataFrame, currencies: DataFrame, first_id) -> DataFrame:
    """Codes of ``symbols`` (ingest_symbols rows) missing from ``currencies``,
    numbered from ``first_id`` by first fetch, position, then code."""
    missing = symbols.join(currencies.select("currency"), "currency", "left_anti")
    numbered = consecutive_ids(
        missing,
        [F.col("first_fetched_at"), F.col("position"), F.col("currency")],
        first_id,
        name="currency_id",
    )
    return numbered.select("currency_id", "currency")


def load_currencies(store: RateStore, routed: DataFrame) -> DataFrame:
    """Append codes of successful listings that the dimension lacks; a rerun adds nothing."""
    known = store.read("currencies")
    start = known.agg(F.coalesce(F.max("currency_id"), F.lit(0)) + 1).first()[0]
    added = new_codes(api.ingest_symbols(routed), known, start).checkpoint(eager=True)
    if not added.isEmpty():
        store.append("currencies", added)
    return store.read("currencies")


def create_store(store: RateStore, responses: DataFrame) -> DataFrame:
    """Create every dataset empty, then load the dimension from the listings.

    The dimension starts empty, so the listed codes get ids 1, 2, 3, ... A
    rerun finds every code known and adds nothing.
    """
    for name in DATASETS:
        store.create(name)
    routed = api.route_responses(responses)
    write_rejects(store, api.flatten_responses(routed).where(F.col("currency").isNull()).checkpoint(eager=True))
    return load_currencies(store, routed)


# --- responses, staging and rate upserts ---------------------------------------

def run_dates_of(rows: DataFrame) -> list:
    """The run dates of ``rows``: a set of calendar days, small whatever the data size."""
    return [r[0] for r in rows.select("run_date").distinct().collect()]


def write_rejects(store: RateStore, flat: DataFrame) -> None:
    """Write the rejects among flattened responses under their run dates."""
    rejects = api.flattened_rejects(flat, store.read("currencies"))
    store.replace_partitions("rejects", rejects, values=run_dates_of(flat))


def stage_rates(store: RateStore, responses: DataFrame, run_dates=None) -> DataFrame:
    """Write flattened rate rows of the given runs to staging, replacing only those runs."""
    if run_dates is not None:
        responses = responses.where(F.col("run_date").isin([as_date(d) for d in run_dates]))
    rows = api.ingest_rates(api.route_responses(responses)).select(
        "run_date", "currency", "date", F.col("rate").alias("rates"), "fetched_at"
    )
    runs = run_dates_of(responses)
    store.replace_partitions("staging", rows, values=runs)
    return store.read("staging").where(F.col("run_date").isin(runs) | F.col("run_date").isNull())


def upsert_rates(store: RateStore, candidates: DataFrame) -> None:
    """Merge candidate rows into the rate store, latest fetch winning.

    Only the date partitions the candidates touch are read and rewritten.
    The touched dates are a set of calendar days, small whatever the data
    size, so they are listed on the driver and become a partition filter.
    """
    candidates = candidates.select(*RATE_COLUMNS).checkpoint(eager=True)
    touched = [r[0] for r in candidates.select("rate_date").distinct().collect()]
    if not touched:
        return
    existing = store.read("rates").where(F.col("rate_date").isin(touched))
    merged = clean_ops.dedupe_latest(existing.unionByName(candidates)).select(*RATE_COLUMNS)
    store.replace_partitions("rates", merged)
    mark_stale(store, min(touched))


def landed_candidates(flat: DataFrame, currencies: DataFrame) -> DataFrame:
    """Loadable entries of flattened responses as rate-store rows."""
    entries = api.valid_entries(api.rate_entries(flat), currencies)
    return entries.select("rate_date", "currency_id", nan_to_null(F.col("rate")).alias("rate"), "fetched_at")


def merged_rates(rate_history: DataFrame, responses: DataFrame, currencies: DataFrame) -> DataFrame:
    """The rates that merging the landed responses into the history would leave, without a store."""
    flat = api.flatten_responses(api.route_responses(responses))
    candidates = clean_ops.keyed_rates(rate_history).unionByName(landed_candidates(flat, currencies))
    return clean_ops.dedupe_latest(candidates).join(currencies.select("currency_id", "currency"), "currency_id")


def extended_currencies(currencies: DataFrame, routed: DataFrame) -> DataFrame:
    """The dimension with the codes that successful listings add to it, as ``load_currencies`` would leave it."""
    start = currencies.agg(F.coalesce(F.max("currency_id"), F.lit(0)) + 1).first()[0]
    added = new_codes(api.ingest_symbols(routed), currencies, start)
    return currencies.select("currency_id", "currency").unionByName(added).checkpoint(eager=True)


def fetched_rates(rate_history: DataFrame, staged_rates: DataFrame, flat: DataFrame, currencies: DataFrame) -> DataFrame:
    """Every fetched rate of all sources that can load, before one is chosen for each currency and date."""
    staged = staging.resolve_staged_rates(staged_rates, currencies).select(*RATE_COLUMNS)
    return clean_ops.keyed_rates(rate_history).unionByName(staged).unionByName(landed_candidates(flat, currencies))


def merge_landed_rates(store: RateStore, responses: DataFrame) -> DataFrame:
    """Route responses, write rejects, upsert loadable entries; returns the store."""
    flat = api.flatten_responses(api.route_responses(responses)).checkpoint(eager=True)
    write_rejects(store, flat)
    upsert_rates(store, landed_candidates(flat, store.read("currencies")))
    return store.read("rates")


def load_rates(store: RateStore) -> DataFrame:
    """Merge the staging dataset into the rate store and clear what was loaded."""
    staged = store.read("staging").checkpoint(eager=True)
    currencies = store.read("currencies")
    store.replace_partitions("staged_rejects", staging.staged_rejects(staged, currencies), values=run_dates_of(staged))
    resolved = staging.resolve_staged_rates(staged, currencies)
    upsert_rates(store, resolved.select(*RATE_COLUMNS))
    loaded_runs = staged.select("run_date").distinct()
    remaining = store.read("staging").join(loaded_runs, "run_date", "left_anti")
    store.replace("staging", remaining)
    return store.read("rates")


# --- forecasts, metrics, features, snapshots -----------------------------------

def append_forecasts(store: RateStore, run_date=None, rates: DataFrame | None = None, currencies: DataFrame | None = None) -> DataFrame:
    """Write the current forecast as run ``run_date`` (default: the anchor).

    The forecast comes from ``rates`` and ``currencies`` when given, else from
    the store's datasets.
    """
    rates = store.read("rates") if rates is None else rates
    currencies = store.read("currencies") if currencies is None else currencies
    run_date = run_date or forecast_ops.anchor_frame(rates, currencies).first()[0]
    if run_date is None:
        return store.read("forecasts").limit(0)
    fc = forecast_ops.next_day_forecast(rates, currencies)
    rows = fc.select(
        as_date(run_date).alias("run_date"),
        F.col("forecast_date").alias("date"),
        "currency_id",
        "rate",
        F.lit(None).cast("long").alias("forecast_id"),
    )
    store.replace_partitions("forecasts", rows)
    mark_stale(store, run_date)
    return store.read("forecasts").where(F.col("run_date") == as_date(run_date))


def append_metrics(store: RateStore, run_date=None, forecast_log: DataFrame | None = None, clean: DataFrame | None = None) -> DataFrame:
    """Score the forecast log and write the scores as run ``run_date``.

    ``forecast_log`` and ``clean`` default to the store's log and clean series.
    """
    clean = store_clean(store) if clean is None else clean
    forecast_log = store_forecast_log(store) if forecast_log is None else forecast_log
    run_date = run_date or clean.agg(F.max("rate_date")).first()[0]
    if run_date is None:
        return store.read("metrics").limit(0)
    scores = scoring.forecast_metrics(forecast_log, clean)
    rows = scores.select(as_date(run_date).alias("run_date"), *[c for c in scores.columns if c != "currency"])
    store.replace_partitions("metrics", rows)
    return store.read("metrics").where(F.col("run_date") == as_date(run_date))


def backfill_forecasts(store: RateStore, clean: DataFrame | None = None) -> DataFrame:
    """Rewrite the forecast log as daily runs on every stored date would have."""
    clean = store_clean(store) if clean is None else clean
    rows = forecast_ops.backfill_forecasts(clean).select(
        "run_date", "date", "currency_id", "rate", F.lit(None).cast("long").alias("forecast_id")
    )
    store.replace("forecasts", rows)
    return store.read("forecasts")


def backfill_metrics(store: RateStore, forecast_log: DataFrame | None = None, clean: DataFrame | None = None) -> DataFrame:
    """Rewrite the metrics log as daily scoring runs would have."""
    forecast_log = store_forecast_log(store) if forecast_log is None else forecast_log
    clean = store_clean(store) if clean is None else clean
    store.replace("metrics", scoring.backfill_metrics(forecast_log, clean))
    return store.read("metrics")


def mark_stale(store: RateStore, since) -> None:
    """Note that scores of runs from ``since`` on may have changed, if the store holds the statistics of any."""
    if store.exists("metric_states"):
        store.append("stale_states", store.spark.range(1).select(as_date(since).alias("since")))


def refresh_metrics(store: RateStore, earliest, runs: list | None = None, clean: DataFrame | None = None) -> None:
    """Score again every run from ``earliest`` on, the first date whose rate or forecast changed; with ``runs`` write only those.

    Earlier pairs can't have changed, so the statistics stored for the last run before that date are carried on. Where they are missing or
    stale, as in a store migrated from tables, all runs are scored once. ``clean`` defaults to the store's clean series.
    """
    since = as_date(earliest)
    log, clean = store_forecast_log(store), store_clean(store) if clean is None else clean
    last = store.read("forecasts").where(F.col("run_date") < since).agg(F.max("run_date")).first()[0]
    stale = store.read("stale_states").agg(F.min("since")).first()[0]
    before = None
    if last is not None and (stale is None or last < stale):
        before = store.read("metric_states").where(F.col("run_date") == F.lit(last)).checkpoint(eager=True)
    if before is None or before.isEmpty():
        states = scoring.metric_states(log, clean)
    else:
        states = scoring.metric_states(log, clean, since, before)
    states = states.checkpoint(eager=True)
    store.replace_partitions("metric_states", states, materialize=False)
    store.replace("stale_states", store.spark.createDataFrame([], store.schema("stale_states")))
    written = F.col("run_date") >= since if runs is None else F.col("run_date").isin(runs)
    store.replace_partitions("metrics", scoring.metrics_of(states).where(written), materialize=False)


def write_features(store: RateStore, currencies_touched: DataFrame | None = None, clean: DataFrame | None = None) -> DataFrame:
    """Rebuild the feature tables, one partition per currency's table.

    With ``currencies_touched`` only the tables that hold those currencies are
    rewritten, each with every currency whose code names it; otherwise, and if
    the store has no features yet, every table is replaced in full. ``clean``
    defaults to the store's clean series.
    """
    clean = store_clean(store) if clean is None else clean
    if currencies_touched is None or store.read("features").isEmpty():
        store.replace("features", feature_ops.features(clean))
    else:
        named = store.read("currencies").join(currencies_touched.select("currency_id").distinct(), "currency_id", "left_semi")
        tables = named.select(feature_ops.feature_table_name(F.col("currency")).alias("touched")).distinct()
        clean = clean.join(tables, feature_ops.feature_table_name(F.col("currency")) == F.col("touched"), "left_semi")
        store.replace_partitions("features", feature_ops.features(clean), materialize=False)
    return store.read("features")


def refresh_snapshots(
    store: RateStore, rates: DataFrame | None = None, currencies: DataFrame | None = None, metrics: DataFrame | None = None
) -> DataFrame:
    """Rebuild the latest-forecast and metrics-report snapshots in full.

    Inputs default to the store's rates, dimension and metrics log.
    """
    rates = store.read("rates") if rates is None else rates
    currencies = store.read("currencies") if currencies is None else currencies
    metrics = store.read("metrics") if metrics is None else metrics
    latest = forecast_ops.next_day_forecast(rates, currencies)
    store.replace("latest_forecast", latest)
    report = scoring.metrics_report(metrics, currencies)
    store.replace("metrics_report", report)
    return store.read("latest_forecast")


def daily_run(store: RateStore, responses: DataFrame, run_date) -> DataFrame:
    """One daily run: load the run's responses, forecast, score, features, snapshots.

    Returns the forecast rows the run appends. A run without usable rates
    appends nothing; rerunning a day rewrites the same partitions with the
    same rows.
    """
    day = as_date(run_date)
    flat = api.flatten_responses(api.route_responses(responses.where(F.col("run_date") == day))).checkpoint(eager=True)
    write_rejects(store, flat)
    candidates = landed_candidates(flat, store.read("currencies")).checkpoint(eager=True)
    if candidates.isEmpty():
        return store.read("forecasts").where(F.lit(False)).select("run_date", "date", "currency_id", "rate")
    upsert_rates(store, candidates)
    appended = append_forecasts(store, run_date)
    append_metrics(store, run_date)
    # Only the currencies loaded today have new or corrected rows; the tables
    # that hold them are rewritten and every other table is left as it is.
    write_features(store, candidates.select("currency_id"))
    refresh_snapshots(store)
    return appended.select("run_date", "date", "currency_id", "rate")


def rebuild_store(store: RateStore, tables: Tables) -> DataFrame:
    """Rebuild the rate store from history, stuck staging and all landed responses."""
    store.replace("currencies", tables.currencies.select("currency_id", "currency"))
    routed = api.route_responses(tables.api_responses)
    currencies = load_currencies(store, routed)
    flat = api.flatten_responses(routed).checkpoint(eager=True)
    store.replace("staged_rejects", staging.staged_rejects(tables.staged_rates, currencies))
    write_rejects(store, flat)
    # Polls of a day collapse to one row before the join, so a code polled all day loads no single task.
    daily = clean_ops.dedupe_latest(fetched_rates(tables.rate_history, tables.staged_rates, flat, currencies))
    merged = daily.join(currencies.select("currency_id"), "currency_id", "left_semi").select(*RATE_COLUMNS)
    store.replace("rates", merged)
    mark_stale(store, FIRST_DATE)
    # The rates just written have one row per key, so no step needs to deduplicate them again.
    clean = clean_ops.keyed_rates(store.read("rates")).join(currencies.select("currency_id", "currency"), "currency_id")
    backfill_forecasts(store, clean)
    backfill_metrics(store, clean=clean)
    write_features(store, clean=clean)
    refresh_snapshots(store)
    return store.read("rates")


# --- SQL statements of what the jobs leave in the store --------------------------

def _sql():
    from fxspark.operators.clean import CLEAN_RATES_SQL
    from fxspark.operators.features import FEATURES_SQL
    from fxspark.operators.forecast import BACKFILL_FORECASTS_SQL, NEXT_DAY_FORECAST_SQL
    from fxspark.operators.scoring import BACKFILL_METRICS_SQL, FORECAST_METRICS_SQL, METRICS_REPORT_SQL
    from fxspark.sources.api import _ENTRIES_SQL, _ISO, _ISO_OK, INGEST_SYMBOLS_SQL, RESPONSE_REJECTS_SQL
    from fxspark.sources.staging import RESOLVE_STAGED_RATES_SQL, STAGED_REJECTS_SQL

    history = """SELECT rate_date, currency_id, CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate, fetched_at
        FROM rate_history WHERE rate_date IS NOT NULL AND currency_id IS NOT NULL
          AND currency_id IN (SELECT currency_id FROM currencies)"""
    landed = f"""SELECT {_ISO.format(c="e.date")} AS rate_date, c.currency_id, e.rate, e.fetched_at
        FROM ({_ENTRIES_SQL}) e JOIN currencies c ON c.currency = e.currency
        WHERE {_ISO_OK.format(c="e.date")}"""

    def dedupe(candidates: str) -> str:
        return f"""SELECT rate_date, currency_id, rate, fetched_at FROM (
            SELECT *, row_number() OVER (PARTITION BY currency_id, rate_date
                ORDER BY fetched_at DESC NULLS LAST, rate DESC NULLS LAST) AS rn FROM ({candidates}) k
        ) WHERE rn = 1"""

    def on_store(store_sql: str, query: str) -> str:
        """Run a query written over rate_history with the store in its place."""
        return f"WITH rate_history AS ({store_sql}) {query}"

    staged = f"SELECT rate_date, currency_id, rate, fetched_at FROM ({RESOLVE_STAGED_RATES_SQL}) s"
    new_ids = f"""SELECT (SELECT coalesce(max(currency_id), 0) FROM currencies)
            + row_number() OVER (ORDER BY first_fetched_at, position, currency) AS currency_id, currency
        FROM ({INGEST_SYMBOLS_SQL}) s WHERE currency NOT IN (SELECT currency FROM currencies)"""
    merged_store = dedupe(f"{history} UNION ALL {landed}")
    day = "DATE '2024-09-01'"
    day_landed = landed.replace("FROM (" + _ENTRIES_SQL + ") e", f"FROM ({_ENTRIES_SQL}) e") + f" AND e.run_date = {day}"
    day_store = dedupe(f"{history} UNION ALL {day_landed}")
    anchor = f"(SELECT max(rate_date) FROM ({CLEAN_RATES_SQL}) a)"
    dims = f"SELECT currency_id, currency FROM currencies UNION ALL {new_ids}"
    fetched = " UNION ALL ".join(x.replace("currencies", "dims") for x in (history, staged, landed))
    rebuilt = f"WITH dims AS ({dims}) " + dedupe(fetched)
    return {
        "REBUILD_STORE_SQL": rebuilt,
        "COMPACT_RATES_SQL": f"SELECT rate_date, currency_id, rate, fetched_at FROM ({CLEAN_RATES_SQL}) c",
        "LOAD_RATES_SQL": dedupe(f"{history} UNION ALL {staged}"),
        "MERGE_LANDED_RATES_SQL": merged_store,
        "LOAD_CURRENCIES_SQL": f"SELECT currency_id, currency FROM currencies UNION ALL {new_ids}",
        "CREATE_STORE_SQL": f"""SELECT row_number() OVER (ORDER BY first_fetched_at, position, currency) AS currency_id, currency
            FROM ({INGEST_SYMBOLS_SQL}) s""",
        "STAGE_RATES_SQL": f"SELECT run_date, currency, date, rate AS rates, fetched_at FROM ({_ENTRIES_SQL}) e",
        "APPEND_FORECASTS_SQL": f"""SELECT {anchor} AS run_date, forecast_date AS date, currency_id, rate
            FROM ({NEXT_DAY_FORECAST_SQL}) f""",
        "APPEND_METRICS_SQL": f"""SELECT {anchor} AS run_date, date, currency_id, r2, mae, mape, mse, rmse, nrmse, wmape
            FROM ({FORECAST_METRICS_SQL}) m""",
        "WRITE_FEATURES_SQL": FEATURES_SQL,
        "REFRESH_SNAPSHOTS_SQL": NEXT_DAY_FORECAST_SQL,
        "BACKFILL_FORECASTS_SQL": BACKFILL_FORECASTS_SQL,
        "BACKFILL_METRICS_SQL": BACKFILL_METRICS_SQL,
        "METRICS_REPORT_SQL": METRICS_REPORT_SQL,
        "RESPONSE_REJECTS_SQL": RESPONSE_REJECTS_SQL,
        "STAGED_REJECTS_SQL": STAGED_REJECTS_SQL,
        "DAILY_RUN_SQL": on_store(
            day_store,
            f"SELECT {day} AS run_date, forecast_date AS date, currency_id, rate FROM ({NEXT_DAY_FORECAST_SQL}) f",
        ),
    } | restate.statements(merged_store, f"WITH dims AS ({dims}) {fetched}")


_STATEMENTS = _sql()
COMPACT_RATES_SQL = _STATEMENTS["COMPACT_RATES_SQL"]
LOAD_RATES_SQL = _STATEMENTS["LOAD_RATES_SQL"]
MERGE_LANDED_RATES_SQL = _STATEMENTS["MERGE_LANDED_RATES_SQL"]
LOAD_CURRENCIES_SQL = _STATEMENTS["LOAD_CURRENCIES_SQL"]
CREATE_STORE_SQL = _STATEMENTS["CREATE_STORE_SQL"]
STAGE_RATES_SQL = _STATEMENTS["STAGE_RATES_SQL"]
APPEND_FORECASTS_SQL = _STATEMENTS["APPEND_FORECASTS_SQL"]
APPEND_METRICS_SQL = _STATEMENTS["APPEND_METRICS_SQL"]
WRITE_FEATURES_SQL = _STATEMENTS["WRITE_FEATURES_SQL"]
REFRESH_SNAPSHOTS_SQL = _STATEMENTS["REFRESH_SNAPSHOTS_SQL"]
BACKFILL_FORECASTS_SQL = _STATEMENTS["BACKFILL_FORECASTS_SQL"]
BACKFILL_METRICS_SQL = _STATEMENTS["BACKFILL_METRICS_SQL"]
METRICS_REPORT_SQL = _STATEMENTS["METRICS_REPORT_SQL"]
RESPONSE_REJECTS_SQL = _STATEMENTS["RESPONSE_REJECTS_SQL"]
STAGED_REJECTS_SQL = _STATEMENTS["STAGED_REJECTS_SQL"]
DAILY_RUN_SQL = _STATEMENTS["DAILY_RUN_SQL"]
REBUILD_STORE_SQL = _STATEMENTS["REBUILD_STORE_SQL"]
RESTATE_FORECASTS_SQL = _STATEMENTS["RESTATE_FORECASTS_SQL"]
RESTATE_METRICS_SQL = _STATEMENTS["RESTATE_METRICS_SQL"]
RATE_VERSIONS_SQL = _STATEMENTS["RATE_VERSIONS_SQL"]
