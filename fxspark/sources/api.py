"""The rate service: request plans, fetching, routing and flattening responses.

Responses are landed as rows (run_date, endpoint, status, body, fetched_at)
before anything parses them, so a retried Spark task never repeats a load.
Each body is parsed once into a variant (``try_parse_json``); routing and
flattening read typed fields from it, and symbols listings are read with
``from_json`` to keep the codes in the order the body lists them. All of it
runs inside the JVM.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.request
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.dates import as_date, strict_iso_date
from fxspark.functions.joins import lookup
from fxspark.schemas import RESPONSES, SYMBOLS_PAYLOAD

BASE_CURRENCY = "USD"
RESPONSE_COLUMNS = [f.name for f in RESPONSES.fields]
# Lets the variant parser take JSON objects that repeat a key, the last value winning, instead of refusing them.
REPEATED_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def endpoint_for(day: Column, code: Column, base: str = BASE_CURRENCY) -> Column:
    """``YYYY-MM-DD?symbols=CODE&base=BASE``, nothing escaped."""
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("?symbols="), code, F.lit(f"&base={base}"))


def request_plan(currencies: DataFrame, start="2024-09-01", end="2024-12-31", base: str = BASE_CURRENCY) -> DataFrame:
    """One request per currency and calendar day in [start, end].

    The days are generated per dimension row with ``explode(sequence(...))``,
    a map-side generator: no join and no shuffle.
    """
    days = F.explode(F.sequence(as_date(start), as_date(end))).alias("run_date")
    plan = currencies.select("currency_id", "currency", days)
    return plan.select("run_date", "currency_id", "currency", endpoint_for(F.col("run_date"), F.col("currency"), base).alias("endpoint"))


class HttpTransport:
    """Blocking HTTPS transport: GET ``base_url + endpoint`` with an ``apikey`` header.

    The key travels in a header only; it is never written to a column or log.
    """

    def __init__(self, base_url: str, apikey: str, timeout: float = 30.0, retries: int = 1, backoff: float = 5.0):
        self.base_url = base_url
        self.apikey = apikey
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def get(self, endpoint: str) -> tuple[int, str]:
        request = urllib.request.Request(self.base_url + endpoint, headers={"apikey": self.apikey})
        attempt = 0
        while True:
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    return response.status, response.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", errors="replace")
            except (urllib.error.URLError, TimeoutError) as err:
                status, body = 599, json.dumps({"error": type(err).__name__})
            if attempt >= self.retries or status < 500 and status != 429:
                return status, body
            attempt += 1
            time.sleep(self.backoff)


def _ship(transport) -> bytes:
    """Serialize the transport with its defining module by value, so Python
    workers can rebuild it without having that module on their path."""
    from pyspark import cloudpickle

    module = sys.modules.get(type(transport).__module__)
    by_value = module is not None and module.__name__ != "__main__"
    if by_value:
        cloudpickle.register_pickle_by_value(module)
    try:
        return cloudpickle.dumps(transport)
    finally:
        if by_value:
            cloudpickle.unregister_pickle_by_value(module)


def fetch_responses(plan: DataFrame, transport, parallelism: int = 8, landing_path: str | None = None) -> DataFrame:
    """Call the service once per planned request and land each answer.

    ``parallelism`` partitions bound the number of concurrent connections to
    the service. The transport object is shipped to the Python workers; each
    batch of requests is answered in order. With ``landing_path`` the answers
    are appended there, partitioned by run date, and read back, so later
    parsing never calls the service again when Spark recomputes a task;
    without it the caller must land the frame before using it twice.
    """
    payload = _ship(transport)
    columns = [f.name for f in RESPONSES.fields]

    def call(batches):
        import pickle
        from datetime import datetime, timezone

        import pandas

        service = pickle.loads(payload)
        for batch in batches:
            rows = []
            for run_date, endpoint in zip(batch["run_date"], batch["endpoint"]):
                status, body = service.get(endpoint)
                rows.append((run_date, endpoint, int(status), body, datetime.now(timezone.utc)))
            yield pandas.DataFrame(rows, columns=columns)

    fetched = plan.select("run_date", "endpoint").repartition(parallelism).mapInPandas(call, RESPONSES)
    if landing_path is None:
        return fetched
    fetched.write.mode("append").partitionBy("run_date").parquet(landing_path)
    landed = plan.sparkSession.read.schema(RESPONSES).parquet(landing_path)
    return landed.select(*columns)


def whole_json(body: Column) -> Column:
    """The body as a variant, or null unless it is exactly one JSON value.

    The parser stops after the first value and ignores what follows it. Inside
    an array, with a mark as the next element, anything after the value either
    breaks the array or moves the mark.
    """
    mark = uuid.uuid4().hex
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{mark}"]')))
    return F.when(F.try_variant_get(listed, "$[1]", "string") == mark, F.try_variant_get(listed, "$[0]", "variant"))


def _is_object(payload: Column, path: str) -> Column:
    """Whether the JSON value at ``path`` is an object (casting to an empty
    struct succeeds for objects only, without copying their fields)."""
    return F.coalesce(F.try_variant_get(payload, path, "struct<>").isNotNull(), F.lit(False))


def route_column(status: Column, payload: Column) -> tuple[Column, Column]:
    """(kind, reason) of a landed response, tested in order.

    ``payload`` is the body parsed once into a variant (null when the body is
    not valid JSON). Non-200 status: reject http_status. Not one complete JSON
    object: bad_json. ``success`` not JSON true: api_error. A ``symbols``
    object: symbols. A ``rates`` object (possibly empty): rates. Anything else:
    api_error. Only parsed fields count, so the word "historical" inside a
    description never makes a listing a rate payload.
    """
    is_json_object = _is_object(payload, "$")
    success_true = F.coalesce(
        (F.schema_of_variant(F.variant_get(payload, "$.success", "variant")) == F.lit("BOOLEAN"))
        & F.try_variant_get(payload, "$.success", "boolean"),
        F.lit(False),
    )
    symbols_obj = _is_object(payload, "$.symbols")
    rates_obj = _is_object(payload, "$.rates")
    kind = (
        F.when(status != 200, "reject")
        .when(~is_json_object, "reject")
        .when(~success_true, "reject")
        .when(symbols_obj, "symbols")
        .when(rates_obj, "rates")
        .otherwise("reject")
    )
    reason = (
        F.when(status != 200, "http_status")
        .when(~is_json_object, "bad_json")
        .when(~success_true, "api_error")
        .when(symbols_obj | rates_obj, F.lit(None).cast("string"))
        .otherwise("api_error")
    )
    return kind, reason


def route_responses(responses: DataFrame) -> DataFrame:
    """Every landed response with its kind ('rates', 'symbols', 'reject') and reason.

    The body is parsed once into a variant ``payload`` column, which routing
    and flattening both read. An object that repeats a key is valid JSON: its
    last value counts.
    """
    responses.sparkSession.conf.set(REPEATED_KEYS_CONF, "true")
    parsed = responses.select("run_date", "endpoint", "status", "body", "fetched_at", whole_json(F.col("body")).alias("payload"))
    kind, reason = route_column(F.col("status"), F.col("payload"))
    return parsed.select("*", kind.alias("kind"), reason.alias("reason"))


def flatten_responses(routed: DataFrame) -> DataFrame:
    """One row per entry of each rate payload, and one without an entry for any other response.

    All columns read from the payload come out of the generator. Later filters
    on them therefore stay above it, and no filter is derived from an outer
    generator's input: either would be pushed below the parse and parse every
    body again.
    """
    date = F.try_variant_get("payload", "$.date", "string")
    entries = F.when(F.col("kind") == "rates", F.map_entries(F.try_variant_get("payload", "$.rates", "map<string,variant>")))
    is_number = F.schema_of_variant("value").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    flat = routed.select(
        "run_date",
        "endpoint",
        "fetched_at",
        "kind",
        "reason",
        F.when(F.col("reason") == "http_status", F.concat(F.lit("status "), F.col("status").cast("string")))
        .when(F.col("kind") == "reject", F.col("body"))
        .alias("detail"),
        F.inline_outer(
            F.transform(entries, lambda e: F.struct(e["key"].alias("currency"), e["value"].alias("value"), date.alias("date")))
        ),
    )
    return flat.withColumn("rate", F.when(is_number, F.try_variant_get("value", "$", "double"))).drop("value")


def rate_entries(flat: DataFrame) -> DataFrame:
    """The rate entries among flattened responses."""
    return flat.where(F.col("currency").isNotNull()).select("run_date", "endpoint", "fetched_at", "currency", "date", "rate")


def ingest_rates(routed: DataFrame) -> DataFrame:
    """One row per entry of each rate payload, with the payload's own date text."""
    return rate_entries(flatten_responses(routed))


def successful_listings(routed: DataFrame) -> DataFrame:
    """The landed symbols listings, behind a generator that keeps their selection above the parse."""
    landed = F.array(F.struct("run_date", "endpoint", "status", "body", "fetched_at"))
    return routed.select(F.inline_outer(F.when(F.col("kind") == "symbols", landed))).where(F.col("body").isNotNull())


def listed_codes(body: Column) -> Column:
    """The codes of a symbols listing, each once, in the order in which the body lists them."""
    return F.array_distinct(F.map_keys(F.from_json(body, SYMBOLS_PAYLOAD)["symbols"]))


def symbol_listings(routed: DataFrame) -> DataFrame:
    """Codes of each symbols listing with their 0-based position in the body."""
    return successful_listings(routed).select(
        "run_date", "fetched_at", "body", F.posexplode(listed_codes(F.col("body"))).alias("position", "currency")
    )


def ingest_symbols(routed: DataFrame) -> DataFrame:
    """Distinct codes offered by successful listings, with where each first appears."""
    first = symbol_listings(routed).groupBy("currency").agg(
        F.min(F.struct("fetched_at", "run_date", "position")).alias("f")
    )
    return first.select(
        "currency",
        F.col("f.run_date").alias("first_run_date"),
        F.col("f.fetched_at").alias("first_fetched_at"),
        F.col("f.position").cast("int").alias("position"),
    )


def valid_entries(entries: DataFrame, currencies: DataFrame) -> DataFrame:
    """Flattened entries that can load: an exact YYYY-MM-DD date and a known code.

    Adds rate_date and currency_id. Codes match the dimension exactly.
    """
    typed = entries.withColumn("rate_date", strict_iso_date(F.col("date"))).where(F.col("rate_date").isNotNull())
    return lookup(typed, currencies.select("currency", "currency_id"), "currency")


def response_rejects(routed: DataFrame, currencies: DataFrame) -> DataFrame:
    """Rejected responses and unloadable rate entries, each with a reason."""
    return flattened_rejects(flatten_responses(routed), currencies)


def flattened_rejects(flat: DataFrame, currencies: DataFrame) -> DataFrame:
    """The rejects among flattened responses."""
    known = currencies.select("currency", F.lit(True).alias("known"))
    checked = lookup(flat, known, "currency", "left")
    is_entry = F.col("currency").isNotNull()
    bad_date = is_entry & strict_iso_date(F.col("date")).isNull()
    reason = F.when(bad_date, "bad_date").when(is_entry & F.col("known").isNull(), "unknown_currency").otherwise(F.col("reason"))
    detail = (
        F.when(bad_date, F.concat(F.lit("date "), F.coalesce(F.col("date"), F.lit("missing"))))
        .when(is_entry, F.concat(F.lit("code "), F.col("currency")))
        .otherwise(F.col("detail"))
    )
    rejects = checked.select("run_date", "endpoint", "fetched_at", reason.alias("reason"), detail.alias("detail"))
    return rejects.where(F.col("reason").isNotNull())


def requested_date(endpoint: Column) -> Column:
    return strict_iso_date(F.substring_index(endpoint, "?", 1))


def date_mismatches(routed: DataFrame) -> DataFrame:
    """Rate entries whose payload date differs from the requested date."""
    entries = ingest_rates(routed).select(
        "run_date",
        "endpoint",
        "currency",
        requested_date(F.col("endpoint")).alias("requested_date"),
        strict_iso_date(F.col("date")).alias("payload_date"),
    )
    return entries.where(
        F.col("payload_date").isNotNull() & ~F.col("payload_date").eqNullSafe(F.col("requested_date"))
    ).select("*", F.datediff("requested_date", "payload_date").alias("days_apart"))


def symbol_changes(routed: DataFrame) -> DataFrame:
    """Codes added or dropped between consecutive successful listings.

    Only the listing headers (one row per listing) pass through the ordering
    window; the codes are compared with a distributed full outer join keyed
    by (listing, code), so no listing's code set is gathered in one place.
    """
    listings = successful_listings(routed).distinct()
    keyed = listings.withColumn("listing", F.xxhash64("run_date", "endpoint", "status", "body", "fetched_at"))
    order = Window.orderBy("fetched_at", "listing")
    headers = keyed.select(
        "listing", "fetched_at", "run_date", F.lag("listing").over(order).alias("previous")
    )
    codes = keyed.select("listing", F.explode(listed_codes(F.col("body"))).alias("currency"))
    current = headers.where(F.col("previous").isNotNull()).join(codes, "listing").select(
        "listing", "currency", F.lit(True).alias("now")
    )
    before = headers.where(F.col("previous").isNotNull()).select("listing", "previous").join(
        codes.withColumnRenamed("listing", "previous"), "previous"
    ).select("listing", "currency", F.lit(True).alias("then"))
    diff = current.join(before, ["listing", "currency"], "full_outer").where(F.col("now").isNull() | F.col("then").isNull())
    return diff.join(headers.select("listing", "fetched_at", "run_date"), "listing").select(
        "fetched_at",
        "run_date",
        "currency",
        F.when(F.col("now").isNull(), "dropped").otherwise("added").alias("change"),
    )


def correction_diffs(routed: DataFrame, currencies: DataFrame, clean: DataFrame) -> DataFrame:
    """Landed entries for stored dates whose rate differs from the stored one."""
    entries = valid_entries(ingest_rates(routed), currencies).where(F.col("rate").isNotNull())
    stored = clean.where(F.col("rate").isNotNull()).select(
        "currency_id", "rate_date", F.col("rate").alias("stored_rate"), F.col("fetched_at").alias("stored_fetched_at")
    )
    joined = entries.join(stored, ["currency_id", "rate_date"]).where(F.col("rate") != F.col("stored_rate"))
    return joined.select(
        "currency",
        "rate_date",
        F.col("rate").alias("landed_rate"),
        "stored_rate",
        F.col("fetched_at").alias("landed_fetched_at"),
        "stored_fetched_at",
        F.when(F.col("stored_rate") != 0, F.try_divide(F.col("rate"), F.col("stored_rate")) - 1).alias("rel_change"),
    )


def refetch_plan(routed: DataFrame, currencies: DataFrame, start="2024-09-01", end="2024-12-31") -> DataFrame:
    """Planned requests without a usable rate response: 'missing' or 'failed'."""
    plan = request_plan(currencies, start, end)
    entries = ingest_rates(routed)
    usable = (
        entries.where(F.col("rate").isNotNull() & strict_iso_date(F.col("date")).isNotNull())
        .select("endpoint", "currency")
        .distinct()
    )
    seen = routed.select("endpoint").distinct().withColumn("seen", F.lit(True))
    open_requests = plan.join(usable, ["endpoint", "currency"], "left_anti")
    return open_requests.join(seen, "endpoint", "left").select(
        "run_date",
        "currency_id",
        "currency",
        "endpoint",
        F.when(F.col("seen").isNull(), "missing").otherwise("failed").alias("reason"),
    )


_ROUTED_SQL = """
SELECT run_date, endpoint, status, body, fetched_at,
       CASE WHEN status <> 200 OR NOT ok_json OR NOT ok_success THEN 'reject'
            WHEN json_type(j, '$.symbols') = 'OBJECT' THEN 'symbols'
            WHEN json_type(j, '$.rates') = 'OBJECT' THEN 'rates'
            ELSE 'reject' END AS kind,
       CASE WHEN status <> 200 THEN 'http_status'
            WHEN NOT ok_json THEN 'bad_json'
            WHEN NOT ok_success THEN 'api_error'
            WHEN json_type(j, '$.symbols') = 'OBJECT' OR json_type(j, '$.rates') = 'OBJECT' THEN NULL
            ELSE 'api_error' END AS reason
FROM (
    SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok_json,
           coalesce(json_type(j, '$.success') = 'BOOLEAN' AND json_extract_string(j, '$.success') = 'true', false) AS ok_success
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM api_responses) v
) r
"""

ROUTE_RESPONSES_SQL = f"SELECT run_date, endpoint, status, fetched_at, kind, reason FROM ({_ROUTED_SQL}) x"

_ENTRIES_SQL = f"""
SELECT run_date, endpoint, fetched_at, e.key AS currency, p.date AS date, e.value AS rate
FROM (
    SELECT run_date, endpoint, fetched_at,
           json_transform(body, '{{"date": "VARCHAR", "rates": "MAP(VARCHAR, DOUBLE)"}}') AS p
    FROM ({_ROUTED_SQL}) x WHERE kind = 'rates'
) t, unnest(map_entries(p.rates)) AS u(e)
"""

INGEST_RATES_SQL = _ENTRIES_SQL

_ISO_OK = "coalesce(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL, false)"
_ISO = "CASE WHEN " + _ISO_OK + " THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"

INGEST_SYMBOLS_SQL = f"""
WITH l AS (
    SELECT run_date, fetched_at, json_keys(body, '$.symbols') AS k FROM ({_ROUTED_SQL}) x WHERE kind = 'symbols'
), c AS (
    SELECT run_date, fetched_at, unnest(k) AS currency, unnest(range(len(k)))::INTEGER AS position FROM l
)
SELECT currency, arg_min(run_date, (fetched_at, run_date, position)) AS first_run_date,
       min(fetched_at) AS first_fetched_at, arg_min(position, (fetched_at, run_date, position)) AS position
FROM c GROUP BY currency
"""

DATE_MISMATCHES_SQL = f"""
SELECT run_date, endpoint, currency, {_ISO.format(c="split_part(endpoint, '?', 1)")} AS requested_date,
       {_ISO.format(c="date")} AS payload_date,
       ({_ISO.format(c="split_part(endpoint, '?', 1)")} - {_ISO.format(c="date")})::INTEGER AS days_apart
FROM ({_ENTRIES_SQL}) e
WHERE {_ISO_OK.format(c="date")}
  AND {_ISO.format(c="split_part(endpoint, '?', 1)")} IS DISTINCT FROM {_ISO.format(c="date")}
"""

REQUEST_PLAN_SQL = """
SELECT d::DATE AS run_date, currency_id, currency,
       strftime(d, '%Y-%m-%d') || '?symbols=' || currency || '&base=USD' AS endpoint
FROM currencies, generate_series(DATE '2024-09-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
"""

SYMBOL_CHANGES_SQL = f"""
WITH l AS (
    SELECT DISTINCT run_date, endpoint, status, body, fetched_at FROM ({_ROUTED_SQL}) x WHERE kind = 'symbols'
), o AS (
    SELECT fetched_at, run_date, json_keys(body, '$.symbols') AS k,
           lag(json_keys(body, '$.symbols')) OVER (ORDER BY fetched_at, hash(run_date, endpoint, status, body, fetched_at)) AS prev,
           row_number() OVER (ORDER BY fetched_at, hash(run_date, endpoint, status, body, fetched_at)) AS i
    FROM l
)
SELECT fetched_at, run_date, unnest(list_filter(k, lambda x: NOT list_contains(prev, x))) AS currency, 'added' AS change
FROM o WHERE i > 1
UNION ALL
SELECT fetched_at, run_date, unnest(list_filter(prev, lambda x: NOT list_contains(k, x))), 'dropped'
FROM o WHERE i > 1
"""

CORRECTION_DIFFS_SQL = f"""
WITH e AS (
    SELECT e.*, {_ISO.format(c="e.date")} AS rate_date, c.currency_id
    FROM ({_ENTRIES_SQL}) e JOIN currencies c ON c.currency = e.currency
    WHERE {_ISO_OK.format(c="e.date")} AND e.rate IS NOT NULL
), s AS (
    SELECT * FROM ({{clean}}) c WHERE rate IS NOT NULL
)
SELECT e.currency, e.rate_date, e.rate AS landed_rate, s.rate AS stored_rate,
       e.fetched_at AS landed_fetched_at, s.fetched_at AS stored_fetched_at,
       CASE WHEN s.rate <> 0 THEN e.rate / s.rate - 1 END AS rel_change
FROM e JOIN s ON s.currency_id = e.currency_id AND s.rate_date = e.rate_date
WHERE e.rate <> s.rate
"""

REFETCH_PLAN_SQL = f"""
WITH plan AS ({REQUEST_PLAN_SQL}),
ok AS (
    SELECT DISTINCT endpoint, currency FROM ({_ENTRIES_SQL}) e
    WHERE rate IS NOT NULL AND {_ISO_OK.format(c="date")}
),
seen AS (SELECT DISTINCT endpoint FROM api_responses)
SELECT p.run_date, p.currency_id, p.currency, p.endpoint,
       CASE WHEN s.endpoint IS NULL THEN 'missing' ELSE 'failed' END AS reason
FROM plan p
LEFT JOIN ok ON ok.endpoint = p.endpoint AND ok.currency = p.currency
LEFT JOIN seen s ON s.endpoint = p.endpoint
WHERE ok.endpoint IS NULL
"""

RESPONSE_REJECTS_SQL = f"""
SELECT run_date, endpoint, fetched_at, reason,
       CASE WHEN reason = 'http_status' THEN 'status ' || status::VARCHAR ELSE substring(body, 1, 200) END AS detail
FROM ({_ROUTED_SQL}) x WHERE kind = 'reject'
UNION ALL
SELECT run_date, endpoint, fetched_at,
       CASE WHEN NOT {_ISO_OK.format(c="date")} THEN 'bad_date' ELSE 'unknown_currency' END,
       CASE WHEN NOT {_ISO_OK.format(c="date")} THEN 'date ' || coalesce(date, 'missing') ELSE 'code ' || currency END
FROM ({_ENTRIES_SQL}) e
WHERE NOT {_ISO_OK.format(c="date")} OR currency NOT IN (SELECT currency FROM currencies)
"""


def _with_clean(sql: str) -> str:
    from fxspark.operators.clean import CLEAN_RATES_SQL

    return sql.replace("{clean}", CLEAN_RATES_SQL)


CORRECTION_DIFFS_SQL = _with_clean(CORRECTION_DIFFS_SQL)
