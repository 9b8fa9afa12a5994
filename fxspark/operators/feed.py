"""Health of the rate feed: bursts of polling and the silence between them, and the shape of the service's answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.dates import utc_date
from fxspark.sources.api import _ROUTED_SQL, BASE_CURRENCY, RESPONSE_COLUMNS

#: A rate request as the request plan writes it; the group is the code.
RATE_REQUEST = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\?symbols=([\s\S]*)&base={BASE_CURRENCY}\z"


def _seconds(ts: Column) -> Column:
    return F.unix_micros(ts) / F.lit(1e6)


def _sessions(polls: DataFrame, keys: list[str], gap: Column) -> DataFrame:
    """Merge intervals of each key that begin at most ``gap`` microseconds after the one before ends."""
    w = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    starts = F.coalesce(F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(w)) > gap, F.lit(True))
    numbered = polls.withColumn("starts", starts).withColumn("session", F.count(F.when(F.col("starts"), 1)).over(w))
    return numbered.groupBy(*keys, "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("polls").alias("polls"),
        F.sum("failed").alias("failed"),
    ).drop("session")


def poll_sessions(routed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row for each burst of requests for a currency, with its failures and the silence until the next.

    A poll joins the burst of the one before if it came at most ``gap_minutes`` later. Exact repeats of a response count once. Bursts are
    found within each day first and then merged across days, so a code that is polled all day loads no single task.
    """
    failed = F.col("kind") == "reject"
    polls = routed.select(*RESPONSE_COLUMNS, failed.cast("long").alias("failed")).where(F.col("endpoint").rlike(RATE_REQUEST)).distinct()
    polls = polls.groupBy(F.regexp_extract("endpoint", RATE_REQUEST, 1).alias("currency"), "fetched_at").agg(F.count(F.lit(1)).alias("polls"), F.sum("failed").alias("failed"))
    single = polls.select("currency", utc_date(F.col("fetched_at")).alias("day"), F.col("fetched_at").alias("session_start"), F.col("fetched_at").alias("session_end"), "polls", "failed")
    gap = F.lit(gap_minutes * 60_000_000)
    merged = _sessions(_sessions(single, ["currency", "day"], gap).drop("day"), ["currency"], gap)
    following = F.lead("session_start").over(Window.partitionBy("currency").orderBy("session_start"))
    return merged.withColumn("silence_seconds", _seconds(following) - _seconds(F.col("session_end")))


def _json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    names = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    return F.coalesce(*(F.when(kind == k, n) for k, n in names.items()), F.lit("number"))


def envelope_drift(routed: DataFrame) -> DataFrame:
    """Per day and kind of answer, how many hold each top-level field with each JSON type, and each type directly inside it.

    Answers that failed or aren't JSON are left out. A type counts once for each answer, however many values have it.
    """
    fields = F.map_entries(F.try_variant_get("payload", "$", "map<string,variant>"))

    def found(entry: Column) -> Column:
        inner = F.array_distinct(F.transform(F.map_values(F.try_variant_get(entry["value"], "$", "map<string,variant>")), _json_type))
        own = F.struct(entry["key"].alias("field"), F.lit(False).alias("nested"), _json_type(entry["value"]).alias("type"))
        within = F.transform(inner, lambda t: F.struct(entry["key"].alias("field"), F.lit(True).alias("nested"), t.alias("type")))
        return F.concat(F.array(own), F.coalesce(within, F.array().cast("array<struct<field:string,nested:boolean,type:string>>")))

    kind = F.when(F.col("kind") != "reject", F.col("kind")).when(F.col("reason") == "api_error", "api_error")
    # An outer generator keeps the choice of rows above the parse. An object without fields still counts as a response of its day.
    held = F.flatten(F.transform(fields, found))
    rows = routed.select(utc_date(F.col("fetched_at")).alias("day"), kind.alias("kind"), "fetched_at", F.posexplode_outer(F.when(kind.isNotNull(), held)).alias("at", "holds"))
    counted = rows.groupBy("day", "kind", "holds").agg(
        F.count(F.lit(1)).alias("responses"), F.min("fetched_at").alias("first_seen"), F.count(F.when(F.coalesce("at", F.lit(0)) == 0, 1)).alias("whole")
    )
    share = F.col("responses") / F.sum("whole").over(Window.partitionBy("day", "kind"))
    first = F.min("first_seen").over(Window.partitionBy("kind", "holds"))
    result = counted.select("day", "kind", "holds.field", "holds.nested", "holds.type", "responses", share.alias("share"), first.alias("first_seen"))
    return result.where(F.col("kind").isNotNull() & F.col("field").isNotNull())


POLL_SESSIONS_SQL = f"""
WITH p AS (
    SELECT regexp_extract(endpoint, '^.{{10}}\\?symbols=(.*)&base=USD$', 1) AS currency, fetched_at, kind = 'reject' AS failed
    FROM (SELECT DISTINCT * FROM ({_ROUTED_SQL}) r) d WHERE regexp_full_match(endpoint, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\?symbols=.*&base=USD')
), n AS (
    SELECT *, CASE WHEN fetched_at - lag(fetched_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM p WINDOW w AS (PARTITION BY currency ORDER BY fetched_at)
), s AS (
    SELECT *, sum(starts) OVER (PARTITION BY currency ORDER BY fetched_at, starts DESC ROWS UNBOUNDED PRECEDING) AS session FROM n
), g AS (
    SELECT currency, min(fetched_at) AS session_start, max(fetched_at) AS session_end, count(*) AS polls, count(*) FILTER (WHERE failed) AS failed
    FROM s GROUP BY currency, session
)
SELECT *, epoch_us(lead(session_start) OVER (PARTITION BY currency ORDER BY session_start)) / 1e6 - epoch_us(session_end) / 1e6 AS silence_seconds FROM g
"""

_TYPE_SQL = """CASE {t} WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'NULL' THEN 'null' ELSE 'number' END"""

ENVELOPE_DRIFT_SQL = f"""
WITH r AS (
    SELECT row_number() OVER () AS id, (fetched_at AT TIME ZONE 'UTC')::DATE AS day, coalesce(nullif(kind, 'reject'), 'api_error') AS kind, body, fetched_at
    FROM ({_ROUTED_SQL}) x WHERE reason IS NULL OR reason = 'api_error'
), f AS (
    SELECT r.id, r.day, r.kind, r.fetched_at, e.key AS field, e.value AS value, {_TYPE_SQL.format(t="e.type")} AS type FROM r, json_each(r.body) e
), h AS (
    SELECT id, day, kind, fetched_at, field, false AS nested, type FROM f
    UNION
    SELECT f.id, f.day, f.kind, f.fetched_at, f.field, true, {_TYPE_SQL.format(t="e.type")} FROM f, json_each(f.value) e WHERE f.type = 'object'
), g AS (
    SELECT day, kind, field, nested, type, count(*) AS responses, min(fetched_at) AS seen FROM h GROUP BY ALL
)
SELECT g.day, g.kind, field, nested, type, responses, responses / n AS share, min(seen) OVER (PARTITION BY g.kind, field, nested, type) AS first_seen
FROM g JOIN (SELECT day, kind, count(*) AS n FROM r GROUP BY ALL) t ON t.day = g.day AND t.kind = g.kind
"""
