"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A payload or staged date is loadable only when written exactly YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MICROS_PER_DAY = 86_400_000_000


def strict_iso_date(text: Column) -> Column:
    """Parse text written exactly as YYYY-MM-DD; anything else, or an impossible
    calendar date such as 2024-02-30, gives null."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_number(d: Column) -> Column:
    """Days since 1970-01-01, an integer order key for range window frames."""
    return F.unix_date(d)


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or ISO text, or a date column."""
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")
