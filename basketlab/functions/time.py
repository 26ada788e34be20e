"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400 * 1_000_000


def _day_number(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_add(F.lit("1970-01-01").cast("date"), _day_number(ts))


def utc_year(ts: Column | str) -> Column:
    """The UTC calendar year of a timestamp."""
    return F.year(utc_date(ts))


def utc_day_start(ts: Column | str) -> Column:
    """The instant 00:00 UTC of the timestamp's UTC day."""
    return F.timestamp_micros(_day_number(ts).cast("long") * F.lit(_MICROS_PER_DAY))
