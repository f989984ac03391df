"""Calendar fields of instants, always in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")


def hour_window(ts: Column | str) -> Column:
    """The half-open UTC hour ``[start, start + 1 h)`` holding ``ts`` (null for null)."""
    return F.window(_col(ts), "1 hour")
