"""Date and time expressions that do not depend on the session time zone.

The raw tables store wall-clock ``TIMESTAMP_NTZ`` values; differences are taken
with ``timestamp_diff`` on those values directly, so daylight-saving changes of
the session zone cannot shift a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import col_


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal (folded to a constant, so it is pushed to the scan)."""
    return F.lit(text).cast("timestamp_ntz")


def day_of(c: Column | str) -> Column:
    return F.to_date(col_(c))


def month_start(c: Column | str) -> Column:
    return F.trunc(F.to_date(col_(c)), "month")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated."""
    return F.timestamp_diff("MINUTE", col_(start), col_(end))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated."""
    return F.timestamp_diff("SECOND", col_(start), col_(end))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end))


def day_number(c: Column | str) -> Column:
    """Days since 1970-01-01; an integer order key for range frames over dates."""
    return F.unix_date(F.to_date(col_(c)))


EPOCH_NTZ = "1970-01-01 00:00:00"


def as_instant(c: Column | str) -> Column:
    """TIMESTAMP whose UTC instant equals the wall-clock value (event-time watermarks need TIMESTAMP)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), col_(c)))


def as_wall_clock(c: Column | str) -> Column:
    """Inverse of ``as_instant``: back to TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_(c)), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))
