"""Validation and day extraction for textual event times.

A valid event time is ``YYYY-MM-DD``, a space or ``T``, ``HH:MM:SS``, then
optionally ``.`` and one to six digits, with nothing else, and it must name a
real calendar date and time of day.  Shape is checked with a regular
expression; calendar validity (month lengths, leap years, hours below 24,
minutes and seconds below 60) with a ``try_cast`` to ``timestamp_ntz``, which
yields null instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted event time: date, 'T' or space, time, optional 1-6 digit fraction,
# and nothing after it, not even a line break.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time_valid(c: Column | str) -> Column:
    """True for a well-formed, real date and time; false otherwise, also for null."""
    c = _as_column(c)
    return F.coalesce(c.rlike(EVENT_TIME_SHAPE) & c.try_cast("timestamp_ntz").isNotNull(), F.lit(False))


def event_day(c: Column | str) -> Column:
    """The date part of a valid event time, null for an invalid one."""
    c = _as_column(c)
    return F.when(c.rlike(EVENT_TIME_SHAPE), c.try_cast("timestamp_ntz").cast("date"))


def event_time_problem(c: Column | str) -> Column:
    """'missing' for null, 'malformed' for an invalid value, null when valid."""
    c = _as_column(c)
    return F.when(c.isNull(), F.lit("missing")).when(~event_time_valid(c), F.lit("malformed"))
