"""Time arithmetic. All timestamps are UTC instants; sessions run in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Epoch seconds of the first and last second of the years 1 to 9999.
EPOCH_RANGE = (-62135596800, 253402300799)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_floor(c) -> Column:
    """Fractional epoch seconds to a timestamp floored to whole seconds.

    Null for NaN and for anything outside the years 1 to 9999, such as a time
    in microseconds: one bad value must not stop a job.
    """
    return F.timestamp_seconds(F.floor(F.when(_c(c).between(*EPOCH_RANGE), _c(c))))


def utc_midnight_after(c) -> Column:
    """The midnight that ends the UTC day of ``c``."""
    return F.date_trunc("day", _c(c)) + F.expr("INTERVAL 1 DAY")


def tick_end(c, minutes: int) -> Column:
    """The evaluation tick T on a ``minutes`` grid with ``c`` in (T - minutes, T].

    Ticks fall on the UTC clock (minute 0, ``minutes``, ...). A time exactly
    on a tick belongs to that tick; anything after it to the next one.
    """
    micros = F.unix_micros(_c(c))
    width = F.lit(minutes * 60 * 1_000_000)
    rem = F.pmod(micros, width)
    # round up to the grid in exact integer arithmetic
    return F.timestamp_micros(micros - rem + F.when(rem > 0, width).otherwise(F.lit(0)))


def months_before(ts, months: int) -> Column:
    """``ts`` minus a number of calendar months, keeping the time of day."""
    return F.timestamp_add("MONTH", F.lit(-months), _c(ts))
