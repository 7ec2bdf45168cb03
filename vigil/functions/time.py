"""Time arithmetic on zone-less (TIMESTAMP_NTZ) columns.

All differences use ``timestamp_diff``, which counts whole elapsed units
truncated toward zero and never consults the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_SECOND = 1_000_000


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND",
                            F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def whole_seconds(start, end) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def whole_hours(start, end) -> Column:
    """Whole hours from start to end, truncated toward zero."""
    return F.timestamp_diff("HOUR", _col(start), _col(end))


def add_hours(ts, hours) -> Column:
    """ts + hours, where hours is an int literal or an integer column."""
    n = F.lit(hours) if isinstance(hours, int) else _col(hours)
    return F.timestamp_add("HOUR", n, _col(ts))


def hour_bucket(ts, anchor, step_hours: int) -> Column:
    """Start offset (in hours) of the half-open step-hour bin holding ts,
    counted from anchor: floor((ts - anchor) / step) * step.

    Flooring the exact microsecond difference sends an event one second
    before the anchor to the bin starting at -step, never to bin 0.
    """
    delta = F.timestamp_diff("MICROSECOND", _col(anchor), _col(ts))
    return (F.floor(delta / F.lit(step_hours * MICROS_PER_HOUR)) * step_hours).cast("int")


def from_epoch_micros(micros) -> Column:
    """The zone-less timestamp that many microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", _col(micros), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
