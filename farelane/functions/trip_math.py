"""Trip measures and pickup calendar features as Column expressions.

Divisions use ``try_divide`` so a zero divisor yields null instead of raising
under ANSI mode.  The order of the floating-point operations is fixed because it
decides borderline rows (a trip at exactly 80 mph).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.functions.times import micros_between


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Signed, fractional wall-clock minutes from ``start`` to ``end`` (timestamp_ntz),
    with no daylight-saving correction whatever the session zone."""
    micros = micros_between(_c(start), _c(end))
    return micros / F.lit(1e6) / F.lit(60.0)


def speed_mph(distance: str | Column, minutes: str | Column) -> Column:
    """Miles per hour; null when the duration is zero or null."""
    return F.try_divide(_c(distance), _c(minutes) / F.lit(60.0))


def fare_per_mile(fare: str | Column, distance: str | Column) -> Column:
    """Fare divided by distance; null for a zero distance."""
    return F.try_divide(_c(fare), _c(distance))


def hour_of_day(ts: str | Column) -> Column:
    """Hour 0-23 of a timestamp."""
    return F.hour(_c(ts))


def day_of_week(ts: str | Column) -> Column:
    """Monday = 0 through Sunday = 6."""
    return F.weekday(_c(ts))


def is_weekend(ts: str | Column) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(_c(ts)) >= 5
