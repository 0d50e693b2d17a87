"""Column expressions: time parsing, trip measures and value cleanup."""

from farelane.functions.times import parse_feed_time, is_valid_feed_time
from farelane.functions.trip_math import (
    day_of_week,
    duration_minutes,
    fare_per_mile,
    hour_of_day,
    is_weekend,
    speed_mph,
)
from farelane.functions.values import finite_or_null, is_missing_token, to_decimal, to_integral

__all__ = [
    "day_of_week",
    "duration_minutes",
    "fare_per_mile",
    "finite_or_null",
    "hour_of_day",
    "is_missing_token",
    "is_valid_feed_time",
    "is_weekend",
    "parse_feed_time",
    "speed_mph",
    "to_decimal",
    "to_integral",
]
