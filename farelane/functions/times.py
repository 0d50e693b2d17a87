"""Strict parsing of the feed's two timestamp spellings.

A time text is valid only when it has exactly one of two shapes and names a
real calendar date and time:

* ``yyyy-MM-dd HH:mm:ss`` (24-hour clock), or
* ``MM/dd/yyyy hh:mm:ss AM`` / ``PM`` (12-hour clock, upper-case marker).

Values are naive wall-clock times: the result is ``timestamp_ntz``, so neither
the session time zone nor daylight-saving gaps move them.  The parse is built
from ``rlike``, ``substring`` and ``try_cast`` so it stays small, inside
whole-stage codegen, and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
US_SHAPE = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)\z"


def _iso_text(text: Column) -> Column:
    """The text in ``yyyy-MM-dd HH:mm:ss`` spelling when it has one of the two
    shapes (12-hour clock fields must be 01-12), else null."""
    clock12 = F.substring(text, 12, 2).cast("int")
    hour24 = (clock12 % 12) + F.when(F.substring(text, 21, 2) == "PM", 12).otherwise(0)
    us_as_iso = F.concat(
        F.substring(text, 7, 4), F.lit("-"), F.substring(text, 1, 2), F.lit("-"), F.substring(text, 4, 2),
        F.lit(" "), F.lpad(hour24.cast("string"), 2, "0"), F.substring(text, 14, 6),
    )
    return F.when(text.rlike(ISO_SHAPE), text).when(text.rlike(US_SHAPE) & clock12.between(1, 12), us_as_iso)


def parse_feed_time(col: str | Column) -> Column:
    """Parse a feed time text to ``timestamp_ntz``; invalid or null text gives null.

    The shape is checked by pattern; the cast then rejects impossible values
    (Feb 30, hour 24, second 60) and never raises."""
    text = F.col(col) if isinstance(col, str) else col
    return _iso_text(text).try_cast("timestamp_ntz")


def is_valid_feed_time(col: str | Column) -> Column:
    """True when the text parses by :func:`parse_feed_time`, false otherwise (never null)."""
    return parse_feed_time(col).isNotNull()


# DuckDB spelling of the same rule, used by the SQL cross-checks of the queries.
def duckdb_feed_time(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({expr}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} (AM|PM)') "
        f"THEN try_strptime({expr}, '%m/%d/%Y %I:%M:%S %p') END"
    )


# Wall-clock arithmetic on timestamp_ntz.  Spark's timestamp_diff and date_trunc
# pass through the session time zone, which moves times inside a daylight-saving
# gap; these helpers subtract wall-clock values or use calendar fields only, so
# they never depend on the zone.


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Signed microseconds from ``start`` to ``end`` (both ``timestamp_ntz``).

    The difference of two wall-clock values is a day-time interval; as whole
    seconds with a six-digit fraction it converts exactly.  Each input appears
    once, which keeps generated code small when the inputs are large parses."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    seconds = (e - s).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def floor_hour(col: str | Column) -> Column:
    """The ``timestamp_ntz`` at the start of the clock hour holding the value."""
    ts = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def week_start(col: str | Column) -> Column:
    """The Monday (a date) of the Monday-to-Sunday week holding the value."""
    ts = F.col(col) if isinstance(col, str) else col
    return F.date_sub(F.to_date(ts), F.weekday(ts))
