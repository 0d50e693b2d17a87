"""Column functions: strict time parsing, missing-value tokens and numbers."""

from __future__ import annotations

import datetime as dt

import pytest

from farelane.functions.times import parse_feed_time
from farelane.functions.values import finite_or_null, to_decimal, to_integral

TIME_CASES = [
    ("2018-03-04 13:05:22", dt.datetime(2018, 3, 4, 13, 5, 22)),
    ("03/04/2018 01:05:22 PM", dt.datetime(2018, 3, 4, 13, 5, 22)),
    ("03/04/2018 12:05:22 AM", dt.datetime(2018, 3, 4, 0, 5, 22)),
    ("03/04/2018 12:05:22 PM", dt.datetime(2018, 3, 4, 12, 5, 22)),
    ("03/11/2018 02:30:00 AM", dt.datetime(2018, 3, 11, 2, 30, 0)),
    ("2016-02-29 00:00:00", dt.datetime(2016, 2, 29)),
    ("2088-01-01 00:00:00", dt.datetime(2088, 1, 1)),
    ("2018-02-29 10:00:00", None),
    ("2018-13-45 25:61:00", None),
    ("0000-00-00 00:00:00", None),
    ("2018-01-01 23:59:60", None),
    ("2018-01-01 24:00:00", None),
    ("03/04/2018 00:05:22 AM", None),
    ("03/04/2018 13:05:22 PM", None),
    ("03/04/2018 01:05:22 pm", None),
    ("3/4/2018 1:05:22 PM", None),
    ("18-03-2018 7:15", None),
    ("2018-03-04T13:05:22", None),
    (" 2018-03-04 13:05:22", None),
    ("2018", None),
    ("not-a-date", None),
    ("TBD", None),
    ("NULL", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_parsing_is_strict_and_zone_free(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
        got = [r.ts for r in df.select(parse_feed_time("t").alias("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [want for _, want in TIME_CASES]


def test_parse_gives_timestamp_ntz(spark):
    df = spark.createDataFrame([("2018-01-01 00:00:00",)], "t string").select(parse_feed_time("t").alias("ts"))
    assert df.schema["ts"].dataType.typeName() == "timestamp_ntz"


NUMBER_CASES = [
    ("1", 1.0, 1), ("1.0", 1.0, 1), ("-2", -2.0, -2), ("2.5", 2.5, None), ("0.30", 0.3, None), ("0.0", 0.0, 0),
    ("inf", float("inf"), None), ("-inf", float("-inf"), None), ("1e3", 1000.0, 1000),
    ("NA", None, None), ("N/A", None, None), ("n/a", None, None), ("null", None, None), ("NULL", None, None),
    ("NaN", None, None), ("nan", None, None), ("#N/A", None, None), ("None", None, None), ("", None, None),
    ("<html><body>rate limit exceeded</body></html>", None, None), ("1d", None, None), ("0x10", None, None),
    (" 1", None, None), (None, None, None),
]


def test_decimal_and_integral_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBER_CASES], "t string")
    rows = df.select(to_decimal("t").alias("d"), to_integral("t").alias("i")).collect()
    for (text, want_d, want_i), row in zip(NUMBER_CASES, rows):
        assert row.d == want_d, text
        if want_i is None:
            assert row.i is None, text
        else:
            assert row.i == want_i, text


def test_finite_or_null(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.x for r in df.select(finite_or_null("x").alias("x")).collect()]
    assert got[0] == 1.5 and got[1] is None and got[2] is None and got[3] is None and got[4] is None
    assert got[5] == 0.0


def test_functions_work_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("2018-02-30 10:00:00", "x1")], "t string, n string")
        row = df.select(parse_feed_time("t").alias("ts"), to_integral("n").alias("i")).first()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert row.ts is None and row.i is None
