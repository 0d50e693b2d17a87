"""Star loads and sinks: JDBC replace, CSV round trip, incremental merge,
tolerant load, and checks that stop a load before any write."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from farelane.plans import stages
from tests.compare import assert_same_rows


def _multiset(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_csv_export_keeps_null_apart_from_empty_text(spark, scratch_dir):
    from farelane.sources.csv_files import read_csv, write_csv

    df = spark.createDataFrame([(1, None), (2, ""), (3, "n "), (4, 'a "q", b')], "k bigint, s string")
    write_csv(df, os.path.join(scratch_dir, "t"))
    back = read_csv(spark, os.path.join(scratch_dir, "t"), df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()), key=lambda r: r[0])


@pytest.mark.parametrize("zone,ansi", [("America/New_York", "false"), ("UTC", "true")])
def test_star_is_session_independent(spark, sf_small, zone, ansi):
    before = (spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled"))
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert_same_rows(stages.fact_trips(spark, sf_small), stages.FACT_TRIPS_SQL, sf_small)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before[0])
        spark.conf.set("spark.sql.ansi.enabled", before[1])
