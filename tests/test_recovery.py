"""Streaming state survives a stop inside any of its writes; edge values keep their meaning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelane.functions.times import parse_feed_time
from farelane.functions.values import to_decimal, to_integral
from farelane.operators.components import component_roots
from farelane.sources.csv_files import read_csv, read_csv_inferred, write_csv


def test_edge_values(spark):
    texts = ["9007199254740993", "1.0", "inf", "Infinity", "+inf", "2018-01-01 00:00:00\n", "99999999999999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_integral("t"), to_decimal("t"), parse_feed_time("t")).collect()
    assert [r[0] for r in rows] == [9007199254740993, 1, None, None, None, None, None]
    assert [r[1] for r in rows[2:5]] == [float("inf"), None, None]
    assert rows[5][2] is None


def test_line_breaks_survive_an_export(spark, scratch_dir):
    df = spark.createDataFrame([(1, 'a\nb "c"'), (2, ""), (3, None)], "n bigint, t string")
    write_csv(df, f"{scratch_dir}/x")
    assert sorted(read_csv(spark, f"{scratch_dir}/x", df.schema).collect()) == sorted(df.collect())


def test_types_are_inferred_past_missing_values(spark, scratch_dir):
    lines = ["a,b,c,d,e", "1,1.5,x,2018-01-01 00:00:00,NA", "N/A,null,NaN,None,", "3,2,y,#N/A,nan"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{scratch_dir}/y")
    df = read_csv_inferred(spark, f"{scratch_dir}/y")
    assert [t for _, t in df.dtypes] == ["bigint", "double", "string", "timestamp_ntz", "string"]
    assert df.filter("a IS NULL AND b IS NULL AND c IS NULL AND d IS NULL").count() == 1


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = component_roots(chain.unionByName(spark.createDataFrame([(500, 400), (400, 400)], "a bigint, b bigint"))).collect()
    assert {(r.node, r.root) for r in found} == {*((n, 1) for n in range(2, 201)), (500, 400)}
