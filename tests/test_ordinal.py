"""Numbering rows over ranges equals ``row_number``."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from farelane.operators.ordinal import number_in_order


def test_a_million_keys_are_numbered_like_row_number(spark):
    keys = spark.range(1_000_000).select(F.xxhash64("id").alias("k"))
    numbered = number_in_order(keys, ["k"], "n")
    place = F.row_number().over(Window.orderBy("k"))
    wrong = numbered.withColumn("m", place).filter("n != m").count()
    assert (numbered.count(), wrong) == (1_000_000, 0)


def test_groups_are_numbered_on_their_own(spark):
    # A group without a name, one that holds most rows, and small ones.
    group = F.when(F.col("id") % 50 == 0, None).when(F.col("id") % 7 == 0, F.col("id") % 5).otherwise(9)
    rows = spark.range(20_000).select(group.alias("g"), F.when(F.col("id") > 3, F.xxhash64("id")).alias("k"), "id")
    found = number_in_order(rows, ["k", "id"], "n", group_cols=["g"])
    place = F.row_number().over(Window.partitionBy("g").orderBy("k", "id"))
    assert found.columns == ["g", "k", "id", "n"]
    assert found.withColumn("m", place).filter("n != m").count() == 0
    assert found.count() == 20_000
    assert number_in_order(rows.limit(0), ["k"], "n").count() == 0
