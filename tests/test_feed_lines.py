"""Landed CSV export lines: parsing against Python's csv module, the row-count
gate, the head cap, and numbering that does not gather a file into one task."""

from __future__ import annotations

import csv
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farelane.config import DOUBLE_FEED_COLUMNS, FEED_COLUMNS, INTEGER_FEED_COLUMNS
from farelane.operators.ordinal import number_within_groups
from farelane.sources.feed_lines import feed_records, feed_type, file_row_counts, gated_records, head_records, typed_texts
from farelane.sources.tables import read_csv_lines

NA = {"", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "#N/A", "None"}
DEC = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def _typed(name, v):
    if v is None or v in NA:
        return None
    if name in DOUBLE_FEED_COLUMNS or name in INTEGER_FEED_COLUMNS:
        if DEC.match(v):
            x = float(v)
        elif v.lstrip("+-").lower() in ("inf", "infinity"):
            x = float("-inf") if v.startswith("-") else float("inf")
        else:
            return None
        if name in INTEGER_FEED_COLUMNS:
            return int(x) if math.isfinite(x) and x == math.floor(x) else None
        return x
    return v


def brute_force(lines: pd.DataFrame) -> tuple[list[dict], dict[str, int]]:
    lines = lines.drop_duplicates(["file_name", "line_no"]).sort_values(["file_name", "line_no"])
    records, counts = [], {}
    for name, group in lines.groupby("file_name"):
        non_blank = [line for line in group.line if line.strip() != ""]
        counts[name] = max(len(non_blank) - 1, 0)
        if not non_blank:
            continue
        header = next(csv.reader([non_blank[0]]))
        for i, line in enumerate(non_blank[1:], 1):
            fields = next(csv.reader([line]))
            rec = {"file_name": name, "record_no": i}
            for col in FEED_COLUMNS:
                pos = header.index(col) if col in header else -1
                rec[col] = _typed(col, fields[pos]) if 0 <= pos < len(fields) else None
            records.append(rec)
    return records, counts


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_records_match_python_csv(spark, which, request):
    folder = request.getfixturevalue(which)
    got = feed_records(read_csv_lines(spark, folder)).toPandas()
    want, counts = brute_force(pd.read_parquet(os.path.join(folder, "trip_csv_lines.parquet")))
    assert len(got) == len(want)
    got = got.sort_values(["file_name", "record_no"]).to_dict("records")
    want = sorted(want, key=lambda r: (r["file_name"], r["record_no"]))
    for g, w in zip(got, want):
        for col, value in w.items():
            gv = g[col]
            gv = None if (gv is not None and not isinstance(gv, str) and pd.isna(gv)) else gv
            assert _same(gv, value), (col, g, w)
    gate = {r.file_name: r.data_rows for r in file_row_counts(read_csv_lines(spark, folder)).collect()}
    assert gate == counts


def test_hand_made_file(spark):
    # Made-up export lines: blank lines, a quoted flag, a short line, a long line
    # with a quoted note, a float-coded integer and missing-value tokens.
    header = ",".join(FEED_COLUMNS)
    text = [
        "", "", header,
        '1,03/04/2018 01:05:22 PM,03/04/2018 01:15:22 PM,1.0,2.5,1,"N",10,20,1,9.5,0,0.5,1,0,0.3,11.3',
        "",
        "2,2018-03-04 13:05:22,2018-03-04 13:25:22,NA,inf,N/A,Y,10,20,2,9.5",
        '2,2018-03-04 13:05:22,2018-03-04 13:25:22,2,1,1,N,10,20,2,9.5,0,0.5,0,0,0.3,10.3,"a, quoted, note",X,Y',
        "<html><body>rate limit exceeded</body></html>",
        "",
    ]
    rows = [("f.csv", i + 1, line) for i, line in enumerate(text)] + [("f.csv", 4, text[3])]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.record_no: r for r in feed_records(lines).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1].passenger_count == 1 and got[1].store_and_fwd_flag == "N" and got[1].total_amount == 11.3
    assert got[2].passenger_count is None and got[2].trip_distance == float("inf") and got[2].RatecodeID is None
    assert got[2].extra is None and got[2].total_amount is None
    assert got[3].total_amount == 10.3
    assert got[4].VendorID is None and got[4].tpep_pickup_datetime is None
    counts = file_row_counts(lines).collect()
    assert [(r.file_name, r.data_rows, r.passed) for r in counts] == [("f.csv", 4, False)]
    assert gated_records(feed_records(lines), file_row_counts(lines)).count() == 0


def test_gate_boundaries(spark):
    header = ",".join(FEED_COLUMNS)
    rows = []
    for name, n in (("zero.csv", 0), ("n99.csv", 99), ("n100.csv", 100), ("n1000.csv", 1000), ("n1001.csv", 1001)):
        rows.append((name, 1, header))
        rows += [(name, i + 2, "1,,,,,,,,,,,,,,,,") for i in range(n)]
    rows.append(("blank.csv", 1, ""))
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.file_name: (r.data_rows, r.passed) for r in file_row_counts(lines).collect()}
    assert got == {
        "zero.csv": (0, False), "n99.csv": (99, False), "n100.csv": (100, True),
        "n1000.csv": (1000, True), "n1001.csv": (1001, False), "blank.csv": (0, False),
    }
    capped = head_records(lines).groupBy("file_name").count().collect()
    assert {r.file_name: r["count"] for r in capped} == {"n99.csv": 99, "n100.csv": 100, "n1000.csv": 1000, "n1001.csv": 1000}


def test_chunked_numbering_equals_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7 + 3).alias("pos")
    )
    chunked = number_within_groups(df, ["g"], "pos", "n", chunk=97)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("pos")).cast("bigint"))
    assert sorted(map(tuple, chunked.select("g", "pos", "n").collect())) == sorted(map(tuple, want.collect()))


def test_a_line_is_parsed_once_however_many_columns_are_wanted(spark):
    # Made-up export with its columns in another order.
    rows = [("a.csv", 1, "fare_amount,VendorID"), ("a.csv", 2, '"1,5",2'), ("a.csv", 3, "7.5,1,extra")]
    records = feed_records(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\), line#\d+, Some\(", plan)) == 1  # the parser's arguments: options, text and time zone
    got = [(r.record_no, r.VendorID, r.fare_amount) for r in records.orderBy("record_no").collect()]
    assert got == [(1, 2, None), (2, 1, 7.5)]


def test_typing_generates_methods_that_the_jvm_compiles(spark, capsys):
    # The JVM never compiles a method of more than 8,000 bytes.
    texts = F.array_repeat(F.col("id").cast("string"), len(FEED_COLUMNS))
    records = spark.range(3).select(F.lit("a.csv").alias("file_name"), F.col("id").alias("record_no"), texts.alias("_texts"))
    typed = typed_texts(records, FEED_COLUMNS, [feed_type(c) for c in FEED_COLUMNS])
    capsys.readouterr()
    typed.explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
    assert [r.fare_amount for r in typed.orderBy("record_no").collect()] == [0.0, 1.0, 2.0]
