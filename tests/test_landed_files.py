"""Reading landed CSV files from folders, against the same files as tables of lines.

All files here are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from farelane.sources import landed_files
from farelane.sources.csv_files import read_csv, read_csv_inferred, write_csv
from farelane.sources.feed_lines import feed_records
from farelane.sources.tables import read_csv_lines


@pytest.fixture()
def small_splits(spark):
    """Have Spark cut files into many splits."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "5000")
    yield
    spark.conf.set(key, before)


def write_files(folder: str, files: dict[str, list[str]]) -> str:
    os.makedirs(folder)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write("".join(f"{line}\n" for line in lines))
    return folder


def test_files_in_many_splits_give_the_records_of_their_lines(spark, sf_small, scratch_dir, small_splits):
    rows = read_csv_lines(spark, sf_small).dropDuplicates(["file_name", "line_no"]).orderBy("file_name", "line_no").collect()
    files: dict[str, list[str]] = {}
    for row in rows:
        files.setdefault(row.file_name, []).append(row.line)
    folder = write_files(f"{scratch_dir}/landed", files)
    lines = landed_files.read_landed_lines(spark, folder)
    assert spark.read.text(folder).rdd.getNumPartitions() > len(files)
    found = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    assert found == {(name, k): line for name, own in files.items() for k, line in enumerate(own, 1)}
    from_table = feed_records(read_csv_lines(spark, sf_small))
    assert sorted(map(str, feed_records(lines).collect())) == sorted(map(str, from_table.collect()))


def test_columns_are_bound_by_each_file_s_own_header(spark, scratch_dir):
    files = {
        "a.csv": ["id,fare,at,note", "1,2.5,2018-03-04 13:05:22,x", "2,,NA,7", '3,1e3,,"a, ""b"""'],
        "b.csv": ["", "fare,id,note,at,extra", "4,5,,03/04/2018 01:05:22 PM,9", "inf,6,2018-03-04 13:05:22,null"],
        "c.csv": ["id,fare"],
        "d.csv": [],
    }
    df = read_csv_inferred(spark, write_files(f"{scratch_dir}/mixed", files))
    assert df.dtypes == [("id", "bigint"), ("fare", "double"), ("at", "timestamp_ntz"), ("note", "string"), ("extra", "bigint")]
    found = {r.id: (r.fare, str(r["at"]), r.note, r.extra) for r in df.collect()}
    one = "2018-03-04 13:05:22"
    assert found == {1: (2.5, one, "x", None), 2: (None, "None", "7", None), 3: (1000.0, "None", 'a, "b"', None),
                     5: (4.0, one, None, 9), 6: (float("inf"), "None", one, None)}


def test_both_time_spellings_are_read(spark, scratch_dir):
    folder = write_files(f"{scratch_dir}/times", {"a.csv": ["t,n", "03/04/2018 01:05:22 PM,1", "2018-03-04 13:05:22,2", "TBD,3", ",4"]})
    schema = T.StructType([T.StructField("t", T.TimestampNTZType()), T.StructField("n", T.LongType())])
    assert [str(r.t) for r in read_csv(spark, folder, schema).orderBy("n").collect()] == ["2018-03-04 13:05:22"] * 2 + ["None"] * 2


CHECKED = {
    "good.csv": ["", "a,b", "1,2", '"x, y",""'],
    "broken.csv": ["a,b", "1,2", '3,"'],
    "uneven.csv": ["a,b", "1", "1,2,3", '"1,2",3', ",", "  "],
    "blank.csv": ["", " "],
    "quoted.csv": ['a,"b', "1,2"],
}


def test_every_file_is_judged(spark, scratch_dir):
    lines = landed_files.read_landed_lines(spark, write_files(f"{scratch_dir}/checked", CHECKED))
    twice = lines.unionByName(lines.filter("file_name = 'uneven.csv'"))
    checks = landed_files.check_landed_files(twice, f"{scratch_dir}/report")
    assert {r[0]: tuple(r[1:]) for r in checks.collect()} == {
        "good.csv": ("readable", 2, 0, 0), "broken.csv": ("unreadable", 2, 0, 0), "uneven.csv": ("readable", 4, 1, 1),
        "blank.csv": ("empty", 0, 0, 0), "quoted.csv": ("unreadable", 1, 0, 0),
    }
    damaged = spark.read.parquet(f"{scratch_dir}/report/damaged_records")
    assert sorted(map(tuple, damaged.collect())) == [("uneven.csv", 2, "1"), ("uneven.csv", 3, "1,2,3")]


def test_an_unreadable_file_is_named_and_the_first_column_read(spark, scratch_dir):
    folder = write_files(f"{scratch_dir}/bad", CHECKED)
    for read in (landed_files.read_first_column, lambda s, p: landed_files.load_records(landed_files.read_landed_lines(s, p))):
        with pytest.raises(landed_files.UnreadableFile, match="broken.csv, quoted.csv"):
            read(spark, folder)
    readable = {n: CHECKED[n] for n in ("good.csv", "uneven.csv", "blank.csv")}
    found = landed_files.read_first_column(spark, write_files(f"{scratch_dir}/fine", readable)).orderBy("file_name", "line_no").collect()
    assert [r.value for r in found] == ["1", "x, y", "1", "1", "1,2", None]


def test_both_sources_load_alike(spark, scratch_dir):
    files = {
        "one.csv": ["VendorID,tpep_pickup_datetime,fare_amount,improvement_surcharge", "1.0,03/04/2018 01:05:22 PM,7,0.3"],
        "two.csv": ["fare_amount,tpep_pickup_datetime,vendorid", "7,2018-03-04 13:05:22,1"],
    }
    rows = landed_files.load_records(landed_files.read_landed_lines(spark, write_files(f"{scratch_dir}/both", files)))
    found = [(r.VendorID, str(r.tpep_pickup_datetime), r.fare_amount, r.improvement_surcharge) for r in rows.orderBy("file_name").collect()]
    assert found == [(1, "2018-03-04 13:05:22", 7.0, 0.3), (1, "2018-03-04 13:05:22", 7.0, None)]
    assert rows.schema["tpep_dropoff_datetime"].dataType == T.TimestampNTZType()


def test_exports_have_parts_of_limited_size(spark, scratch_dir):
    rows = spark.range(2500).coalesce(1)
    write_csv(rows, f"{scratch_dir}/parts", part_rows=1000)
    assert len([f for f in os.listdir(f"{scratch_dir}/parts") if f.endswith(".csv")]) == 3
    assert read_csv(spark, f"{scratch_dir}/parts", rows.schema).agg({"id": "sum"}).first()[0] == sum(range(2500))
