"""The trip archive grows by landed files, holds each trip once and survives a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farelane.plans import trip_archive
from farelane.sources.tables import read_trip_records
from tests.compare import assert_same_rows


def _files(root: str) -> dict[str, float]:
    found = [os.path.join(folder, name) for folder, _, names in os.walk(f"{root}/trips") for name in names]
    return {path: os.path.getmtime(path) for path in found if path.endswith(".parquet")}


def test_archive_grows_with_landed_files(spark, sf_small, scratch_dir, monkeypatch):
    raw = read_trip_records(spark, sf_small)
    cutoff = F.lit("2018-07-01 00:00:00").cast("timestamp_ntz")
    trip_archive.archive_trips(spark, scratch_dir, raw.filter(F.col("landed_at") < cutoff))
    before, files = sorted(trip_archive.read_trip_archive(spark, scratch_dir).collect(), key=str), _files(scratch_dir)

    def stopped(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(trip_archive, "_write_batch_partition", stopped)
        with pytest.raises(OSError):
            trip_archive.archive_trips(spark, scratch_dir, raw)
    assert sorted(trip_archive.read_trip_archive(spark, scratch_dir).collect(), key=str) == before

    # The whole feed holds the files archived before, too; they count once.
    for _ in range(2):
        whole = trip_archive.trip_archive_by_month(spark, sf_small, scratch_dir)
        assert_same_rows(whole, trip_archive.TRIP_ARCHIVE_BY_MONTH_SQL, sf_small)
    assert files.items() <= _files(scratch_dir).items()


def test_archive_of_odd_and_of_no_rows(spark, odd_dir, scratch_dir):
    assert_same_rows(trip_archive.trip_archive_by_month(spark, odd_dir), trip_archive.TRIP_ARCHIVE_BY_MONTH_SQL, odd_dir)
    trip_archive.archive_trips(spark, scratch_dir, read_trip_records(spark, odd_dir).limit(0))
    assert trip_archive.read_trip_archive(spark, scratch_dir).count() == 0


def test_withdrawn_files_leave_the_archive(spark, sf_small, scratch_dir, monkeypatch):
    found = trip_archive.archive_withdraw_files(spark, sf_small, target=scratch_dir)
    assert_same_rows(found, trip_archive.ARCHIVE_WITHDRAW_FILES_SQL, sf_small)
    report = trip_archive.restated_months(spark, scratch_dir).collect()
    assert report and all(r.trips_before > r.trips_after for r in report)

    # Withdrawn again, with a file that never landed: nothing is written for any month.
    raw = read_trip_records(spark, sf_small)
    week = raw.filter("landed_at >= timestamp_ntz '2018-06-11 00:00:00' AND landed_at < timestamp_ntz '2018-06-18 00:00:00'")
    unknown = spark.createDataFrame([("never-landed.csv",)], "source_file string")
    files = _files(scratch_dir)
    assert trip_archive.withdraw_files(spark, scratch_dir, week.select("source_file").distinct().unionByName(unknown)).count() == 0
    # A later run doesn't bring them back.
    trip_archive.archive_trips(spark, scratch_dir, raw)
    assert_same_rows(trip_archive.read_trip_archive(spark, scratch_dir), trip_archive.ARCHIVE_WITHDRAW_FILES_SQL, sf_small)
    assert files.items() <= _files(scratch_dir).items()


def test_spares_take_the_place_of_withdrawn_trips(spark, sf_small, scratch_dir, monkeypatch):
    # Made up for the test: three files deliver the same trips, each a day later.
    first = read_trip_records(spark, sf_small).orderBy("row_ord").limit(60)
    parts = [
        first.withColumns({
            "row_ord": F.col("row_ord") + k * 10_000_000, "source_file": F.lit(f"copy-{k}.csv"),
            "landed_at": F.expr(f"timestamp_ntz '2019-01-0{k + 1} 00:00:00'"),
        })
        for k in range(3)
    ]
    for part in parts:
        trip_archive.archive_trips(spark, scratch_dir, part)

    def sources():
        rows = trip_archive.read_trip_archive(spark, scratch_dir).groupBy("source_file").count().collect()
        return {r.source_file: r["count"] for r in rows}

    def withdraw(name):
        return trip_archive.withdraw_files(spark, scratch_dir, spark.createDataFrame([(name,)], "source_file string"))

    n = sources()["copy-0.csv"]
    assert withdraw("copy-1.csv").count() == 0 and sources() == {"copy-0.csv": n}
    with monkeypatch.context() as patch:
        patch.setattr(trip_archive, "_finish", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            withdraw("copy-0.csv")
    assert sources() == {"copy-0.csv": n}
    report = withdraw("copy-0.csv").collect()
    assert sources() == {"copy-2.csv": n} and sum(r.trips_after for r in report) == n
    withdraw("copy-2.csv")
    assert sources() == {}


def test_short_digests_find_the_trips_of_an_archive_with_long_ones(spark, sf_small, scratch_dir, monkeypatch):
    raw = read_trip_records(spark, sf_small)
    with monkeypatch.context() as patch:
        patch.setattr(trip_archive, "DIGEST_BYTES", 32)
        trip_archive.archive_trips(spark, scratch_dir, raw.filter("landed_at < timestamp_ntz '2018-07-01 00:00:00'"))
    whole = trip_archive.trip_archive_by_month(spark, sf_small, scratch_dir)
    assert_same_rows(whole, trip_archive.TRIP_ARCHIVE_BY_MONTH_SQL, sf_small)
    sizes = spark.read.parquet(f"{scratch_dir}/trips").groupBy("batch_id").agg(F.max(F.length("_copy")).alias("n")).collect()
    assert {r.batch_id: r.n for r in sizes} == {0: 32, 1: 16}
