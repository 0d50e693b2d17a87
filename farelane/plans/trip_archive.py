"""A lasting archive of valid trips, divided by pickup month.

Every run adds the files that landed since the last one.  It writes one partition
of its own with a folder for each pickup month that got new trips, so months
without new trips stay as they are, and lists its files last.  A run that stopped
is invisible to readers, and the next one replaces what it left.

Copies of a trip are kept as spares.  When a file turns out to be faulty and is
withdrawn, the months that hold its trips are written anew, and a spare takes the
place of each trip that another file also delivered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.config import DROPOFF, FEED_COLUMNS, ORDER_COLUMN, PICKUP, feed_type
from farelane.operators.features import valid_trips
from farelane.operators.reports import copy_key
from farelane.plans.stages import VALID_TRIPS_CTE
from farelane.plans.star_load import MERGED_FILES, MERGED_FILES_SCHEMA, merges_done
from farelane.session import broadcast_if_small, materialize, stored, warehouse_dir
from farelane.sources.tables import read_trip_records
from farelane.streaming.trip_streams import _write_batch_partition, read_before

TRIPS, WITHDRAWN, RESTATED = "trips", "withdrawn_files", "restated_months"

_FEED_TYPES = {c: feed_type(c).simpleString() for c in FEED_COLUMNS} | dict.fromkeys((PICKUP, DROPOFF), "timestamp_ntz")
ARCHIVE_SCHEMA = (
    f"pickup_month date, {ORDER_COLUMN} bigint, source_file string, landed_at timestamp_ntz, "
    + ", ".join(f"{c} {t}" for c, t in _FEED_TYPES.items())
    + ", trip_duration_minutes double, speed_mph double, fare_per_mile double"
    + ", pickup_hour int, pickup_day_of_week int, is_weekend boolean"
)
RESTATED_SCHEMA = "pickup_month date, run bigint, trips_before bigint, trips_after bigint, fares_before double, fares_after double"

TRIP_ARCHIVE_BY_MONTH_SQL = f"""WITH {VALID_TRIPS_CTE}
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, valid.*
FROM valid WHERE row_ord IN (
  SELECT row_ord FROM trip_records
  QUALIFY row_number() OVER (PARTITION BY {", ".join(FEED_COLUMNS)} ORDER BY landed_at, row_ord) = 1)"""

# The faulty week's files, and the archive as if they had never landed.
FAULTY_FROM, FAULTY_UNTIL = "2018-06-11 00:00:00", "2018-06-18 00:00:00"
ARCHIVE_WITHDRAW_FILES_SQL = (
    f"WITH remaining AS (SELECT * FROM trip_records WHERE landed_at < '{FAULTY_FROM}' OR landed_at >= '{FAULTY_UNTIL}'), "
    + TRIP_ARCHIVE_BY_MONTH_SQL.removeprefix("WITH ").replace("FROM trip_records", "FROM remaining")
)


#: Bytes of a trip's digest.  They can't be compressed, and every exchange carries them.
DIGEST_BYTES = 16


def landed_digest() -> Column:
    """A digest of the 17 feed columns as landed, the same for copies: null equals null, NaN equals NaN."""
    return copy_key(DIGEST_BYTES)


def _archived(spark: SparkSession, root: str, run: int) -> DataFrame:
    """Trips and spares as the runs before ``run`` left them: of a month that was written anew, only what came since."""
    rows = read_before(spark, f"{root}/{TRIPS}", f"{ARCHIVE_SCHEMA}, _copy binary, _run bigint, spare boolean", run)
    # Older archives hold longer digests.
    rows = rows.withColumn("_copy", F.substring("_copy", 1, DIGEST_BYTES))
    restated = read_before(spark, f"{root}/{RESTATED}", RESTATED_SCHEMA, run).groupBy("pickup_month").agg(F.max("run").alias("_since"))
    # One row per month.
    return rows.join(F.broadcast(restated), "pickup_month", "left").filter("_since IS NULL OR _run >= _since").drop("_since")


def _later_copies(trips: DataFrame) -> DataFrame:
    """``row_ord`` of every trip that an earlier one equals, found on digests and order alone."""
    place = F.row_number().over(Window.partitionBy("_copy").orderBy("landed_at", ORDER_COLUMN))
    return trips.select("_copy", "landed_at", ORDER_COLUMN).withColumn("_place", place).filter("_place > 1").select(ORDER_COLUMN)


def _write_trips(trips: DataFrame, spares: DataFrame, root: str, run: int) -> None:
    marked = trips.join(broadcast_if_small(materialize(spares.withColumn("spare", F.lit(True)))), ORDER_COLUMN, "left")
    marked = marked.withColumns({"spare": F.coalesce("spare", F.lit(False)), "_run": F.lit(run).cast("bigint")})
    by_month = marked.hint("rebalance", "spare", "pickup_month").write.mode("overwrite").partitionBy("spare", "pickup_month")
    by_month.parquet(f"{root}/{TRIPS}/batch_id={run}")


def _finish(files: DataFrame, root: str, run: int) -> None:
    """List the run's files, which makes it visible; a run always lists one row at least."""
    listed = files.select("source_file").distinct().unionByName(files.sparkSession.createDataFrame([(None,)], "source_file string"))
    _write_batch_partition(listed.withColumn("merge_no", F.lit(run).cast("bigint")).coalesce(1), f"{root}/{MERGED_FILES}", run)


def archive_trips(spark: SparkSession, root: str, landed: DataFrame) -> None:
    """Add the valid trips of ``landed`` to the archive under ``root``.

    Files that the archive has, or had before they were withdrawn, are skipped.  Of
    copies the first to land stays, ties going to the smallest ``row_ord``; files must
    be added in the order of landing."""
    run = merges_done(spark, root)
    files = read_before(spark, f"{root}/{MERGED_FILES}", MERGED_FILES_SCHEMA, run).filter("source_file IS NOT NULL").select("source_file")
    fresh = landed.join(broadcast_if_small(files), "source_file", "left_anti")
    trips = valid_trips(fresh.withColumn("_copy", landed_digest()))
    trips = stored(trips.withColumn("pickup_month", F.trunc(F.col(PICKUP).cast("date"), "month")), "landed-trips")

    # Copies share their pickup, so only the months of new trips can hold one.
    months = [r.pickup_month for r in trips.select("pickup_month").distinct().collect()]
    spares = _later_copies(trips)
    if run:
        known = _archived(spark, root, run).filter(F.col("pickup_month").isin(months) & ~F.col("spare")).select("_copy")
        again = trips.select("_copy", ORDER_COLUMN).join(known, "_copy", "left_semi").select(ORDER_COLUMN)
        spares = spares.unionByName(again).distinct()
    _write_trips(trips, spares, root, run)
    _finish(fresh, root, run)


def withdraw_files(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Take the trips of ``files`` (``source_file``) out of the archive under ``root``.

    A trip that a remaining file also delivered stays, in the copy that landed first.
    Only months that hold trips of the files are written anew.  Returns them as they
    were and are: ``pickup_month, trips_before, trips_after, fares_before,
    fares_after``.  Files that are withdrawn already, or that the archive never had,
    change nothing."""
    run = merges_done(spark, root)
    merged = read_before(spark, f"{root}/{MERGED_FILES}", MERGED_FILES_SCHEMA, run).select("source_file")
    gone = materialize(files.select("source_file").join(merged, "source_file", "left_semi").distinct())
    before = read_before(spark, f"{root}/{WITHDRAWN}", "source_file string", run)
    _write_batch_partition(gone.join(before, "source_file", "left_anti"), f"{root}/{WITHDRAWN}", run)
    every = materialize(gone.unionByName(before).distinct())

    archived = _archived(spark, root, run)
    hit = archived.filter("NOT spare").join(broadcast_if_small(gone), "source_file", "left_semi")
    months = [r.pickup_month for r in hit.select("pickup_month").distinct().collect()]
    old = archived.filter(F.col("pickup_month").isin(months))
    rest = stored(old.drop("_run", "spare").join(broadcast_if_small(every), "source_file", "left_anti"), "remaining-trips")
    _write_trips(rest, _later_copies(rest), root, run)

    def totals(trips: DataFrame, when: str) -> DataFrame:
        return trips.groupBy("pickup_month").agg(F.count(F.lit(1)).alias(f"trips_{when}"), F.sum("fare_amount").alias(f"fares_{when}"))

    kept = read_before(spark, f"{root}/{TRIPS}", f"{ARCHIVE_SCHEMA}, _run bigint, spare boolean").filter((F.col("_run") == run) & ~F.col("spare"))
    report = totals(old.filter("NOT spare"), "before").join(totals(kept, "after"), "pickup_month", "left").fillna(0)
    report = report.withColumn("run", F.lit(run).cast("bigint")).select(*[c.split()[0] for c in RESTATED_SCHEMA.split(", ")])
    _write_batch_partition(report.coalesce(1), f"{root}/{RESTATED}", run)
    _finish(gone, root, run)
    return restated_months(spark, root).filter(F.col("run") == run).drop("run")


def restated_months(spark: SparkSession, root: str) -> DataFrame:
    """Every month that a withdrawal changed, with its trips and fares before and after it."""
    return read_before(spark, f"{root}/{RESTATED}", RESTATED_SCHEMA, merges_done(spark, root))


def read_trip_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every archived trip, as the last finished run left the archive."""
    trips = _archived(spark, root, merges_done(spark, root)).filter("NOT spare")
    return trips.select(*[c.split()[0] for c in ARCHIVE_SCHEMA.split(", ")])


def trip_archive_by_month(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Bring the archive under ``target`` up to date with all landed trips and return it.

    Without a target a new archive is made in the warehouse folder."""
    root = target or f"{warehouse_dir(spark)}/trip_archive-{uuid.uuid4().hex}"
    archive_trips(spark, root, read_trip_records(spark, source_dir))
    return read_trip_archive(spark, root)


def archive_withdraw_files(
    spark: SparkSession, source_dir: str, since: str = FAULTY_FROM, until: str = FAULTY_UNTIL, target: str | None = None
) -> DataFrame:
    """Archive all landed trips, withdraw the files that landed from ``since`` to before ``until``, and return the archive."""
    root = target or f"{warehouse_dir(spark)}/trip_archive-{uuid.uuid4().hex}"
    landed = read_trip_records(spark, source_dir)
    archive_trips(spark, root, landed)
    faulty = F.col("landed_at").between(F.lit(since).cast("timestamp_ntz"), F.lit(until).cast("timestamp_ntz"))
    faulty &= F.col("landed_at") != F.lit(until).cast("timestamp_ntz")
    withdraw_files(spark, root, landed.filter(faulty).select("source_file").distinct())
    return read_trip_archive(spark, root)
