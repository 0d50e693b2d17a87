"""Stars whose three tables are published together, as versions.

A load writes its tables into a folder that no reader knows yet.  When all are
complete, one line in a small table names the folder, and readers switch to the
new star as a whole.  During a load, or after one that stopped, they go on with
the version before.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.config import STAR_WRITE_ORDER
from farelane.operators.features import valid_trips
from farelane.operators.star import build_star
from farelane.plans.stages import STAR_CTE
from farelane.plans.star_load import StarReader, StarWriter, parquet_reader, parquet_writer, write_star
from farelane.session import stored, warehouse_dir
from farelane.sources.tables import read_trip_records
from farelane.streaming.trip_streams import read_before

PUBLISHED = "published"
PUBLISHED_SCHEMA = "version bigint, label string, folder string"


def published_versions(spark: SparkSession, root: str) -> DataFrame:
    """``version, label, folder`` of the stars under ``root`` that are complete.

    A label that was published again stands for its latest version."""
    every = read_before(spark, f"{root}/{PUBLISHED}", PUBLISHED_SCHEMA)
    latest = every.groupBy("label").agg(F.max_by(F.struct("version", "folder"), "version").alias("_latest"))
    return latest.select("_latest.version", "label", "_latest.folder")


def publish_star(
    spark: SparkSession, root: str, load: Callable[[StarWriter, StarReader], object], label: str = "", keep: int | None = None
) -> None:
    """Have ``load`` write a star under ``root`` and publish it as ``label``.

    With ``keep``, that many folders take turns, so the oldest version is replaced
    while the last ones stay readable; without it every version is kept.  One load
    at a time may publish under a root."""
    versions = read_before(spark, f"{root}/{PUBLISHED}", PUBLISHED_SCHEMA)
    version = (versions.agg(F.max("version")).first()[0] or 0) + 1
    folder = f"slot-{version % keep}" if keep else f"version-{version}-{uuid.uuid4().hex}"
    load(parquet_writer(f"{root}/{folder}"), parquet_reader(spark, f"{root}/{folder}"))
    # One file, so that it is there or not.
    row = spark.createDataFrame([(version, label, folder)], PUBLISHED_SCHEMA).coalesce(1)
    row.write.mode("overwrite").parquet(f"{root}/{PUBLISHED}/batch_id={version}")


def read_star(spark: SparkSession, root: str, label: str | None = None) -> dict[str, DataFrame]:
    """The tables of one version: that of ``label``, or the last one published."""
    versions = published_versions(spark, root)
    found = (versions if label is None else versions.filter(F.col("label") == label)).orderBy(F.desc("version")).first()
    if found is None:
        raise LookupError(f"no star is published under {root}" + ("" if label is None else f" as {label}"))
    return {name: spark.read.parquet(f"{root}/{found.folder}/{name}") for name in STAR_WRITE_ORDER}


def publish_monthly_stars(landed: DataFrame, root: str) -> None:
    """Publish the star as it was at the end of every month in which rows landed.

    A version holds all rows landed in or before its month and is labelled with the
    month's first day.  Trips are cleaned and enriched once for all versions."""
    spark = landed.sparkSession
    months = landed.select(F.trunc(F.col("landed_at").cast("date"), "month").alias("month")).distinct()
    labels = sorted(r.month for r in months.collect())
    month = F.trunc(F.col("landed_at").cast("date"), "month")
    valid = stored(valid_trips(landed).withColumn("_landed_month", month), "trips-by-landing")
    for label in labels:
        known = valid.filter(F.col("_landed_month") <= F.lit(label)).drop("_landed_month")
        publish_star(spark, root, lambda writer, _reader, known=known: write_star(build_star(known), writer), str(label))


def version_summary(spark: SparkSession, root: str) -> DataFrame:
    """For each published version, from its stored tables: ``label``, the rows of each table, and the fact's ``fare_total``."""
    versions = published_versions(spark, root)
    folders = [r.folder for r in versions.select("folder").collect()]
    summary = versions.select("label", "folder")
    for name in STAR_WRITE_ORDER:
        # The folder is the third part of a file's path from its end.
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -3).alias("folder")
        fares = [F.col("fare_amount")] if name == "fact_trips" else []
        rows = spark.read.parquet(*[f"{root}/{f}/{name}" for f in folders]).select(folder, *fares)
        totals = [F.sum("fare_amount").alias("fare_total")] if fares else []
        summary = summary.join(rows.groupBy("folder").agg(F.count(F.lit(1)).alias(name), *totals), "folder", "left")
    return summary.fillna(0, [*STAR_WRITE_ORDER, "fare_total"]).select("label", *STAR_WRITE_ORDER, "fare_total")


def star_monthly_versions(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Publish a star for every landing month and return what each version holds.

    Without ``target`` the versions go to a folder of their own in the warehouse."""
    root = target or f"{warehouse_dir(spark)}/star_versions-{uuid.uuid4().hex}"
    publish_monthly_stars(read_trip_records(spark, source_dir), root)
    held = version_summary(spark, root)
    return held.select(
        F.col("label").cast("date").alias("landed_month"), F.col("dim_time").alias("time_rows"),
        F.col("dim_payment").alias("payment_rows"), F.col("fact_trips").alias("fact_rows"), "fare_total",
    )


STAR_MONTHLY_VERSIONS_SQL = f"""WITH {STAR_CTE}, months AS (
  SELECT DISTINCT date_trunc('month', landed_at) AS landed_month FROM trip_records
)
SELECT CAST(landed_month AS DATE) AS landed_month,
  count(DISTINCT ("hour", "day", is_weekend)) FILTER (row_ord IS NOT NULL) AS time_rows,
  count(DISTINCT coalesce(payment_type, -1)) FILTER (row_ord IS NOT NULL) AS payment_rows,
  count(row_ord) AS fact_rows, coalesce(sum(fare_amount), 0e0) AS fare_total
FROM months LEFT JOIN keyed ON date_trunc('month', landed_at) <= landed_month GROUP BY landed_month"""
