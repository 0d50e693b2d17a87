"""Readers for the landed trip tables.

Each table lives as ``<root>/<name>.parquet``.  Readers only declare the scan;
Catalyst prunes columns and pushes filters into the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
TRIP_CSV_LINES = "trip_csv_lines"
TAXI_ZONES = "taxi_zones"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_trip_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed trip rows: ``row_ord``, ``source_file``, ``landed_at`` and the 17 feed columns."""
    return read_table(spark, root, TRIP_RECORDS)


def read_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Physical lines of landed CSV export files: ``file_name, line_no, line, landed_at``."""
    return read_table(spark, root, TRIP_CSV_LINES)


def read_taxi_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup: ``LocationID, Borough, Zone, service_zone``."""
    return read_table(spark, root, TAXI_ZONES)
