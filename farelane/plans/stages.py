"""Jobs for each stage of the trip pipeline over a folder of landed tables.

Each job takes ``(spark, source_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.config import DEFAULT_ANOMALY, DEFAULT_CLEAN, MONEY_AND_DISTANCE_COLUMNS, ORDER_COLUMN, PICKUP
from farelane.functions.times import duckdb_feed_time, parse_feed_time
from farelane.operators.features import anomaly_predicate, enrich_trips, nullify_non_finite, valid_trips, with_trip_features
from farelane.operators.quality import REASON_ANOMALY, clean_reason, clean_trips as clean_rows
from farelane.operators.star import build_star, dim_payment as payment_dimension, dim_time as time_dimension
from farelane.sources.tables import read_trip_records


def valid_trip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid trips: landed rows that pass cleaning and the anomaly filter."""
    return valid_trips(read_trip_records(spark, source_dir))


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows that pass cleaning, with the pickup parsed."""
    return clean_rows(read_trip_records(spark, source_dir))


def enrich_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned rows with trip features, anomalies dropped: the valid trips."""
    return enrich_trips(clean_rows(read_trip_records(spark, source_dir)))


def dim_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment dimension over all landed trips."""
    return payment_dimension(valid_trip_rows(spark, source_dir))


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time dimension over all landed trips."""
    return time_dimension(valid_trip_rows(spark, source_dir))


def fact_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip fact over all landed trips (not written anywhere)."""
    return build_star(valid_trip_rows(spark, source_dir))["fact_trips"]


def nullify_infinite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed row with NaN and infinite money/distance values set to null."""
    raw = read_trip_records(spark, source_dir).select(ORDER_COLUMN, *MONEY_AND_DISTANCE_COLUMNS)
    return nullify_non_finite(raw, list(MONEY_AND_DISTANCE_COLUMNS))


def _staged(raw: DataFrame) -> DataFrame:
    """All landed rows with the cleaning outcome and the trip features, so one
    pass can count or classify every stage."""
    from farelane.operators.quality import with_columns_once

    timed = with_columns_once(raw, {"_pickup_ts": parse_feed_time(PICKUP)})
    staged = timed.withColumn("_reason", clean_reason(DEFAULT_CLEAN, F.col("_pickup_ts")))
    staged = staged.withColumn(PICKUP, F.col("_pickup_ts")).drop("_pickup_ts")
    return with_trip_features(staged).withColumn("_valid", F.col("_reason").isNull() & anomaly_predicate(DEFAULT_ANOMALY))


def stage_attrition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows received, kept and removed by cleaning and by the anomaly filter."""
    staged = _staged(read_trip_records(spark, source_dir))
    counts = staged.agg(
        F.count(F.lit(1)).alias("n_in"),
        F.count_if(F.col("_reason").isNull()).alias("n_clean"),
        F.count_if(F.col("_valid")).alias("n_valid"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("clean").alias("stage"), F.col("n_in").alias("rows_in"), F.col("n_clean").alias("rows_out")),
                F.struct(F.lit("enrich").alias("stage"), F.col("n_clean").alias("rows_in"), F.col("n_valid").alias("rows_out")),
            )
        )
    ).withColumn("rows_removed", F.col("rows_in") - F.col("rows_out"))


def load_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the three tables a star load writes."""
    star = build_star(valid_trip_rows(spark, source_dir))
    parts = [star[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name in ("dim_time", "dim_payment", "fact_trips")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rejected_trip_quarantine(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write every landed row that is not a valid trip, with the first rule it
    fails, to a quarantine table (replacing earlier contents), and return it."""
    from farelane.session import warehouse_dir

    path = target or f"{warehouse_dir(spark)}/trip_quarantine"
    quarantine_rows(read_trip_records(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """The quarantine table for any landed rows: ``row_ord, source_file, reason``."""
    staged = _staged(raw)
    reason = F.coalesce(F.col("_reason"), F.when(~F.col("_valid"), F.lit(REASON_ANOMALY)))
    return staged.select(ORDER_COLUMN, "source_file", reason.alias("reason")).filter(F.col("reason").isNotNull())


_PICKUP_TS = duckdb_feed_time("tpep_pickup_datetime")
_DROPOFF_TS = duckdb_feed_time("tpep_dropoff_datetime")


def _finite(col: str) -> str:
    return f"CASE WHEN isnan({col}) OR isinf({col}) THEN NULL ELSE {col} END AS {col}"


# The valid trips in DuckDB: cleaning, features, non-finite doubles to null, anomaly filter.
VALID_TRIPS_CTE = f"""
cleaned AS (
  SELECT * REPLACE ({_PICKUP_TS} AS tpep_pickup_datetime)
  FROM trip_records
  WHERE {_PICKUP_TS} IS NOT NULL
    AND fare_amount > 0 AND fare_amount <= 500 AND NOT isnan(fare_amount)
    AND trip_distance > 0 AND trip_distance <= 100 AND NOT isnan(trip_distance)
    AND PULocationID BETWEEN 1 AND 265 AND DOLocationID BETWEEN 1 AND 265
), timed AS (
  SELECT * REPLACE ({_DROPOFF_TS} AS tpep_dropoff_datetime),
    date_diff('microsecond', tpep_pickup_datetime, {_DROPOFF_TS}) / 1e6 / 60e0 AS trip_duration_minutes
  FROM cleaned
), derived AS (
  SELECT *,
    trip_distance / NULLIF(trip_duration_minutes / 60e0, 0) AS speed_mph,
    fare_amount / NULLIF(trip_distance, 0) AS fare_per_mile,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS pickup_day_of_week,
    isodow(tpep_pickup_datetime) >= 6 AS is_weekend
  FROM timed
), finite AS (
  SELECT * REPLACE ({", ".join(_finite(c) for c in MONEY_AND_DISTANCE_COLUMNS + ("trip_duration_minutes", "speed_mph", "fare_per_mile"))})
  FROM derived
), valid AS (
  SELECT * FROM finite WHERE speed_mph <= 80 AND trip_duration_minutes >= 1
)"""

CLEAN_TRIPS_SQL = f"WITH {VALID_TRIPS_CTE} SELECT * FROM cleaned"

ENRICH_TRIPS_SQL = f"WITH {VALID_TRIPS_CTE} SELECT * FROM valid"

# Star keys and ids in DuckDB, numbered by first appearance.
STAR_CTE = VALID_TRIPS_CTE + """, keyed AS (
  SELECT *, pickup_hour AS "hour", CAST(day(tpep_pickup_datetime) AS INTEGER) AS "day" FROM valid
), dim_payment AS (
  SELECT payment_type, CAST(row_number() OVER (ORDER BY min(row_ord)) AS BIGINT) AS payment_id
  FROM keyed GROUP BY payment_type
), dim_time AS (
  SELECT "hour", "day", is_weekend, CAST(row_number() OVER (ORDER BY min(row_ord)) AS BIGINT) AS time_id
  FROM keyed GROUP BY "hour", "day", is_weekend
), fact_trips AS (
  SELECT time_id, payment_id, fare_amount, trip_distance,
    trip_duration_minutes, speed_mph, fare_per_mile, passenger_count
  FROM keyed k
  LEFT JOIN dim_payment p ON k.payment_type IS NOT DISTINCT FROM p.payment_type
  LEFT JOIN dim_time t ON k."hour" = t."hour" AND k."day" = t."day" AND k.is_weekend = t.is_weekend
)"""

DIM_PAYMENT_SQL = f"WITH {STAR_CTE} SELECT * FROM dim_payment"
DIM_TIME_SQL = f"WITH {STAR_CTE} SELECT * FROM dim_time"
FACT_TRIPS_SQL = f"WITH {STAR_CTE} SELECT * FROM fact_trips"

LOAD_ROW_COUNTS_SQL = f"""WITH {STAR_CTE}
SELECT 'dim_time' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_time
UNION ALL SELECT 'dim_payment', CAST(count(*) AS BIGINT) FROM dim_payment
UNION ALL SELECT 'fact_trips', CAST(count(*) AS BIGINT) FROM fact_trips"""

STAGE_ATTRITION_SQL = f"""WITH {VALID_TRIPS_CTE}, n AS (
  SELECT (SELECT count(*) FROM trip_records) AS n_in, (SELECT count(*) FROM cleaned) AS n_clean,
         (SELECT count(*) FROM valid) AS n_valid
)
SELECT 'clean' AS stage, CAST(n_in AS BIGINT) AS rows_in, CAST(n_clean AS BIGINT) AS rows_out,
       CAST(n_in - n_clean AS BIGINT) AS rows_removed FROM n
UNION ALL
SELECT 'enrich', CAST(n_clean AS BIGINT), CAST(n_valid AS BIGINT), CAST(n_clean - n_valid AS BIGINT) FROM n"""

NULLIFY_INFINITE_SQL = (
    "SELECT row_ord, " + ", ".join(_finite(c) for c in MONEY_AND_DISTANCE_COLUMNS) + " FROM trip_records"
)

_P = _PICKUP_TS
REJECTED_TRIP_QUARANTINE_SQL = f"""WITH {VALID_TRIPS_CTE}, reasons AS (
  SELECT row_ord, source_file,
    CASE WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 'missing_fare'
         WHEN trip_distance IS NULL OR isnan(trip_distance) THEN 'missing_distance'
         WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup'
         WHEN {_P} IS NULL THEN 'bad_pickup'
         WHEN NOT (fare_amount > 0 AND fare_amount <= 500) THEN 'fare_range'
         WHEN NOT (trip_distance > 0 AND trip_distance <= 100) THEN 'distance_range'
         WHEN PULocationID IS NULL OR DOLocationID IS NULL
              OR NOT (PULocationID BETWEEN 1 AND 265 AND DOLocationID BETWEEN 1 AND 265) THEN 'zone_range'
         WHEN row_ord NOT IN (SELECT row_ord FROM valid) THEN 'anomaly'
    END AS reason
  FROM trip_records
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

# The star of the manual sample run: the same statement over the first 1,000 rows in feed order.
SAMPLE_FACT_TRIPS_SQL = (
    "WITH sample_rows AS (SELECT * FROM trip_records ORDER BY row_ord LIMIT 1000), "
    + STAR_CTE.replace("FROM trip_records", "FROM sample_rows")
    + " SELECT * FROM fact_trips"
)


def feed_csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed records of every landed CSV export file."""
    from farelane.sources.feed_lines import feed_records
    from farelane.sources.tables import read_csv_lines

    return feed_records(read_csv_lines(spark, source_dir))


def feed_row_count_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed export file: its record count and whether it passes the 100-1,000 gate."""
    from farelane.sources.feed_lines import file_row_counts
    from farelane.sources.tables import read_csv_lines

    return file_row_counts(read_csv_lines(spark, source_dir))


def feed_head_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 1,000 records of each landed export file, before cleaning."""
    from farelane.sources.feed_lines import head_records
    from farelane.sources.tables import read_csv_lines

    return head_records(read_csv_lines(spark, source_dir))


def rejection_summary_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file and rule: how many rows cleaning or the anomaly filter removed."""
    rejected = quarantine_rows(read_trip_records(spark, source_dir))
    return rejected.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("rows_removed"))


REJECTION_SUMMARY_BY_FILE_SQL = (
    REJECTED_TRIP_QUARANTINE_SQL.replace("SELECT * FROM reasons WHERE reason IS NOT NULL", "")
    + """SELECT source_file, reason, CAST(count(*) AS BIGINT) AS rows_removed
FROM reasons WHERE reason IS NOT NULL GROUP BY source_file, reason"""
)
