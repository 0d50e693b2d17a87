"""Recovered fares, monthly drift, waits for the next fare and travel times, over landed trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.operators import trends
from farelane.operators.features import valid_trips, with_validity
from farelane.plans.reports import KEPT_TRIPS_SQL
from farelane.plans.stages import VALID_TRIPS_CTE
from farelane.sources.tables import read_taxi_zones, read_trip_records


def missing_fare_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips lost only to a missing fare, with the fare worked out from the total."""
    return trends.recovered_fares(read_trip_records(spark, source_dir))


def monthly_feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each trip measure moved between landing months, to time the retraining of models."""
    return trends.monthly_drift(valid_trips(read_trip_records(spark, source_dir)))


def next_fare_wait(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long after a dropoff the next trip starts in the same zone, by zone and hour."""
    landed = read_trip_records(spark, source_dir)
    return trends.next_fare_wait(with_validity(landed).filter("_valid"), landed=landed.count())


def zone_travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travel minutes between all pairs of zones, also those that no trip linked."""
    return trends.zone_travel_times(valid_trips(read_trip_records(spark, source_dir)), read_taxi_zones(spark, source_dir))


MISSING_FARE_RECOVERY_SQL = f"""WITH recovered AS (
  SELECT * REPLACE (round(total_amount - (extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge), 2) AS fare_amount)
  FROM trip_records
  WHERE (fare_amount IS NULL OR isnan(fare_amount)) AND isfinite(total_amount) AND isfinite(extra) AND isfinite(mta_tax)
    AND isfinite(tip_amount) AND isfinite(tolls_amount) AND isfinite(improvement_surcharge)
), {VALID_TRIPS_CTE.replace("FROM trip_records", "FROM recovered")}
SELECT row_ord, source_file, fare_amount AS recovered_fare, trip_duration_minutes, fare_per_mile FROM valid"""

_MEASURES = " UNION ALL ".join(f"SELECT month, '{m}' AS measure, {m} AS value FROM landed" for m in trends.DRIFT_MEASURES)

MONTHLY_FEATURE_DRIFT_SQL = f"""WITH {VALID_TRIPS_CTE}, landed AS (
  SELECT *, CAST(date_trunc('month', landed_at) AS DATE) AS month FROM valid
), months AS (
  SELECT month AS landed_month, lag(month) OVER (ORDER BY month) AS previous_month FROM (SELECT DISTINCT month FROM landed)
), steps AS (
  SELECT landed_month, previous_month, measure, value,
         CAST(month = landed_month AND value IS NOT NULL AS INTEGER) AS now,
         CAST(month = previous_month AND value IS NOT NULL AS INTEGER) AS before
  FROM ({_MEASURES}) JOIN months ON month = landed_month OR month = previous_month
  WHERE previous_month IS NOT NULL
), shares AS (
  SELECT *, sum(now) OVER up_to / nullif(sum(now) OVER whole, 0) - sum(before) OVER up_to / nullif(sum(before) OVER whole, 0) AS gap
  FROM steps WINDOW whole AS (PARTITION BY landed_month, measure), up_to AS (PARTITION BY landed_month, measure ORDER BY value)
)
SELECT landed_month, measure, previous_month, CAST(sum(now) AS BIGINT) AS value_count, max(abs(gap)) AS drift
FROM shares GROUP BY ALL"""

NEXT_FARE_WAIT_SQL = f"""WITH {VALID_TRIPS_CTE}, kept AS (
  SELECT * FROM ({KEPT_TRIPS_SQL}) WHERE year(tpep_pickup_datetime) = 2018
), waits AS (
  SELECT d.DOLocationID, CAST(hour(d.tpep_dropoff_datetime) AS INTEGER) AS dropoff_hour,
         date_diff('microsecond', d.tpep_dropoff_datetime, p.tpep_pickup_datetime) / 6e7 AS wait
  FROM kept d ASOF LEFT JOIN kept p
    ON d.DOLocationID = p.PULocationID AND d.tpep_dropoff_datetime <= p.tpep_pickup_datetime
)
SELECT CAST(DOLocationID AS BIGINT) AS DOLocationID, dropoff_hour, CAST(count(*) AS BIGINT) AS dropoffs,
       CAST(count(wait) AS BIGINT) AS followed, median(wait) AS median_wait_minutes
FROM waits GROUP BY ALL"""
