"""Report jobs over the valid trips of a folder of landed tables.

Each job takes ``(spark, source_dir)``.  The ``*_SQL`` constants state the same
result in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators import reports as R
from farelane.operators.features import valid_trips, with_validity
from farelane.plans.stages import VALID_TRIPS_CTE, _DROPOFF_TS, _PICKUP_TS
from farelane.sources.tables import read_taxi_zones, read_trip_records


def _valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_trips(read_trip_records(spark, source_dir))


def hourly_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean fare, speed and duration per pickup hour and weekend flag."""
    return R.hourly_weekday_profile(_valid(spark, source_dir))


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, share, fare and tip totals per payment code."""
    return R.payment_mix(_valid(spark, source_dir))


def zone_pickup_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup totals for every zone of the lookup, zones without trips included."""
    return R.zone_pickup_summary(_valid(spark, source_dir), read_taxi_zones(spark, source_dir))


def borough_flow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, mean fare and mean duration per (pickup, dropoff) borough pair."""
    return R.borough_flow_matrix(_valid(spark, source_dir), read_taxi_zones(spark, source_dir))


def top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 busiest zone-to-zone routes."""
    return R.top_routes(_valid(spark, source_dir), 20)


def route_fare_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips priced more than three standard deviations from their route's mean fare per mile."""
    return R.route_fare_outliers(_valid(spark, source_dir))


def daily_trip_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and mean fare per pickup date."""
    return R.daily_trip_series(_valid(spark, source_dir))


def rolling_7day_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing seven-day trip totals for every date of 2018."""
    return R.rolling_trips(_valid(spark, source_dir), "2018-01-01", "2018-12-31", 7)


def zone_daily_top5(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five busiest pickup zones of every 2018 date."""
    return R.zone_daily_top(_valid(spark, source_dir), 2018, 5)


def trip_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid trips with re-sent copies folded into their first copy."""
    landed = read_trip_records(spark, source_dir)
    return R.trip_copies(with_validity(landed).filter(F.col("_valid")), landed.count())


def duplicate_trip_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips the feed delivered more than once."""
    landed = read_trip_records(spark, source_dir)
    return R.duplicate_trip_groups(landed, landed.count())


def total_amount_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid trips whose total differs from fare plus charges by a cent or more."""
    return R.total_amount_reconciliation(_valid(spark, source_dir))


def tip_rate_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card trips per pickup hour: how often they tip and the mean tip rate."""
    return R.tip_rate_by_hour(_valid(spark, source_dir))


def fare_per_mile_distance_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean fare per mile and speed per trip distance band."""
    return R.fare_per_mile_distance_bands(_valid(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing date, rows that landed more than two days after their dropoff."""
    return R.late_arrival_report(read_trip_records(spark, source_dir))


def store_and_forward_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each vendor's trips that were stored and forwarded."""
    return R.store_and_forward_share(_valid(spark, source_dir))


def passenger_count_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per recorded passenger count, zero and missing included."""
    return R.passenger_count_distribution(_valid(spark, source_dir))


def airport_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips to and from each airport zone with mean fare, duration and flat-rate share."""
    return R.airport_trip_summary(_valid(spark, source_dir), read_taxi_zones(spark, source_dir))


def fare_cube_borough_hour_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip counts and fare totals over every grouping set of borough, hour and payment."""
    return R.fare_cube_borough_hour_payment(_valid(spark, source_dir), read_taxi_zones(spark, source_dir))


def vendor_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and mean fare per vendor and pickup month."""
    return R.vendor_monthly_revenue(_valid(spark, source_dir))


def monthly_zone_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-revenue pickup zones of each 2018 month, ties sharing a rank."""
    return R.monthly_zone_revenue_rank(_valid(spark, source_dir), 2018, 10)


def borough_hour_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean speed and distance per pickup borough and hour."""
    return R.borough_hour_speed(_valid(spark, source_dir), read_taxi_zones(spark, source_dir))


def zone_hour_of_week_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups per zone and hour of the week, with the weekly mean."""
    return R.zone_hour_of_week_demand(_valid(spark, source_dir))


def out_of_period_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid trips picked up outside 2018 (meter clock faults)."""
    return R.out_of_period_trips(_valid(spark, source_dir))


def landed_file_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file: rows, valid trips, re-sent rows and landing time."""
    landed = read_trip_records(spark, source_dir)
    return R.landed_file_summary(with_validity(landed), F.col("_valid"), landed.count())


def _with_valid(body: str) -> str:
    return f"WITH {VALID_TRIPS_CTE}\n{body}"


_FEED = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
         "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
         "tolls_amount, improvement_surcharge, total_amount")

HOURLY_WEEKDAY_PROFILE_SQL = _with_valid("""
SELECT pickup_hour, is_weekend, CAST(count(*) AS BIGINT) AS trips, avg(fare_amount) AS avg_fare,
       avg(speed_mph) AS avg_speed_mph, avg(trip_duration_minutes) AS avg_duration_minutes
FROM valid GROUP BY pickup_hour, is_weekend""")

PAYMENT_MIX_SQL = _with_valid("""
SELECT payment_type, CAST(count(*) AS BIGINT) AS trips,
       count(*) / (SELECT count(*) FROM valid) AS trip_share,
       sum(fare_amount) AS fare_total, coalesce(sum(tip_amount), 0e0) AS tip_total
FROM valid GROUP BY payment_type""")

ZONE_PICKUP_SUMMARY_SQL = _with_valid("""
, per_zone AS (
  SELECT PULocationID, count(*) AS trips, sum(fare_amount) AS fare_total, avg(trip_distance) AS avg_distance
  FROM valid GROUP BY PULocationID)
SELECT z.LocationID, z.Borough, z.Zone, CAST(coalesce(p.trips, 0) AS BIGINT) AS trips,
       coalesce(p.fare_total, 0e0) AS fare_total, p.avg_distance,
       coalesce(p.trips, 0) / (SELECT count(*) FROM valid) AS trip_share
FROM taxi_zones z LEFT JOIN per_zone p ON z.LocationID = p.PULocationID""")

BOROUGH_FLOW_MATRIX_SQL = _with_valid("""
SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough, CAST(count(*) AS BIGINT) AS trips,
       avg(fare_amount) AS avg_fare, avg(trip_duration_minutes) AS avg_duration_minutes
FROM valid v LEFT JOIN taxi_zones pz ON v.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON v.DOLocationID = dz.LocationID
GROUP BY 1, 2""")

TOP_ROUTES_SQL = _with_valid("""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, PULocationID, DOLocationID) AS INTEGER) AS rank,
       PULocationID, DOLocationID, trips, avg_fare, avg_distance
FROM (SELECT PULocationID, DOLocationID, CAST(count(*) AS BIGINT) AS trips, avg(fare_amount) AS avg_fare,
             avg(trip_distance) AS avg_distance FROM valid GROUP BY 1, 2)
ORDER BY trips DESC, PULocationID, DOLocationID LIMIT 20""")

ROUTE_FARE_OUTLIERS_SQL = _with_valid("""
, stats AS (
  SELECT PULocationID, DOLocationID, avg(fare_per_mile) AS route_mean, stddev_pop(fare_per_mile) AS route_std
  FROM valid GROUP BY 1, 2 HAVING count(*) >= 30 AND stddev_pop(fare_per_mile) > 0)
SELECT v.row_ord, v.PULocationID, v.DOLocationID, v.fare_per_mile, s.route_mean, s.route_std,
       (v.fare_per_mile - s.route_mean) / s.route_std AS z_score
FROM valid v JOIN stats s USING (PULocationID, DOLocationID)
WHERE abs(v.fare_per_mile - s.route_mean) > 3 * s.route_std""")

DAILY_TRIP_SERIES_SQL = _with_valid("""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trips,
       coalesce(sum(total_amount), 0e0) AS revenue, avg(fare_amount) AS avg_fare
FROM valid GROUP BY 1""")

ROLLING_7DAY_TRIPS_SQL = _with_valid("""
, days AS (SELECT CAST(d AS DATE) AS pickup_date
           FROM range(DATE '2018-01-01', DATE '2019-01-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS d, count(*) AS n FROM valid GROUP BY 1)
SELECT days.pickup_date,
       CAST(coalesce((SELECT n FROM daily WHERE daily.d = days.pickup_date), 0) AS BIGINT) AS trips_day,
       CAST(coalesce((SELECT sum(n) FROM daily WHERE daily.d BETWEEN days.pickup_date - 6 AND days.pickup_date), 0) AS BIGINT) AS trips_7d,
       coalesce((SELECT sum(n) FROM daily WHERE daily.d BETWEEN days.pickup_date - 6 AND days.pickup_date), 0) / 7e0 AS avg_7d
FROM days""")

ZONE_DAILY_TOP5_SQL = _with_valid("""
SELECT pickup_date, rank, PULocationID, trips FROM (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, CAST(count(*) AS BIGINT) AS trips,
         CAST(row_number() OVER (PARTITION BY CAST(tpep_pickup_datetime AS DATE)
                                 ORDER BY count(*) DESC, PULocationID) AS INTEGER) AS rank
  FROM valid WHERE year(tpep_pickup_datetime) = 2018 GROUP BY 1, 2)
WHERE rank <= 5""")

TRIP_DEDUP_SQL = _with_valid(f"""
SELECT min(t.row_ord) AS row_ord, CAST(count(*) AS BIGINT) AS copies
FROM trip_records t WHERE t.row_ord IN (SELECT row_ord FROM valid)
GROUP BY {_FEED}""")

DUPLICATE_TRIP_GROUPS_SQL = f"""
SELECT min(row_ord) AS first_row_ord, max(row_ord) AS last_row_ord, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM trip_records GROUP BY {_FEED} HAVING count(*) >= 2"""

TOTAL_AMOUNT_RECONCILIATION_SQL = _with_valid("""
SELECT row_ord, total_amount, component_sum, difference FROM (
  SELECT row_ord, total_amount,
         fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge AS component_sum,
         CAST(round(CAST(total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount
               + improvement_surcharge) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS difference
  FROM valid
  WHERE fare_amount IS NOT NULL AND extra IS NOT NULL AND mta_tax IS NOT NULL AND tip_amount IS NOT NULL
    AND tolls_amount IS NOT NULL AND improvement_surcharge IS NOT NULL AND total_amount IS NOT NULL)
WHERE difference <> 0""")

TIP_RATE_BY_HOUR_SQL = _with_valid("""
SELECT pickup_hour, CAST(count(*) AS BIGINT) AS trips, count_if(tip_amount > 0) / count(*) AS tipped_share,
       avg(tip_amount / fare_amount) AS avg_tip_rate
FROM valid WHERE payment_type = 1 AND tip_amount IS NOT NULL GROUP BY pickup_hour""")

FARE_PER_MILE_DISTANCE_BANDS_SQL = _with_valid("""
SELECT CASE WHEN trip_distance >= 20 THEN '20_plus' WHEN trip_distance >= 10 THEN '10_to_20'
            WHEN trip_distance >= 5 THEN '5_to_10' WHEN trip_distance >= 2 THEN '2_to_5'
            WHEN trip_distance >= 1 THEN '1_to_2' ELSE 'under_1' END AS band,
       CAST(count(*) AS BIGINT) AS trips, avg(fare_per_mile) AS avg_fare_per_mile, avg(speed_mph) AS avg_speed_mph
FROM valid GROUP BY 1""")

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT CAST(landed_at AS DATE) AS landed_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(lag_hours > 48) AS BIGINT) AS late_rows, max(lag_hours) AS max_lag_hours
FROM (SELECT landed_at, date_diff('microsecond', {_DROPOFF_TS}, landed_at) / 3.6e9 AS lag_hours
      FROM trip_records WHERE {_DROPOFF_TS} IS NOT NULL)
GROUP BY 1"""

STORE_AND_FORWARD_SHARE_SQL = _with_valid("""
SELECT VendorID, CAST(count(*) AS BIGINT) AS trips,
       CAST(count_if(upper(trim(store_and_fwd_flag)) = 'Y') AS BIGINT) AS flagged,
       count_if(upper(trim(store_and_fwd_flag)) = 'Y') / count(*) AS flagged_share
FROM valid GROUP BY VendorID""")

PASSENGER_COUNT_DISTRIBUTION_SQL = _with_valid("""
SELECT passenger_count, CAST(count(*) AS BIGINT) AS trips, count(*) / (SELECT count(*) FROM valid) AS share
FROM valid GROUP BY passenger_count""")

AIRPORT_TRIP_SUMMARY_SQL = _with_valid("""
, ends AS (
  SELECT PULocationID AS LocationID, 'pickup' AS direction, fare_amount, trip_duration_minutes, RatecodeID FROM valid
  UNION ALL
  SELECT DOLocationID, 'dropoff', fare_amount, trip_duration_minutes, RatecodeID FROM valid)
SELECT LocationID, direction, CAST(count(*) AS BIGINT) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_duration_minutes) AS avg_duration_minutes,
       count_if(coalesce(RatecodeID = 2, false)) / count(*) AS flat_rate_share
FROM ends WHERE LocationID IN (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airports')
GROUP BY 1, 2""")

FARE_CUBE_BOROUGH_HOUR_PAYMENT_SQL = _with_valid("""
SELECT CAST(grouping(z.Borough, v.pickup_hour, v.payment_type) AS INTEGER) AS grouping_level,
       z.Borough AS pickup_borough, v.pickup_hour, v.payment_type,
       CAST(count(*) AS BIGINT) AS trips, sum(v.fare_amount) AS fare_total
FROM valid v LEFT JOIN taxi_zones z ON v.PULocationID = z.LocationID
GROUP BY CUBE (z.Borough, v.pickup_hour, v.payment_type)""")

VENDOR_MONTHLY_REVENUE_SQL = _with_valid("""
SELECT VendorID, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, CAST(count(*) AS BIGINT) AS trips,
       coalesce(sum(total_amount), 0e0) AS revenue, avg(fare_amount) AS avg_fare
FROM valid GROUP BY 1, 2""")

MONTHLY_ZONE_REVENUE_RANK_SQL = _with_valid("""
SELECT month, PULocationID, revenue, rank FROM (
  SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, PULocationID,
         sum(total_amount) AS revenue,
         CAST(rank() OVER (PARTITION BY CAST(date_trunc('month', tpep_pickup_datetime) AS DATE)
                           ORDER BY sum(total_amount) DESC NULLS LAST) AS INTEGER) AS rank
  FROM valid WHERE year(tpep_pickup_datetime) = 2018 GROUP BY 1, 2)
WHERE rank <= 10""")

BOROUGH_HOUR_SPEED_SQL = _with_valid("""
SELECT z.Borough AS pickup_borough, v.pickup_hour, CAST(count(*) AS BIGINT) AS trips,
       avg(v.speed_mph) AS avg_speed_mph, avg(v.trip_distance) AS avg_distance
FROM valid v LEFT JOIN taxi_zones z ON v.PULocationID = z.LocationID GROUP BY 1, 2""")

ZONE_HOUR_OF_WEEK_DEMAND_SQL = _with_valid("""
, weeks AS (SELECT PULocationID, count(DISTINCT date_trunc('week', tpep_pickup_datetime)) AS w
            FROM valid GROUP BY 1)
SELECT v.PULocationID, CAST(v.pickup_day_of_week * 24 + v.pickup_hour AS INTEGER) AS hour_of_week,
       CAST(count(*) AS BIGINT) AS trips, count(*) / any_value(weeks.w) AS avg_per_week
FROM valid v JOIN weeks USING (PULocationID) GROUP BY 1, 2""")

OUT_OF_PERIOD_TRIPS_SQL = _with_valid("""
SELECT row_ord, source_file, tpep_pickup_datetime AS pickup FROM valid
WHERE tpep_pickup_datetime < TIMESTAMP '2018-01-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'""")

LANDED_FILE_SUMMARY_SQL = _with_valid(f"""
, firsts AS (
  SELECT arg_min(source_file, row_ord) AS source_file, count(*) AS n FROM trip_records GROUP BY {_FEED})
SELECT t.source_file, max(t.landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(t.row_ord IN (SELECT row_ord FROM valid)) AS BIGINT) AS valid_trips,
       CAST(count(*) - coalesce((SELECT count(*) FROM firsts f WHERE f.source_file = t.source_file), 0) AS BIGINT)
         AS resent_rows
FROM trip_records t GROUP BY t.source_file""")


def approx_distinct_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct routes per pickup borough."""
    from farelane.operators.sketches import approx_distinct_routes as estimate

    return estimate(_valid(spark, source_dir), read_taxi_zones(spark, source_dir))


def approx_fare_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate fare quartiles per pickup hour."""
    from farelane.operators.sketches import approx_fare_quantiles as estimate

    return estimate(_valid(spark, source_dir))


def heavy_hitter_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes carrying at least 0.2% of valid trips."""
    from farelane.operators.sketches import heavy_hitter_routes as find

    return find(_valid(spark, source_dir), 0.002)


def sampled_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue estimated from a reproducible 5% sample of valid trips."""
    from farelane.operators.sketches import sampled_monthly_revenue as estimate

    return estimate(_valid(spark, source_dir), 0.05)


def speed_median_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and 90th percentile of speed per pickup hour."""
    from farelane.operators.sketches import speed_median_by_hour as exact

    return exact(_valid(spark, source_dir))


def vendor_clock_fault_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor and landing month, the share of landed rows with a faulty meter clock."""
    return R.vendor_clock_fault_rate(read_trip_records(spark, source_dir))


VENDOR_CLOCK_FAULT_RATE_SQL = f"""
SELECT VendorID, CAST(date_trunc('month', landed_at) AS DATE) AS landed_month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(coalesce(year(p) <> 2018, false) OR coalesce(d < p, false)) AS BIGINT) AS clock_faults,
       count_if(coalesce(year(p) <> 2018, false) OR coalesce(d < p, false)) / count(*) AS fault_share
FROM (SELECT VendorID, landed_at, {_PICKUP_TS} AS p, {_DROPOFF_TS} AS d FROM trip_records)
GROUP BY 1, 2"""


def zone_speed_percentiles_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and 90th percentile of speed per pickup zone and hour."""
    from farelane.operators.sketches import zone_speed_percentiles_by_hour as exact

    return exact(_valid(spark, source_dir))


ZONE_SPEED_PERCENTILES_BY_HOUR_SQL = _with_valid("""
SELECT PULocationID, pickup_hour, CAST(count(*) AS BIGINT) AS trips, median(speed_mph) AS median_speed,
       quantile_disc(speed_mph, 0.9) AS p90_speed
FROM valid GROUP BY PULocationID, pickup_hour""")

SPEED_MEDIAN_BY_HOUR_SQL = _with_valid("""
SELECT pickup_hour, CAST(count(*) AS BIGINT) AS trips, median(speed_mph) AS median_speed,
       quantile_disc(speed_mph, 0.9) AS p90_speed
FROM valid GROUP BY pickup_hour""")

HEAVY_HITTER_ROUTES_SQL = _with_valid("""
SELECT PULocationID, DOLocationID, CAST(count(*) AS DOUBLE) AS est_trips FROM valid
GROUP BY 1, 2 HAVING count(*) >= 0.002 * (SELECT count(*) FROM valid)""")


def fare_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out fare predictions from a gradient-boosted tree model."""
    from farelane.operators.learn import fare_regression as fit_and_score

    return fit_and_score(_valid(spark, source_dir))


def duration_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out trip-duration predictions from pickup-time features."""
    from farelane.operators.learn import duration_regression as fit_and_score

    return fit_and_score(_valid(spark, source_dir))


def payment_type_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out card probabilities for card and cash trips."""
    from farelane.operators.learn import payment_type_classifier as fit_and_score

    return fit_and_score(_valid(spark, source_dir))


def pickup_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """k-means clusters of valid trips by hour, distance, duration and fare."""
    from farelane.operators.learn import pickup_kmeans as cluster

    return cluster(_valid(spark, source_dir))


def zone_hour_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly pickups per zone for 2018-12-04 to 2018-12-31, from trips picked up before."""
    from farelane.operators.forecast import seasonal_median_forecast

    valid = _valid(spark, source_dir)
    from pyspark.sql import functions as F

    history = valid.filter(F.col("tpep_pickup_datetime") < F.lit("2018-12-04 00:00:00").cast("timestamp_ntz"))
    return seasonal_median_forecast(history, read_taxi_zones(spark, source_dir), "2018-12-04 00:00:00", 672)


def zone_flow_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of every zone over the directed graph of valid trip flows."""
    from farelane.operators.graph import flow_edges, pagerank

    nodes = read_taxi_zones(spark, source_dir).select(F.col("LocationID").alias("node"))
    ranks = pagerank(flow_edges(_valid(spark, source_dir), nodes), nodes)
    return ranks.select(F.col("node").alias("LocationID"), "pagerank")


def route_connected_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of zones linked by at least 20 trips (both directions)."""
    from farelane.operators.graph import connected_components, route_links

    nodes = read_taxi_zones(spark, source_dir).select(F.col("LocationID").alias("node"))
    parts = connected_components(route_links(_valid(spark, source_dir), 20), nodes)
    return parts.select(F.col("node").alias("LocationID"), "component_id", "component_size")


def _valid_as_landed(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_validity(read_trip_records(spark, source_dir)).filter("_valid")


def revenue_arrival_triangle(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each pickup month's revenue had landed by each later month."""
    return R.revenue_arrival_triangle(_valid_as_landed(spark, source_dir), read_trip_records(spark, source_dir).count())


def fleet_peak_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most trips under way at once in every hour of 2018."""
    landed = read_trip_records(spark, source_dir).count()
    return R.fleet_peak_by_hour(_valid_as_landed(spark, source_dir), "2018-01-01 00:00:00", 8760, landed)


def feed_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, non-finite and distinct values and the range of every feed column."""
    return R.feed_column_profile(read_trip_records(spark, source_dir))


def zone_pair_trip_time_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median trip minutes between every pair of boroughs by hour of day."""
    from farelane.operators.sketches import borough_pair_trip_times

    return borough_pair_trip_times(_valid(spark, source_dir), read_taxi_zones(spark, source_dir))


# The valid trips without re-sent copies.
KEPT_TRIPS_SQL = f"SELECT * FROM valid WHERE row_ord IN (SELECT min(row_ord) FROM trip_records GROUP BY {_FEED})"

REVENUE_ARRIVAL_TRIANGLE_SQL = _with_valid(f""", monthly AS (
  SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
         CAST(date_trunc('month', landed_at) AS DATE) AS landed_month,
         CAST(count(*) AS BIGINT) AS trips, coalesce(sum(total_amount), 0e0) AS revenue
  FROM ({KEPT_TRIPS_SQL}) GROUP BY 1, 2
)
SELECT *, CAST(sum(trips) OVER so_far AS BIGINT) AS trips_to_date, sum(revenue) OVER so_far AS revenue_to_date,
       sum(trips) OVER so_far / sum(trips) OVER (PARTITION BY pickup_month) AS landed_share
FROM monthly WINDOW so_far AS (PARTITION BY pickup_month ORDER BY landed_month)""")

FLEET_PEAK_BY_HOUR_SQL = _with_valid(f""", kept AS ({KEPT_TRIPS_SQL}), hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start
), instants AS (
  SELECT hour_start AS moment FROM hours UNION SELECT tpep_pickup_datetime FROM kept WHERE year(tpep_pickup_datetime) = 2018
), levels AS (
  SELECT moment, count(k.row_ord) AS level FROM instants
  LEFT JOIN kept k ON k.tpep_pickup_datetime <= moment AND k.tpep_dropoff_datetime > moment GROUP BY moment
), peaks AS (
  SELECT date_trunc('hour', moment) AS hour_start, max(level) AS peak_trips, arg_min(moment, (-level, moment)) AS peak_at
  FROM levels GROUP BY 1
), shares AS (
  SELECT hour_start, sum(date_diff('microsecond', greatest(hour_start, tpep_pickup_datetime),
                         least(hour_start + INTERVAL 1 HOUR, tpep_dropoff_datetime))) / 3.6e9 AS avg_trips
  FROM hours JOIN kept ON tpep_pickup_datetime < hour_start + INTERVAL 1 HOUR AND tpep_dropoff_datetime > hour_start
  GROUP BY hour_start
)
SELECT hour_start, CAST(peak_trips AS BIGINT) AS peak_trips, peak_at, coalesce(avg_trips, 0e0) AS avg_trips
FROM peaks LEFT JOIN shares USING (hour_start)""")


def _profile_sql(name: str) -> str:
    if name.startswith("tpep_") or name == "store_and_fwd_flag":
        infinite, number = "false", "CAST(NULL AS DOUBLE)"
    else:
        infinite, number = f"NOT isfinite(CAST({name} AS DOUBLE))", f"CAST({name} AS DOUBLE)"
    return f"""SELECT '{name}' AS column_name, CAST(count(*) - count({name}) AS BIGINT) AS nulls,
  CAST(count(*) FILTER ({infinite}) AS BIGINT) AS non_finite, CAST(count(DISTINCT {name}) AS BIGINT) AS distinct_values,
  min({number}) FILTER (NOT {infinite}) AS min_value, max({number}) FILTER (NOT {infinite}) AS max_value FROM trip_records"""


FEED_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(name) for name in _FEED.split(", "))

ZONE_PAIR_TRIP_TIME_MATRIX_SQL = _with_valid(""", boroughs AS (SELECT DISTINCT Borough FROM taxi_zones), named AS (
  SELECT p.Borough AS a, d.Borough AS b, pickup_hour AS h, trip_duration_minutes AS minutes
  FROM valid JOIN taxi_zones p ON p.LocationID = PULocationID JOIN taxi_zones d ON d.LocationID = DOLocationID
)
SELECT x.Borough AS pickup_borough, y.Borough AS dropoff_borough, CAST(hour AS INTEGER) AS pickup_hour,
       CAST(count(minutes) AS BIGINT) AS trips, median(minutes) AS median_minutes
FROM boroughs x CROSS JOIN boroughs y CROSS JOIN range(24) hours(hour)
LEFT JOIN named ON a = x.Borough AND b = y.Borough AND h = hour GROUP BY ALL""")
