"""Small hand-made trip rows with known outcomes.  All values are made up for
the tests; the columns follow the landed trip table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farelane.config import FEED_COLUMNS

TRIP_SCHEMA = (
    "row_ord bigint, source_file string, landed_at timestamp_ntz, VendorID bigint, tpep_pickup_datetime string, "
    "tpep_dropoff_datetime string, passenger_count bigint, trip_distance double, RatecodeID bigint, "
    "store_and_fwd_flag string, PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double"
)

LANDED = dt.datetime(2018, 1, 9, 0, 40)

# (row_ord, pickup, dropoff, passengers, distance, PU, DO, payment, fare, note)
BOUNDARY_ROWS = [
    (1, "2018-01-06 10:00:00", "2018-01-06 10:30:00", 1, 5.0, 1, 265, 2, 20.0, "keep: Saturday and zone bounds"),
    (2, "2018-01-05 23:59:30", "2018-01-06 00:00:30", 2, 0.5, 100, 100, 1, 4.0, "keep: exactly one minute"),
    (3, "2018-01-07 08:00:00", "2018-01-07 09:15:00", None, 100.0, 265, 1, None, 500.0, "keep: upper bounds"),
    (4, "2018-10-06 10:15:00", "2018-10-06 10:45:00", 0, 3.0, 50, 50, 2, 12.0, "keep: time key of row 1"),
    (5, "2018-02-06 10:00:00", "2018-02-06 10:15:00", 1, 2.0, 50, 50, None, 9.0, "keep: weekday"),
    (6, "2018-01-06 10:00:00", "2018-01-06 10:30:00", 1, 5.0, 1, 265, 2, 20.0, "keep: duplicate of row 1"),
    (7, "2018-01-08 09:00:00", "2018-01-08 09:30:00", 1, 5.0, 50, 50, 1, None, "no fare"),
    (8, "2018-01-08 09:00:00", "2018-01-08 09:30:00", 1, None, 50, 50, 1, 20.0, "no distance"),
    (9, None, "2018-01-08 09:30:00", 1, 5.0, 50, 50, 1, 20.0, "no pickup"),
    (10, "not-a-date", "2018-01-08 09:30:00", 1, 5.0, 50, 50, 1, 20.0, "bad pickup"),
    (11, "2018-01-08 09:00:00", "2018-01-08 09:30:00", 1, 5.0, 50, 50, 1, 0.0, "zero fare"),
    (12, "2018-01-08 09:00:00", "2018-01-08 09:30:00", 1, 5.0, 50, 50, 1, 500.01, "fare too high"),
    (13, "2018-01-08 09:00:00", "2018-01-08 09:30:00", 1, 0.0, 50, 50, 1, 20.0, "zero distance"),
    (14, "2018-01-08 09:00:00", "2018-01-08 12:00:00", 1, 100.01, 50, 50, 1, 20.0, "too far"),
    (15, "2018-01-08 09:00:00", "2018-01-08 09:30:00", 1, 5.0, 0, 50, 1, 20.0, "zone 0"),
    (16, "2018-01-08 09:00:00", "2018-01-08 09:30:00", 1, 5.0, 50, 266, 1, 20.0, "zone 266"),
    (17, "2018-01-08 09:00:00", "2018-01-08 09:30:00", 1, 5.0, 50, None, 1, 20.0, "no zone"),
    (18, "2018-01-08 09:00:00", "2018-01-08 09:00:59", 1, 0.1, 50, 50, 4, 3.0, "59 seconds"),
    (19, "2018-01-08 09:00:00", "2018-01-08 09:00:00", 1, 5.0, 50, 50, 1, 20.0, "zero duration"),
    (20, "2018-01-08 09:00:00", "2018-01-08 08:30:00", 1, 5.0, 50, 50, 1, 20.0, "negative duration"),
    (21, "2018-01-08 09:00:00", None, 1, 5.0, 50, 50, 1, 20.0, "no dropoff"),
    (22, "2018-01-08 09:00:00", "2018-01-08 09:30:00", 1, 40.5, 50, 50, 1, 90.0, "81 mph"),
]

EXPECTED_REASONS = {
    7: "missing_fare", 8: "missing_distance", 9: "missing_pickup", 10: "bad_pickup", 11: "fare_range",
    12: "fare_range", 13: "distance_range", 14: "distance_range", 15: "zone_range", 16: "zone_range",
    17: "zone_range", 18: "anomaly", 19: "anomaly", 20: "anomaly", 21: "anomaly", 22: "anomaly",
}

EXPECTED_DIM_PAYMENT = {(2, 1), (1, 2), (None, 3)}
EXPECTED_DIM_TIME = {(10, 6, True, 1), (23, 5, False, 2), (8, 7, True, 3), (10, 6, False, 4)}
# (time_id, payment_id, fare, distance, minutes, speed, fare_per_mile, passengers) of rows 1-6.
EXPECTED_FACT = [
    (1, 1, 20.0, 5.0, 30.0, 10.0, 4.0, 1),
    (2, 2, 4.0, 0.5, 1.0, 30.0, 8.0, 2),
    (3, 3, 500.0, 100.0, 75.0, 80.0, 5.0, None),
    (1, 1, 12.0, 3.0, 30.0, 6.0, 4.0, 0),
    (4, 3, 9.0, 2.0, 15.0, 8.0, 4.5, 1),
    (1, 1, 20.0, 5.0, 30.0, 10.0, 4.0, 1),
]


def trip_row(row_ord, pickup, dropoff, passengers, distance, pu, do, payment, fare, **extra):
    values = {
        "row_ord": row_ord, "source_file": extra.get("source_file", "yellow-test-20180108.csv"),
        "landed_at": extra.get("landed_at", LANDED), "VendorID": extra.get("VendorID", 1),
        "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff, "passenger_count": passengers,
        "trip_distance": distance, "RatecodeID": extra.get("RatecodeID", 1),
        "store_and_fwd_flag": extra.get("store_and_fwd_flag", "N"), "PULocationID": pu, "DOLocationID": do,
        "payment_type": payment, "fare_amount": fare, "extra": extra.get("extra", 0.5),
        "mta_tax": extra.get("mta_tax", 0.5), "tip_amount": extra.get("tip_amount", 0.0),
        "tolls_amount": extra.get("tolls_amount", 0.0), "improvement_surcharge": extra.get("improvement_surcharge", 0.3),
        "total_amount": extra.get("total_amount", None if fare is None else fare + 1.3),
    }
    order = ["row_ord", "source_file", "landed_at", *FEED_COLUMNS]
    return tuple(values[c] for c in order)


def boundary_trips(spark: SparkSession) -> DataFrame:
    rows = [trip_row(*r[:9]) for r in BOUNDARY_ROWS]
    return spark.createDataFrame(rows, TRIP_SCHEMA)
