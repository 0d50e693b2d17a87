"""Column names, types and the thresholds of the trip feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 17 columns of a trip feed file, in feed order.
FEED_COLUMNS: tuple[str, ...] = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)

INTEGER_FEED_COLUMNS = frozenset(
    {"VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID", "payment_type"}
)
DOUBLE_FEED_COLUMNS = frozenset(
    {
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
    }
)
TEXT_FEED_COLUMNS = frozenset({"tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag"})

# The floating-point money and distance columns, in feed order.
MONEY_AND_DISTANCE_COLUMNS: tuple[str, ...] = tuple(c for c in FEED_COLUMNS if c in DOUBLE_FEED_COLUMNS)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ORDER_COLUMN = "row_ord"

# The eight feed columns the star load reads; a load without any of them fails.
STAR_REQUIRED_COLUMNS: tuple[str, ...] = (
    PICKUP,
    DROPOFF,
    "passenger_count",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
)

# Columns of the trip fact, in order.
FACT_COLUMNS: tuple[str, ...] = (
    "time_id",
    "payment_id",
    "fare_amount",
    "trip_distance",
    "trip_duration_minutes",
    "speed_mph",
    "fare_per_mile",
    "passenger_count",
)

# Columns the tolerant loader keeps when they exist, in order.
TOLERANT_FACT_COLUMNS: tuple[str, ...] = (
    "time_id",
    "payment_id",
    "fare_amount",
    "trip_distance",
    "passenger_count",
)

DERIVED_COLUMNS: tuple[str, ...] = (
    "trip_duration_minutes",
    "speed_mph",
    "fare_per_mile",
    "pickup_hour",
    "pickup_day_of_week",
    "is_weekend",
)


def feed_type(name: str) -> T.DataType:
    """Spark type of a feed column as the loader types it."""
    if name in INTEGER_FEED_COLUMNS:
        return T.LongType()
    if name in DOUBLE_FEED_COLUMNS:
        return T.DoubleType()
    return T.StringType()


@dataclass(frozen=True)
class CleanRules:
    """Thresholds of the cleaning stage; ranges are open below and closed above."""

    fare_min: float = 0.0
    fare_max: float = 500.0
    distance_min: float = 0.0
    distance_max: float = 100.0
    zone_min: int = 1
    zone_max: int = 265


@dataclass(frozen=True)
class AnomalyRules:
    """Thresholds of the anomaly filter applied after enrichment."""

    max_speed_mph: float = 80.0
    min_duration_minutes: float = 1.0


@dataclass(frozen=True)
class SampleRules:
    """The manual sample run: cap the feed and gate its size before loading."""

    row_limit: int = 1000
    min_rows: int = 100
    max_rows: int = 1000


DEFAULT_CLEAN = CleanRules()
DEFAULT_ANOMALY = AnomalyRules()
DEFAULT_SAMPLE = SampleRules()

# Dimension tables are written before the fact so that every written key resolves.
STAR_WRITE_ORDER: tuple[str, ...] = ("dim_time", "dim_payment", "fact_trips")
JDBC_BATCH_SIZE = 1000
