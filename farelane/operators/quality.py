"""Cleaning rules, the rejection reasons behind them, and stage attrition counts.

Cleaning is one projection plus one filter, so it fuses with the scan into a
single whole-stage-codegen span and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.config import DEFAULT_CLEAN, PICKUP, CleanRules
from farelane.functions.times import parse_feed_time

# Rejection reasons, in the order the rules are tested.
REASON_MISSING_FARE = "missing_fare"
REASON_MISSING_DISTANCE = "missing_distance"
REASON_MISSING_PICKUP = "missing_pickup"
REASON_BAD_PICKUP = "bad_pickup"
REASON_FARE_RANGE = "fare_range"
REASON_DISTANCE_RANGE = "distance_range"
REASON_ZONE_RANGE = "zone_range"
REASON_ANOMALY = "anomaly"


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def in_open_closed(c: Column, lo: float, hi: float) -> Column:
    """``lo < c <= hi``; NaN and infinities fall outside, null gives null."""
    return (c > F.lit(lo)) & (c <= F.lit(hi)) & ~F.isnan(c)


def zones_valid(rules: CleanRules = DEFAULT_CLEAN, pickup: str = "PULocationID", dropoff: str = "DOLocationID") -> Column:
    """Both zone IDs inside ``[zone_min, zone_max]``; null when a zone is missing
    (a filter drops it, and the conjuncts stay visible to scan pushdown)."""
    pu, do = F.col(pickup), F.col(dropoff)
    return pu.between(rules.zone_min, rules.zone_max) & do.between(rules.zone_min, rules.zone_max)


def clean_reason(rules: CleanRules = DEFAULT_CLEAN, parsed_pickup: Column | None = None) -> Column:
    """The first cleaning rule a raw row fails, or null when it passes them all."""
    fare, distance, pickup_text = F.col("fare_amount"), F.col("trip_distance"), F.col(PICKUP)
    parsed = parsed_pickup if parsed_pickup is not None else parse_feed_time(pickup_text)
    return (
        F.when(_missing(fare), REASON_MISSING_FARE)
        .when(_missing(distance), REASON_MISSING_DISTANCE)
        .when(pickup_text.isNull(), REASON_MISSING_PICKUP)
        .when(parsed.isNull(), REASON_BAD_PICKUP)
        .when(~in_open_closed(fare, rules.fare_min, rules.fare_max), REASON_FARE_RANGE)
        .when(~in_open_closed(distance, rules.distance_min, rules.distance_max), REASON_DISTANCE_RANGE)
        .when(~F.coalesce(zones_valid(rules), F.lit(False)), REASON_ZONE_RANGE)
    )


def clean_predicate(rules: CleanRules = DEFAULT_CLEAN, parsed_pickup: Column | None = None) -> Column:
    """True for rows that survive cleaning, false or null otherwise.

    A plain conjunction, so the range tests on raw columns reach the parquet
    scan as pushed filters."""
    fare, distance = F.col("fare_amount"), F.col("trip_distance")
    parsed = parsed_pickup if parsed_pickup is not None else parse_feed_time(PICKUP)
    return (
        in_open_closed(fare, rules.fare_min, rules.fare_max)
        & in_open_closed(distance, rules.distance_min, rules.distance_max)
        & zones_valid(rules)
        & parsed.isNotNull()
    )


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Append columns evaluated exactly once per row.

    The columns come out of a one-row generator (``inline``), so the optimizer
    cannot push later filters on them below this step by copying the
    expressions into each predicate: an expensive parse stays one evaluation
    per row however often later steps refer to it.  Filters on the other
    columns still reach the scan."""
    fields = [c.alias(name) for name, c in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def drop_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null or NaN."""
    return df.na.drop(subset=cols)


def filter_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Keep ``lo < col <= hi``."""
    return df.filter(in_open_closed(F.col(col), lo, hi))


def filter_zones(df: DataFrame, rules: CleanRules = DEFAULT_CLEAN) -> DataFrame:
    """Keep rows whose pickup and dropoff zones both lie in the zone range."""
    return df.filter(zones_valid(rules))


def coerce_timestamp(df: DataFrame, col: str = PICKUP) -> DataFrame:
    """Parse ``col`` by the feed time rule and drop rows whose text does not parse."""
    parsed = with_columns_once(df, {"_parsed": parse_feed_time(col)}).filter(F.col("_parsed").isNotNull())
    return parsed.withColumn(col, F.col("_parsed")).drop("_parsed")


def clean_trips(df: DataFrame, rules: CleanRules = DEFAULT_CLEAN) -> DataFrame:
    """Keep rows with a valid pickup, fare and distance in range and valid zones.

    Every column keeps its value except the pickup, which becomes ``timestamp_ntz``.
    Repeated trips are all kept.  The pickup is parsed once per row.
    """
    timed = with_columns_once(df, {"_pickup_ts": parse_feed_time(PICKUP)})
    kept = timed.filter(clean_predicate(rules, F.col("_pickup_ts")))
    return kept.withColumn(PICKUP, F.col("_pickup_ts")).drop("_pickup_ts")
