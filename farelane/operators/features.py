"""Enrichment: trip measures, pickup calendar features and the anomaly filter.

All steps are narrow (``withColumns`` and ``filter``), so cleaning plus
enrichment compiles into one codegen stage over the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.config import DEFAULT_ANOMALY, DEFAULT_CLEAN, DROPOFF, PICKUP, AnomalyRules, CleanRules
from farelane.functions.times import parse_feed_time
from farelane.functions.trip_math import (
    day_of_week,
    duration_minutes,
    fare_per_mile,
    hour_of_day,
    is_weekend,
    speed_mph,
)
from farelane.functions.values import finite_or_null
from farelane.operators.quality import clean_trips, with_columns_once


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def nullify_non_finite(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN, +Infinity and -Infinity with null in ``cols`` (default: every
    floating-point column).  No row is dropped and column order is kept."""
    targets = set(floating_columns(df) if cols is None else cols)
    return df.select(*[finite_or_null(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def anomaly_predicate(rules: AnomalyRules = DEFAULT_ANOMALY) -> Column:
    """True for trips within the speed and duration limits; null measures fail."""
    ok = (F.col("speed_mph") <= F.lit(rules.max_speed_mph)) & (
        F.col("trip_duration_minutes") >= F.lit(rules.min_duration_minutes)
    )
    return F.coalesce(ok, F.lit(False))


def filter_anomalies(df: DataFrame, rules: AnomalyRules = DEFAULT_ANOMALY) -> DataFrame:
    """Keep trips with ``speed_mph <= max`` and ``trip_duration_minutes >= min``."""
    return df.filter(anomaly_predicate(rules))


def with_trip_features(df: DataFrame) -> DataFrame:
    """Parse the dropoff and derive the six trip features, then null out
    non-finite doubles.  Expects a parsed (``timestamp_ntz``) pickup column.

    Features are computed in one projection and made finite in the next, so
    each expression appears once in the generated code."""
    out = df
    if df.schema[DROPOFF].dataType == T.StringType():
        out = with_columns_once(df, {"_dropoff_ts": parse_feed_time(DROPOFF)})
        out = out.withColumn(DROPOFF, F.col("_dropoff_ts")).drop("_dropoff_ts")
    out = out.withColumn("trip_duration_minutes", duration_minutes(PICKUP, DROPOFF))
    out = out.withColumns(
        {
            "speed_mph": speed_mph("trip_distance", "trip_duration_minutes"),
            "fare_per_mile": fare_per_mile("fare_amount", "trip_distance"),
            "pickup_hour": hour_of_day(PICKUP),
            "pickup_day_of_week": day_of_week(PICKUP),
            "is_weekend": is_weekend(PICKUP),
        }
    )
    return nullify_non_finite(out)


def enrich_trips(df: DataFrame, rules: AnomalyRules = DEFAULT_ANOMALY) -> DataFrame:
    """Derive duration, speed, fare per mile and pickup calendar features for
    cleaned trips, then drop anomalous trips.  The rows kept are the valid trips.

    The anomaly test runs on the finite measures: a NaN or infinite speed or
    duration counts as missing and fails."""
    return with_trip_features(df).filter(anomaly_predicate(rules))


def valid_trips(
    raw: DataFrame, clean: CleanRules = DEFAULT_CLEAN, anomaly: AnomalyRules = DEFAULT_ANOMALY
) -> DataFrame:
    """Landed rows -> cleaned -> enriched: the valid trips every report is built on."""
    return enrich_trips(clean_trips(raw, clean), anomaly)


def is_valid_trip(
    clean: CleanRules = DEFAULT_CLEAN,
    anomaly: AnomalyRules = DEFAULT_ANOMALY,
    pickup_ts: Column | None = None,
    dropoff_ts: Column | None = None,
) -> Column:
    """True for a landed row that would survive cleaning and enrichment (never null).

    An expression over the raw columns, for jobs that must keep the landed
    values (copy detection, per-file monitoring) while knowing which rows are
    valid trips; pass already parsed times to avoid parsing again.  Cleaning
    guarantees a finite distance, and a duration from two timestamps is always
    finite, so the measures need no finiteness guard."""
    from farelane.operators.quality import clean_predicate

    pickup = pickup_ts if pickup_ts is not None else parse_feed_time(PICKUP)
    dropoff = dropoff_ts if dropoff_ts is not None else parse_feed_time(DROPOFF)
    minutes = duration_minutes(pickup, dropoff)
    speed = speed_mph("trip_distance", minutes)
    passes = (speed <= F.lit(anomaly.max_speed_mph)) & (minutes >= F.lit(anomaly.min_duration_minutes))
    return F.coalesce(clean_predicate(clean, pickup) & passes, F.lit(False))


def with_validity(raw: DataFrame, flag: str = "_valid") -> DataFrame:
    """Landed rows, unchanged, plus a boolean ``flag`` column: is it a valid trip.
    Both times are parsed once per row."""
    from farelane.operators.quality import with_columns_once

    timed = with_columns_once(raw, {"_pickup_ts": parse_feed_time(PICKUP), "_dropoff_ts": parse_feed_time(DROPOFF)})
    valid = is_valid_trip(pickup_ts=F.col("_pickup_ts"), dropoff_ts=F.col("_dropoff_ts"))
    return timed.withColumn(flag, valid).drop("_pickup_ts", "_dropoff_ts")


StageCounts = dict[str, dict[str, int]]


def counted_trips(
    raw: DataFrame, clean: CleanRules = DEFAULT_CLEAN, anomaly: AnomalyRules = DEFAULT_ANOMALY
) -> tuple[DataFrame, Callable[[], StageCounts]]:
    """The valid trips of ``raw``, and a function that gives the rows each stage received and passed on.

    The counts come with the first action on the trips, not from scans of their own;
    call the function after it."""
    seen = [Observation() for _ in range(3)]

    def observed(df: DataFrame, k: int) -> DataFrame:
        return df.observe(seen[k], F.count(F.lit(1)).alias("n"))

    cleaned = observed(clean_trips(observed(raw, 0), clean), 1)
    valid = observed(enrich_trips(cleaned, anomaly), 2)

    def counts() -> StageCounts:
        n_in, n_clean, n_valid = (o.get["n"] for o in seen)
        return {"clean": {"rows_in": n_in, "rows_out": n_clean}, "enrich": {"rows_in": n_clean, "rows_out": n_valid}}

    return valid, counts


def attrition_frame(spark: SparkSession, counts: StageCounts) -> DataFrame:
    """The counts of :func:`counted_trips` as rows ``stage, rows_in, rows_out, rows_removed``."""
    rows = [(stage, c["rows_in"], c["rows_out"], c["rows_in"] - c["rows_out"]) for stage, c in counts.items()]
    return spark.createDataFrame(rows, "stage string, rows_in bigint, rows_out bigint, rows_removed bigint")
