"""Hourly pickup demand per zone, forecast from earlier weeks.

The forecast for a zone and hour is a weighted median of that zone's pickups at
the same hour of the week in every earlier week, weeks without pickups counted
as zero.  A week's weight halves with every ``half_life`` weeks of age, so the
whole history counts and recent weeks count most.  The median minimises absolute
error and is robust to one unusual week.  Trips are counted first (zone x hour);
everything after that works on one number per zone, hour of the week and week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.config import PICKUP
from farelane.functions.times import floor_hour, micros_between
from farelane.session import materialize

WEEK_HOURS = 7 * 24


def hourly_zone_counts(valid: DataFrame) -> DataFrame:
    hour = floor_hour(PICKUP).alias("hour_start")
    return valid.groupBy(F.col("PULocationID").alias("LocationID"), hour).agg(F.count(F.lit(1)).alias("trips"))


def seasonal_median_forecast(
    valid: DataFrame, zones: DataFrame, start: str, hours: int, half_life: float = 8.0
) -> DataFrame:
    """Forecast cells for every zone x hour in ``[start, start + hours)``."""
    t0 = F.lit(start).cast("timestamp_ntz")
    hours_from_start = F.floor(micros_between(t0, F.col("hour_start")) / F.lit(3_600_000_000))
    age = -F.floor(F.col("_hours") / F.lit(WEEK_HOURS))
    observed = materialize(
        hourly_zone_counts(valid)
        .filter(F.col("hour_start") < t0)
        .withColumn("_hours", hours_from_start)
        .select(
            "LocationID",
            F.pmod(F.col("_hours"), F.lit(WEEK_HOURS)).cast("int").alias("slot"),
            F.pow(F.lit(0.5), age / F.lit(half_life)).alias("weight"),
            "trips",
        )
    )
    # One number: the weight of all weeks in which the feed has any trip.
    total = observed.select("weight").distinct().agg(F.sum("weight")).first()[0] or 0.0
    cell = Window.partitionBy("LocationID", "slot")
    without_trips = F.lit(total) - F.sum("weight").over(cell)
    up_to = observed.select(
        "LocationID", "slot", "trips", (without_trips + F.sum("weight").over(cell.orderBy("trips"))).alias("_up_to"),
        without_trips.alias("_without"),
    )
    half = F.lit(total / 2)
    medians = (
        up_to.filter((F.col("_up_to") >= half) & (F.col("_without") < half))
        .groupBy("LocationID", "slot")
        .agg(F.min("trips").cast("double").alias("forecast"))
    )
    # Every zone x every horizon hour, generated per zone row (no join).
    h = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("h")
    grid = zones.select("LocationID", h).select(
        "LocationID", F.timestamp_add("HOUR", F.col("h"), t0).alias("hour_start"), (F.col("h") % WEEK_HOURS).alias("slot")
    )
    out = grid.join(medians, ["LocationID", "slot"], "left")
    return out.select("LocationID", "hour_start", F.coalesce("forecast", F.lit(0.0)).alias("forecast"))
