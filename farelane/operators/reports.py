"""Grouped reports over the valid trips.

Patterns used throughout, chosen for very large inputs with hot keys:

* aggregate first and join lookups to the (small) aggregate, never to trips;
* carry sums and counts through pre-aggregates and divide at the end;
* windows are partitioned by a small-grain key (a date, a month) over
  aggregated rows, never over trip rows;
* shares divide by a total computed as one more aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from farelane.config import DOUBLE_FEED_COLUMNS, DROPOFF, FEED_COLUMNS, ORDER_COLUMN, PICKUP
from farelane.functions.times import floor_hour, micros_between, parse_feed_time, week_start
from farelane.session import broadcast_if_small, materialize

ROUTE: tuple[str, ...] = ("PULocationID", "DOLocationID")


def with_share(agg: DataFrame, share_col: str, count_col: str = "trips") -> DataFrame:
    """Add ``count / total`` where total is the sum over all groups of ``agg``,
    an aggregated table with one row per group."""
    total = F.sum(count_col).over(Window.partitionBy(F.lit(0)))
    return agg.withColumn(share_col, F.col(count_col) / total)


def hourly_weekday_profile(valid: DataFrame) -> DataFrame:
    return valid.groupBy("pickup_hour", "is_weekend").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("speed_mph").alias("avg_speed_mph"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def payment_mix(valid: DataFrame) -> DataFrame:
    agg = valid.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_total"),
        F.coalesce(F.sum("tip_amount"), F.lit(0.0)).alias("tip_total"),
    )
    return with_share(agg, "trip_share").select("payment_type", "trips", "trip_share", "fare_total", "tip_total")


def zone_pickup_summary(valid: DataFrame, zones: DataFrame) -> DataFrame:
    per_zone = valid.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_total"),
        F.avg("trip_distance").alias("avg_distance"),
    )
    # Shares are taken over every valid trip, before the lookup join.
    per_zone = with_share(per_zone, "trip_share")
    joined = zones.select("LocationID", "Borough", "Zone").join(
        per_zone, zones["LocationID"] == per_zone["PULocationID"], "left"
    )
    return joined.select(
        "LocationID",
        "Borough",
        "Zone",
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("fare_total", F.lit(0.0)).alias("fare_total"),
        "avg_distance",
        F.coalesce("trip_share", F.lit(0.0)).alias("trip_share"),
    )


def _with_borough(agg: DataFrame, zones: DataFrame, zone_col: str, name: str) -> DataFrame:
    lookup = zones.select(F.col("LocationID").alias(f"_{name}_id"), F.col("Borough").alias(name))
    return agg.join(lookup, agg[zone_col] == lookup[f"_{name}_id"], "left").drop(f"_{name}_id")


def borough_flow_matrix(valid: DataFrame, zones: DataFrame) -> DataFrame:
    routes = valid.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("trip_duration_minutes").alias("minutes_sum"),
    )
    named = _with_borough(_with_borough(routes, zones, "PULocationID", "pickup_borough"), zones, "DOLocationID", "dropoff_borough")
    return named.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("n").alias("trips"),
        (F.sum("fare_sum") / F.sum("n")).alias("avg_fare"),
        (F.sum("minutes_sum") / F.sum("n")).alias("avg_duration_minutes"),
    )


def route_stats(valid: DataFrame) -> DataFrame:
    return valid.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def top_routes(valid: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest routes, ties to the smaller zone ids (a top-k)."""
    order = [F.col("trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()]
    top = route_stats(valid).orderBy(*order).limit(n)
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *ROUTE, "trips", "avg_fare", "avg_distance")


def route_fare_outliers(valid: DataFrame, min_trips: int = 30, z_limit: float = 3.0) -> DataFrame:
    """Trips whose fare per mile is more than ``z_limit`` population standard
    deviations from their route's mean, for routes with ``min_trips`` or more.

    Route statistics are one aggregate, bounded by the zone pairs.  They are stored
    and, if small, broadcast to the trips, so no trip is shuffled by its route."""
    stats = materialize(
        valid.groupBy(*ROUTE)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("fare_per_mile").alias("route_mean"),
            F.stddev_pop("fare_per_mile").alias("route_std"),
        )
        .filter((F.col("_n") >= min_trips) & (F.col("route_std") > 0))
        .drop("_n")
    )
    joined = valid.select(ORDER_COLUMN, *ROUTE, "fare_per_mile").join(broadcast_if_small(stats), list(ROUTE), "inner")
    dev = F.col("fare_per_mile") - F.col("route_mean")
    return joined.filter(F.abs(dev) > F.lit(z_limit) * F.col("route_std")).select(
        ORDER_COLUMN, *ROUTE, "fare_per_mile", "route_mean", "route_std", (dev / F.col("route_std")).alias("z_score")
    )


def pickup_date(col: str = PICKUP) -> Column:
    return F.to_date(F.col(col))


def daily_trip_series(valid: DataFrame) -> DataFrame:
    return valid.groupBy(pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"),
        F.avg("fare_amount").alias("avg_fare"),
    )


def rolling_trips(valid: DataFrame, start: str, end: str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day trip totals for every date in ``[start, end]``.

    Each day's count is spread to the ``days`` dates whose window contains it
    and summed there: a distributed range aggregation with no ordered window."""
    daily = (
        valid.select(pickup_date().alias("d"))
        .filter(F.col("d").between(F.date_sub(F.to_date(F.lit(start)), days - 1), F.to_date(F.lit(end))))
        .groupBy("d")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spread = daily.select(
        "d", "n", F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), days - 1))).alias("pickup_date")
    )
    window_sums = spread.groupBy("pickup_date").agg(
        F.sum("n").alias("trips_nd"), F.sum(F.when(F.col("d") == F.col("pickup_date"), F.col("n"))).alias("trips_day")
    )
    calendar = valid.sparkSession.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("pickup_date")
    )
    out = calendar.join(window_sums, "pickup_date", "left")
    return out.select(
        "pickup_date",
        F.coalesce("trips_day", F.lit(0)).cast("bigint").alias("trips_day"),
        F.coalesce("trips_nd", F.lit(0)).cast("bigint").alias(f"trips_{days}d"),
        (F.coalesce("trips_nd", F.lit(0)) / F.lit(float(days))).alias(f"avg_{days}d"),
    )


def zone_daily_top(valid: DataFrame, year: int = 2018, k: int = 5) -> DataFrame:
    per_day = (
        valid.filter(F.year(PICKUP) == year)
        .groupBy(pickup_date().alias("pickup_date"), "PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("pickup_date").orderBy(F.col("trips").desc(), F.col("PULocationID").asc())
    ranked = per_day.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("pickup_date", "rank", "PULocationID", "trips")


def copy_key(length: int = 16) -> Column:
    """A digest of the 17 feed columns as landed, the same for copies: null equals null, NaN equals NaN.

    Grouping by it keeps ``length`` bytes a trip in memory instead of all its columns."""
    # Adding zero makes -0.0 the 0.0 that it equals.
    values = [(F.col(c) + F.lit(0.0)).alias(c) if c in DOUBLE_FEED_COLUMNS else F.col(c) for c in FEED_COLUMNS]
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*values)), 256)), 1, length)


#: Rows that a task groups by copies; it keeps its groups in memory.
COPY_ROWS = 1_000_000


def by_copies(rows: DataFrame, landed: int | None = None) -> GroupedData:
    """``rows`` grouped by copies.

    ``landed`` is the number of landed rows that they were taken from.  If the session's
    shuffle partitions are too few for it, the rows are dealt to more, so that the memory
    of a task doesn't grow with the input."""
    partitions = -(-(landed or 0) // COPY_ROWS)
    if partitions <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.groupBy(copy_key())
    return rows.withColumn("_copy", copy_key()).repartition(partitions, "_copy").groupBy("_copy")


def trip_copies(rows: DataFrame, landed: int | None = None) -> DataFrame:
    """One row per set of copies: smallest ``row_ord`` and the set's size."""
    groups = by_copies(rows, landed).agg(F.min(ORDER_COLUMN).alias(ORDER_COLUMN), F.count(F.lit(1)).alias("copies"))
    return groups.select(ORDER_COLUMN, "copies")


def duplicate_trip_groups(raw: DataFrame, landed: int | None = None) -> DataFrame:
    groups = by_copies(raw, landed).agg(
        F.min(ORDER_COLUMN).alias("first_row_ord"),
        F.max(ORDER_COLUMN).alias("last_row_ord"),
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("source_file").alias("files"),
    )
    return groups.filter(F.col("copies") >= 2).select("first_row_ord", "last_row_ord", "copies", "files")


CHARGE_COLUMNS: tuple[str, ...] = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge")


def total_amount_reconciliation(valid: DataFrame) -> DataFrame:
    cols = CHARGE_COLUMNS + ("total_amount",)
    complete = valid.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    component_sum = F.col(CHARGE_COLUMNS[0])
    for c in CHARGE_COLUMNS[1:]:
        component_sum = component_sum + F.col(c)
    out = complete.select(ORDER_COLUMN, "total_amount", component_sum.alias("component_sum"))
    out = out.withColumn("difference", F.round(F.col("total_amount") - F.col("component_sum"), 2))
    return out.filter(F.col("difference") != 0)


def tip_rate_by_hour(valid: DataFrame, card_code: int = 1) -> DataFrame:
    card = valid.filter((F.col("payment_type") == card_code) & F.col("tip_amount").isNotNull())
    return card.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.count_if(F.col("tip_amount") > 0) / F.count(F.lit(1))).alias("tipped_share"),
        F.avg(F.col("tip_amount") / F.col("fare_amount")).alias("avg_tip_rate"),
    )


# Distance bands: (label, lower bound inclusive); each band ends at the next bound.
DISTANCE_BANDS: tuple[tuple[str, float], ...] = (
    ("under_1", float("-inf")),
    ("1_to_2", 1.0),
    ("2_to_5", 2.0),
    ("5_to_10", 5.0),
    ("10_to_20", 10.0),
    ("20_plus", 20.0),
)


def distance_band(col: str = "trip_distance") -> Column:
    c = F.col(col)
    expr = None
    for label, lower in reversed(DISTANCE_BANDS):
        expr = (F.when(c >= F.lit(lower), F.lit(label)) if expr is None else expr.when(c >= F.lit(lower), F.lit(label)))
    return expr


def fare_per_mile_distance_bands(valid: DataFrame) -> DataFrame:
    return valid.groupBy(distance_band().alias("band")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_per_mile").alias("avg_fare_per_mile"),
        F.avg("speed_mph").alias("avg_speed_mph"),
    )


def late_arrival_report(raw: DataFrame, late_hours: float = 48.0) -> DataFrame:
    from farelane.functions.times import micros_between, parse_feed_time

    dropoff = parse_feed_time("tpep_dropoff_datetime")
    lag = micros_between(dropoff, F.col("landed_at")) / F.lit(3.6e9)
    rows = raw.select(F.to_date("landed_at").alias("landed_date"), lag.alias("lag_hours"), dropoff.alias("_d"))
    rows = rows.filter(F.col("_d").isNotNull())
    return rows.groupBy("landed_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_hours") > F.lit(late_hours)).alias("late_rows"),
        F.max("lag_hours").alias("max_lag_hours"),
    )


def store_and_forward_share(valid: DataFrame) -> DataFrame:
    flagged = F.upper(F.regexp_replace("store_and_fwd_flag", r"^\s+|\s+\z", "")) == F.lit("Y")
    agg = valid.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.coalesce(flagged, F.lit(False))).alias("flagged")
    )
    return agg.withColumn("flagged_share", F.col("flagged") / F.col("trips"))


def passenger_count_distribution(valid: DataFrame) -> DataFrame:
    agg = valid.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    return with_share(agg, "share")


def airport_trip_summary(valid: DataFrame, zones: DataFrame, airport_service_zone: str = "Airports") -> DataFrame:
    """Trips to and from airport zones; a trip between two airports counts in both directions."""
    ends = valid.select(
        F.explode(
            F.array(
                F.struct(F.col("PULocationID").alias("LocationID"), F.lit("pickup").alias("direction")),
                F.struct(F.col("DOLocationID").alias("LocationID"), F.lit("dropoff").alias("direction")),
            )
        ).alias("e"),
        "fare_amount",
        "trip_duration_minutes",
        (F.coalesce(F.col("RatecodeID") == 2, F.lit(False))).alias("_flat"),
    ).select("e.LocationID", "e.direction", "fare_amount", "trip_duration_minutes", "_flat")
    airports = zones.filter(F.col("service_zone") == airport_service_zone).select("LocationID")
    at_airports = ends.join(airports, "LocationID", "left_semi")
    return at_airports.groupBy("LocationID", "direction").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        (F.count_if("_flat") / F.count(F.lit(1))).alias("flat_rate_share"),
    )


def fare_cube_borough_hour_payment(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """All eight grouping sets over (pickup borough, pickup hour, payment type).

    Trips are pre-aggregated by (zone, hour, payment type) first; the borough
    lookup and the cube then run over that small table."""
    pre = valid.groupBy("PULocationID", "pickup_hour", "payment_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fare_sum")
    )
    named = _with_borough(pre, zones, "PULocationID", "pickup_borough")
    cube = named.cube("pickup_borough", "pickup_hour", "payment_type").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("n").alias("trips"),
        F.sum("fare_sum").alias("fare_total"),
    )
    return cube.select("grouping_level", "pickup_borough", "pickup_hour", "payment_type", "trips", "fare_total")


def pickup_month(col: str = PICKUP) -> Column:
    return F.trunc(F.to_date(F.col(col)), "month")


def vendor_monthly_revenue(valid: DataFrame) -> DataFrame:
    return valid.groupBy("VendorID", pickup_month().alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"),
        F.avg("fare_amount").alias("avg_fare"),
    )


def monthly_zone_revenue_rank(valid: DataFrame, year: int = 2018, top: int = 10) -> DataFrame:
    per_zone = (
        valid.filter(F.year(PICKUP) == year)
        .groupBy(pickup_month().alias("month"), "PULocationID")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last())
    ranked = per_zone.withColumn("rank", F.rank().over(w))
    return ranked.filter(F.col("rank") <= top).select("month", "PULocationID", "revenue", "rank")


def borough_hour_speed(valid: DataFrame, zones: DataFrame) -> DataFrame:
    pre = valid.groupBy("PULocationID", "pickup_hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("speed_mph").alias("speed_sum"), F.sum("trip_distance").alias("dist_sum")
    )
    named = _with_borough(pre, zones, "PULocationID", "pickup_borough")
    return named.groupBy("pickup_borough", "pickup_hour").agg(
        F.sum("n").alias("trips"),
        (F.sum("speed_sum") / F.sum("n")).alias("avg_speed_mph"),
        (F.sum("dist_sum") / F.sum("n")).alias("avg_distance"),
    )


def zone_hour_of_week_demand(valid: DataFrame) -> DataFrame:
    how = (F.col("pickup_day_of_week") * 24 + F.col("pickup_hour")).alias("hour_of_week")
    week = week_start(PICKUP).alias("week")
    cells = valid.groupBy("PULocationID", how).agg(F.count(F.lit(1)).alias("trips"))
    weeks = valid.select("PULocationID", week).distinct().groupBy("PULocationID").agg(F.count(F.lit(1)).alias("_weeks"))
    return cells.join(weeks, "PULocationID").select(
        "PULocationID", "hour_of_week", "trips", (F.col("trips") / F.col("_weeks")).alias("avg_per_week")
    )


def out_of_period_trips(valid: DataFrame, start: str = "2018-01-01 00:00:00", end: str = "2019-01-01 00:00:00") -> DataFrame:
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    pickup = F.col(PICKUP)
    return valid.filter((pickup < lo) | (pickup >= hi)).select(ORDER_COLUMN, "source_file", pickup.alias("pickup"))


def landed_file_summary(raw: DataFrame, valid_flag: Column, landed: int | None = None) -> DataFrame:
    """Per landed file: rows, valid trips, re-sent rows (copies of an earlier row)
    and landing time.  A set of copies contributes its first row to the file that
    holds the smallest ``row_ord``; every other row of the set is re-sent."""
    files = raw.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid_flag).alias("valid_trips"),
    )
    firsts = (
        by_copies(raw, landed)
        .agg(F.min_by("source_file", ORDER_COLUMN).alias("source_file"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    out = files.join(firsts, "source_file", "left")
    return out.select(
        "source_file", "landed_at", "rows", "valid_trips",
        (F.col("rows") - F.coalesce("_firsts", F.lit(0))).alias("resent_rows"),
    )


def vendor_clock_fault_rate(raw: DataFrame, year: int = 2018) -> DataFrame:
    """Per meter vendor (null its own group) and landing month: landed rows, rows
    whose clock is off (a parseable pickup outside ``year``, or a parseable
    dropoff before the pickup) and their share.  Times are parsed once per row."""
    from farelane.functions.times import parse_feed_time
    from farelane.operators.quality import with_columns_once

    timed = with_columns_once(
        raw, {"_pickup_ts": parse_feed_time(PICKUP), "_dropoff_ts": parse_feed_time("tpep_dropoff_datetime")}
    )
    pickup, dropoff = F.col("_pickup_ts"), F.col("_dropoff_ts")
    outside = (F.year(pickup) != F.lit(year))
    backwards = dropoff < pickup
    fault = F.coalesce(outside, F.lit(False)) | F.coalesce(backwards, F.lit(False))
    agg = timed.groupBy("VendorID", F.trunc(F.to_date("landed_at"), "month").alias("landed_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(fault).alias("clock_faults")
    )
    return agg.withColumn("fault_share", F.col("clock_faults") / F.col("rows"))


def revenue_arrival_triangle(rows: DataFrame, landed: int | None = None) -> DataFrame:
    """Trips and revenue per pickup month and landing month, with running totals.

    ``rows`` are valid trips as landed; re-sent copies count once, when the first
    landed.  The running totals are over months, not trips."""
    # Copies have the same pickup and amount, so the least is that of each.
    kept = by_copies(rows, landed).agg(
        F.min_by("landed_at", ORDER_COLUMN).alias("landed_at"),
        F.min(F.trunc(F.to_date(parse_feed_time(PICKUP)), "month")).alias("pickup_month"),
        F.min("total_amount").alias("total_amount"),
    )
    monthly = kept.groupBy(
        "pickup_month", F.trunc(F.to_date("landed_at"), "month").alias("landed_month")
    ).agg(F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"))
    month = Window.partitionBy("pickup_month")
    so_far = month.orderBy("landed_month")
    return monthly.select(
        "*",
        F.sum("trips").over(so_far).alias("trips_to_date"),
        F.sum("revenue").over(so_far).alias("revenue_to_date"),
        (F.sum("trips").over(so_far) / F.sum("trips").over(month)).alias("landed_share"),
    )


def fleet_peak_by_hour(rows: DataFrame, start: str, hours: int, landed: int | None = None) -> DataFrame:
    """Per clock hour from ``start``: the most trips under way at once, the first
    instant with that many, and the average number under way.

    ``rows`` are valid trips as landed; re-sent copies count once.  Pickups and
    dropoffs are summed per instant first, so everything ordered works on at most
    one row per second of the period, however many trips there are."""
    first = F.lit(start).cast("timestamp_ntz")
    end = F.timestamp_add("HOUR", F.lit(hours), first)
    trips = by_copies(rows, landed).agg(F.min(parse_feed_time(PICKUP)).alias("_up"), F.min(parse_feed_time(DROPOFF)).alias("_off"))
    # What began before the period is under way from its start.
    steps = trips.select(
        F.explode(
            F.array(
                F.struct(F.greatest("_up", first).alias("at"), F.lit(1).alias("step")),
                F.struct(F.greatest("_off", first).alias("at"), F.lit(-1).alias("step")),
            )
        ).alias("_s")
    ).select("_s.*")
    hour_starts = rows.sparkSession.range(hours).select(
        F.timestamp_add("HOUR", F.col("id").cast("int"), first).alias("at"), F.lit(0).alias("step")
    )
    instants = (
        steps.filter(F.col("at") < end).unionByName(hour_starts).groupBy("at").agg(F.sum("step").alias("step"))
        .withColumn("hour_start", floor_hour("at"))
    )
    instants = materialize(instants)
    # One row per hour: how many trips are under way as it begins.
    earlier = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    carried = instants.groupBy("hour_start").agg(F.sum("step").alias("_net")).select(
        "hour_start", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_carried")
    )
    within = Window.partitionBy("hour_start").orderBy("at")
    next_at = F.coalesce(F.lead("at").over(within), F.timestamp_add("HOUR", F.lit(1), F.col("hour_start")))
    levels = instants.join(carried, "hour_start").select(
        "hour_start", "at", (F.col("_carried") + F.sum("step").over(within)).alias("level"), next_at.alias("until")
    )
    return levels.groupBy("hour_start").agg(
        F.max("level").alias("peak_trips"),
        F.min_by("at", F.struct(-F.col("level"), F.col("at"))).alias("peak_at"),
        (F.sum(F.col("level") * micros_between("at", "until")) / F.lit(3.6e9)).alias("avg_trips"),
    )


def feed_column_profile(raw: DataFrame) -> DataFrame:
    """Per feed column: nulls, non-finite values, exact distinct values and finite range.

    One pass; distinct values are first reduced on each executor."""
    types = dict(raw.dtypes)
    measures = []
    for name in FEED_COLUMNS:
        value = F.col(name)
        infinite = F.isnan(value) | (F.abs(value) == float("inf")) if types[name] == "double" else F.lit(False)
        number = F.lit(None) if types[name] == "string" else F.when(~infinite, value)
        measures += [
            F.count_if(value.isNull()).alias(f"nulls_{name}"),
            F.count_if(infinite).alias(f"non_finite_{name}"),
            F.count_distinct(value).alias(f"distinct_values_{name}"),
            F.min(number.cast("double")).alias(f"min_value_{name}"),
            F.max(number.cast("double")).alias(f"max_value_{name}"),
        ]
    facts = ("nulls", "non_finite", "distinct_values", "min_value", "max_value")
    rows = [
        F.struct(F.lit(name).alias("column_name"), *[F.col(f"{fact}_{name}").alias(fact) for fact in facts])
        for name in FEED_COLUMNS
    ]
    return raw.agg(*measures).select(F.inline(F.array(*rows)))
