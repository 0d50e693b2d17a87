"""Reports that follow one trip or one month on to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.config import DROPOFF, PICKUP
from farelane.functions.times import micros_between, parse_feed_time
from farelane.functions.values import finite_or_null
from farelane.operators.features import valid_trips
from farelane.operators.graph import shortest_chains
from farelane.operators.reports import CHARGE_COLUMNS, ROUTE, by_copies
from farelane.operators.sketches import values_at_ranks
from farelane.session import broadcast_if_small, materialize

DRIFT_MEASURES: tuple[str, ...] = ("trip_distance", "trip_duration_minutes", "speed_mph", "fare_amount", "tip_amount")


def recovered_fares(raw: DataFrame) -> DataFrame:
    """Trips that would be valid but for a missing fare, with the fare that the
    total leaves after all other charges.

    Rows whose other amounts are not all finite numbers cannot be recovered."""
    others = [c for c in CHARGE_COLUMNS if c != "fare_amount"]
    known = finite_or_null("total_amount").isNotNull()
    for c in others:
        known &= finite_or_null(c).isNotNull()
    missing = F.col("fare_amount").isNull() | F.isnan("fare_amount")
    fare = F.round(F.col("total_amount") - sum((F.col(c) for c in others[1:]), F.col(others[0])), 2)
    found = valid_trips(raw.filter(missing & known).withColumn("fare_amount", fare))
    return found.select("row_ord", "source_file", F.col("fare_amount").alias("recovered_fare"), "trip_duration_minutes", "fare_per_mile")


def monthly_drift(valid: DataFrame, measures: tuple[str, ...] = DRIFT_MEASURES, ranges: int = 64) -> DataFrame:
    """Largest difference between a landing month's cumulative distribution and
    that of the month before it, per measure (the Kolmogorov-Smirnov distance).

    Equal values are counted first.  Then each measure is cut into ``ranges`` of
    about as many distinct values, whose totals are carried forward, so that no
    task orders a whole month."""
    rows = valid.select(F.trunc("landed_at", "month").alias("month"), *measures)
    named = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
    counts = rows.select("month", named.alias("_m")).groupBy("month", "_m.measure", "_m.value").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts)
    # One row per month; a month whose values are all null is one as well.
    in_order = Window.orderBy("month")
    months = counts.select("month").distinct().select("month", F.lag("month").over(in_order).alias("previous_month"))
    months = materialize(months).filter("previous_month IS NOT NULL")

    known = counts.filter("value IS NOT NULL")
    cuts = known.groupBy("measure").agg(F.percentile_approx("value", [k / ranges for k in range(1, ranges)], 10_000).alias("_cuts"))
    placed = known.join(F.broadcast(cuts), "measure").select(
        "month", "measure", "value", "n", F.size(F.filter("_cuts", lambda cut: cut < F.col("value"))).alias("_range")
    )
    of = ["measure", "value", "_range"]
    now = placed.join(F.broadcast(months), "month").select("month", *of, F.col("n").alias("now"), F.lit(0).cast("long").alias("before"))
    before = placed.withColumnRenamed("month", "previous_month").join(F.broadcast(months), "previous_month")
    steps = now.unionByName(before.select("month", *of, F.lit(0).cast("long").alias("now"), F.col("n").alias("before")))

    pair = ["month", "measure"]
    whole, earlier = Window.partitionBy(*pair), Window.partitionBy(*pair).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = steps.groupBy(*pair, "_range").agg(F.sum("now").alias("_now"), F.sum("before").alias("_before")).select(
        *pair, "_range",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_carried") for c in ("_now", "_before")],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("_now", "_before")],
    )
    # Rows of the same value are peers, and so counted together.
    up_to = Window.partitionBy(*pair, "_range").orderBy("value")
    shares = [
        (F.sum(c).over(up_to) + F.col(f"_{c}_carried")) / F.nullif(F.col(f"_{c}_all"), F.lit(0)) for c in ("now", "before")
    ]
    gaps = steps.join(totals, [*pair, "_range"]).select(*pair, F.col("_now_all").alias("value_count"), F.abs(shares[0] - shares[1]).alias("_gap"))
    drift = gaps.groupBy(*pair).agg(F.max("value_count").alias("value_count"), F.max("_gap").alias("drift"))
    grid = months.withColumn("measure", F.explode(F.array(*[F.lit(m) for m in measures])))
    return grid.join(drift, pair, "left").select(
        F.col("month").alias("landed_month"), "measure", "previous_month", F.coalesce("value_count", F.lit(0)).alias("value_count"), "drift"
    )


def next_fare_wait(rows: DataFrame, year: int = 2018, landed: int | None = None) -> DataFrame:
    """Per dropoff zone and hour, the median minutes until the next pickup in the zone.

    ``rows`` are valid trips as landed; re-sent copies count once.  Events of the
    same second are summed first, and the next pickup is sought within a zone's
    day, else taken from the first pickup of a later day, so that a busy zone is
    spread over its days."""
    trips = by_copies(rows, landed).agg(
        *[F.min(c).alias(c) for c in ROUTE], F.min(parse_feed_time(PICKUP)).alias("_up"), F.min(parse_feed_time(DROPOFF)).alias("_off")
    ).filter(F.year("_up") == year)
    events = trips.select(
        F.inline(
            F.array(
                F.struct(F.col("PULocationID").alias("zone"), F.col("_up").alias("at"), F.lit(1).alias("up"), F.lit(0).alias("off")),
                F.struct(F.col("DOLocationID").alias("zone"), F.col("_off").alias("at"), F.lit(0).alias("up"), F.lit(1).alias("off")),
            )
        )
    )
    events = events.groupBy("zone", "at").agg(F.sum("up").alias("up"), F.sum("off").alias("off"))
    events = materialize(events.withColumn("day", F.to_date("at")).withColumn("_pickup", F.when(F.col("up") > 0, F.col("at"))))

    later = Window.partitionBy("zone").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("zone", "day").agg(F.min("_pickup").alias("_first")).select("zone", "day", F.min("_first").over(later).alias("_later"))
    same_day = Window.partitionBy("zone", "day").orderBy(F.desc("at"))
    nearest = events.withColumn("_next", F.min("_pickup").over(same_day)).filter("off > 0")
    waits = nearest.join(broadcast_if_small(materialize(days)), ["zone", "day"]).select(
        F.col("zone").cast("long").alias("DOLocationID"),
        F.hour("at").alias("dropoff_hour"),
        "off",
        (micros_between("at", F.coalesce("_next", "_later")) / F.lit(6e7)).alias("wait"),
    )
    # Waits are whole seconds, so the exact median counts few distinct values.
    return waits.groupBy("DOLocationID", "dropoff_hour").agg(
        F.sum("off").alias("dropoffs"),
        F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("off"))), F.lit(0)).alias("followed"),
        F.percentile("wait", F.lit(0.5), F.col("off")).alias("median_wait_minutes"),
    )


def zone_travel_times(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Median minutes between all ordered pairs of known zones, driven directly and
    by the quickest chain of driven routes; null where there is none."""
    known = zones.filter("Borough IS NULL OR Borough <> 'Unknown'").select("LocationID").distinct()
    trips = valid.filter("PULocationID <> DOLocationID").select(*ROUTE, "trip_duration_minutes")
    for zone in ROUTE:
        trips = trips.join(broadcast_if_small(known.select(F.col("LocationID").alias(zone))), zone, "left_semi")
    n = F.col("n")
    middle = {"mid_lo": (0.5, F.floor((n + 1) / 2)), "mid_hi": (0.5, F.floor(n / 2) + 1)}
    direct = values_at_ranks(trips, list(ROUTE), "trip_duration_minutes", middle)
    direct = materialize(direct.select(*ROUTE, ((F.col("mid_lo") + F.col("mid_hi")) / 2).alias("direct_minutes")))
    chains = shortest_chains(direct.toDF("src", "dst", "cost")).toDF(*ROUTE, "chain_minutes")
    # The few zones, paired within one row.
    grid = known.agg(F.collect_set("LocationID").alias("_all")).select(F.explode("_all").alias(ROUTE[0]), "_all")
    grid = grid.select(ROUTE[0], F.explode("_all").alias(ROUTE[1])).filter("PULocationID <> DOLocationID")
    pairs = grid.join(direct, list(ROUTE), "left").join(chains, list(ROUTE), "left")
    return pairs.select(*[F.col(c).cast("long").alias(c) for c in ROUTE], "direct_minutes", "chain_minutes")
