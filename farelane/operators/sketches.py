"""Approximate answers with mergeable sketches, and reproducible sampling.

Every sketch here is a Spark aggregate with map-side partial aggregation
(HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles), so a hot group is summarised on every executor and only the small
sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.config import ORDER_COLUMN
from farelane.operators.reports import ROUTE, _with_borough, pickup_month
from farelane.session import broadcast_if_small, materialize


def approx_distinct_routes(valid: DataFrame, zones: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (pickup, dropoff) routes per pickup borough (HyperLogLog++)."""
    # The borough lookup joins a pre-aggregate of distinct (zone, route) pairs,
    # bounded by the zone pairs, never the trips.
    routes = valid.select(*ROUTE).distinct()
    named = _with_borough(routes, zones, "PULocationID", "pickup_borough")
    return named.groupBy("pickup_borough").agg(
        F.approx_count_distinct(F.struct(*ROUTE), rsd).cast("double").alias("distinct_routes_est")
    )


def approx_fare_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Fare quartiles per pickup hour from a quantile sketch."""
    qs = F.percentile_approx("fare_amount", [0.25, 0.5, 0.75], accuracy)
    agg = valid.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("n"), qs.alias("_qs"))
    return agg.select(
        "pickup_hour", "n",
        F.col("_qs")[0].alias("fare_q25"), F.col("_qs")[1].alias("fare_q50"), F.col("_qs")[2].alias("fare_q75"),
    )


def heavy_hitter_routes(valid: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Routes carrying at least ``min_share`` of all valid trips.

    The route key space is bounded by the zone pairs, so the counts come from
    one exact, map-side-combined aggregate; the threshold needs the grand total,
    taken over the aggregated rows."""
    from farelane.operators.reports import with_share

    counts = valid.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("trips"))
    shared = with_share(counts, "_share")
    return shared.filter(F.col("_share") >= F.lit(min_share)).select(
        *ROUTE, F.col("trips").cast("double").alias("est_trips")
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str = ORDER_COLUMN) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row's key and the seed, so it does not depend on
    partitioning or task retries, and reruns keep exactly the same rows."""
    bits = F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    draw = bits / F.lit(float(0x7FFFFFFFFFFFFFFF))
    return df.filter(draw < F.lit(fraction))


def sampled_monthly_revenue(valid: DataFrame, fraction: float = 0.05, seed: int = 20180101) -> DataFrame:
    """Monthly revenue estimated from a uniform sample of valid trips."""
    sample = bernoulli_sample(valid, fraction, seed)
    scale = 1.0 / fraction
    return sample.groupBy(pickup_month().alias("month")).agg(
        F.count(F.lit(1)).alias("sampled_trips"),
        (F.lit(scale) * F.coalesce(F.sum("total_amount"), F.lit(0.0))).alias("revenue_est"),
    )


def _bracket_quantiles(q: float, accuracy: int) -> tuple[float, float]:
    margin = 2.0 / accuracy
    return max(q - margin, 0.0), min(q + margin, 1.0)


def values_at_ranks(
    df: DataFrame,
    group: str | list[str],
    value: str,
    wanted: dict[str, tuple[float, Column]],
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact values at given 1-based ranks per group, without gathering a group.

    ``wanted`` maps an output name to ``(q, rank)``: ``rank`` is an expression of
    the group size ``n`` near ``q * n``.  A quantile sketch (rank error at most
    ``n / accuracy``) brackets the wanted rank between two data values.  The
    brackets, one row per group, are broadcast if small, so rows stay where they
    are; a second pass counts the rows below each bracket and those at each value
    inside it, and only these counts are ranked.  Raises if a bracket misses its
    rank, which the sketch's guarantee rules out."""
    keys = [group] if isinstance(group, str) else list(group)
    names = list(wanted)
    probes = []
    for name in names:
        probes.extend(_bracket_quantiles(wanted[name][0], accuracy))
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, probes, accuracy).alias("_probe")
    )
    bounds = materialize(
        stats.select(
            *keys,
            "n",
            *[F.col("_probe")[2 * i].alias(f"_lo_{name}") for i, name in enumerate(names)],
            *[F.col("_probe")[2 * i + 1].alias(f"_hi_{name}") for i, name in enumerate(names)],
            *[wanted[name][1].cast("bigint").alias(f"_rank_{name}") for name in names],
        )
    )
    brackets = broadcast_if_small(bounds)

    def place(name: str) -> Column:
        """Where a row lies for one output: below the bracket (null) or at a value inside."""
        below = F.lit(None).cast(df.schema[value].dataType)
        at = F.when(F.col(value) >= F.col(f"_lo_{name}"), F.col(value)).otherwise(below)
        return F.when(F.col(value) <= F.col(f"_hi_{name}"), F.struct(F.lit(name).alias("target"), at.alias("at")))

    placed = df.select(*keys, value).join(brackets, keys).select(
        *keys, F.explode(F.array(*[place(name) for name in names])).alias("_place")
    )
    counted = (
        placed.filter(F.col("_place").isNotNull())
        .groupBy(*keys, F.col("_place.target").alias("_target"), F.col("_place.at").alias("_at"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    in_order = Window.partitionBy(*keys, "_target").orderBy(F.col("_at").asc_nulls_first())
    rank = F.coalesce(*[F.when(F.col("_target") == name, F.col(f"_rank_{name}")) for name in names])
    ranked = counted.withColumn("_up_to", F.sum("_rows").over(in_order)).join(brackets, keys)
    hit = F.col("_at").isNotNull() & rank.between(F.col("_up_to") - F.col("_rows") + 1, F.col("_up_to"))
    found = ranked.filter(hit).groupBy(*keys).pivot("_target", names).agg(F.first("_at"))
    out = bounds.select(*keys, "n").join(found, keys, "left")
    # Checked while the result is computed, not by a second pass.
    missed = F.raise_error(F.lit("a quantile bracket missed its rank; raise the sketch accuracy"))
    return out.select(*keys, "n", *[F.when(F.col(n).isNotNull(), F.col(n)).otherwise(missed).alias(n) for n in names])


def speed_percentiles(valid: DataFrame, keys: list[str]) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) and the
    nearest-rank 90th percentile of speed per group of ``keys``, computed
    without gathering a group's trips in one task (:func:`values_at_ranks`)."""
    n = F.col("n")
    picked = values_at_ranks(
        valid,
        keys,
        "speed_mph",
        {
            "mid_lo": (0.5, F.floor((n + 1) / 2)),
            "mid_hi": (0.5, F.floor(n / 2) + 1),
            "p90": (0.9, F.ceil(n * 0.9)),
        },
    )
    return picked.select(
        *keys,
        F.col("n").alias("trips"),
        ((F.col("mid_lo") + F.col("mid_hi")) / 2).alias("median_speed"),
        F.col("p90").alias("p90_speed"),
    )


def speed_median_by_hour(valid: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of speed per pickup hour."""
    return speed_percentiles(valid, ["pickup_hour"])


def zone_speed_percentiles_by_hour(valid: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of speed per pickup zone and hour: the
    congestion view of each zone through the day."""
    return speed_percentiles(valid, ["PULocationID", "pickup_hour"])


def borough_pair_trip_times(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and exact median minutes for every ordered pair of boroughs and pickup
    hour, pairs and hours without trips included."""
    pair = ["pickup_borough", "dropoff_borough", "pickup_hour"]
    lookup = broadcast_if_small(zones.select("LocationID", "Borough"))
    named = valid.select(*ROUTE, "pickup_hour", "trip_duration_minutes")
    for zone, borough in zip(ROUTE, pair):
        named = named.join(lookup.select(F.col("LocationID").alias(zone), F.col("Borough").alias(borough)), zone)
    n = F.col("n")
    middle = {"mid_lo": (0.5, F.floor((n + 1) / 2)), "mid_hi": (0.5, F.floor(n / 2) + 1)}
    medians = values_at_ranks(named, pair, "trip_duration_minutes", middle)
    # The few borough names, paired within one row.
    grid = (
        zones.agg(F.collect_set("Borough").alias("_names"))
        .select(F.explode("_names").alias(pair[0]), "_names")
        .select(pair[0], F.explode("_names").alias(pair[1]))
        .select(*pair[:2], F.explode(F.sequence(F.lit(0), F.lit(23))).alias(pair[2]))
    )
    return grid.join(medians, pair, "left").select(
        *pair, F.coalesce("n", F.lit(0)).alias("trips"), ((F.col("mid_lo") + F.col("mid_hi")) / 2).alias("median_minutes")
    )
