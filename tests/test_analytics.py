"""Estimates, models and graphs checked against exact answers computed here."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farelane.operators.graph import connected_components
from farelane.operators.reports import COPY_ROWS, trip_copies
from farelane.operators.sketches import bernoulli_sample
from farelane.plans import reports
from farelane.plans.reports import _valid
from farelane.sources.tables import read_trip_records


@pytest.fixture(scope="module")
def valid_mid(spark, sf_mid):
    return _valid(spark, sf_mid).toPandas()


@pytest.fixture(scope="module")
def zones_mid(sf_mid):
    return pd.read_parquet(os.path.join(sf_mid, "taxi_zones.parquet"))


def test_distinct_routes_within_five_percent(spark, sf_mid, valid_mid, zones_mid):
    got = {r.pickup_borough: r.distinct_routes_est for r in reports.approx_distinct_routes(spark, sf_mid).collect()}
    named = valid_mid.merge(zones_mid, left_on="PULocationID", right_on="LocationID")
    exact = named.groupby("Borough").apply(lambda g: len(set(zip(g.PULocationID, g.DOLocationID))))
    assert set(got) == set(exact.index)
    for borough, n in exact.items():
        assert abs(got[borough] - n) <= 0.05 * n


def test_fare_quartiles_within_rank_error(spark, sf_mid, valid_mid):
    for row in reports.approx_fare_quantiles(spark, sf_mid).collect():
        fares = np.sort(valid_mid[valid_mid.pickup_hour == row.pickup_hour].fare_amount.values)
        n = len(fares)
        assert row.n == n
        for q, value in ((0.25, row.fare_q25), (0.5, row.fare_q50), (0.75, row.fare_q75)):
            lo_rank = np.searchsorted(fares, value, "left") + 1
            hi_rank = np.searchsorted(fares, value, "right")
            target = math.ceil(q * n)
            assert lo_rank <= target + 0.01 * n and hi_rank >= target - 0.01 * n


def test_heavy_hitters_cover_the_threshold(spark, sf_mid, valid_mid):
    got = {(r.PULocationID, r.DOLocationID): r.est_trips for r in reports.heavy_hitter_routes(spark, sf_mid).collect()}
    counts = valid_mid.groupby(["PULocationID", "DOLocationID"]).size()
    share = counts / len(valid_mid)
    assert set(share[share >= 0.002].index) <= set(got)
    for route, est in got.items():
        assert share[route] >= 0.0015 and abs(est - counts[route]) <= 0.1 * counts[route]


def test_sample_is_reproducible_and_near_five_percent(spark):
    df = spark.range(200_000).withColumnRenamed("id", "row_ord")
    a = bernoulli_sample(df, 0.05, 11).select("row_ord").collect()
    b = bernoulli_sample(df.repartition(13), 0.05, 11).select("row_ord").collect()
    assert sorted(a) == sorted(b)
    assert abs(len(a) / 200_000 - 0.05) < 0.003


def test_monthly_revenue_estimate(spark, sf_mid, valid_mid):
    got = {r.month: r.revenue_est for r in reports.sampled_monthly_revenue(spark, sf_mid).collect()}
    months = valid_mid.tpep_pickup_datetime.dt.to_period("M")
    exact = valid_mid.groupby(months).total_amount.sum()
    sizes = valid_mid.groupby(months).size()
    for month, revenue in exact.items():
        if sizes[month] >= 20_000:
            assert abs(got[month.to_timestamp().date()] - revenue) <= 0.1 * revenue


def _held_out(valid_mid):
    return valid_mid[valid_mid.row_ord % 10 == 0], valid_mid[valid_mid.row_ord % 10 != 0]


def test_fare_model_beats_the_mean(spark, sf_mid, valid_mid):
    test, train = _held_out(valid_mid)
    pred = reports.fare_regression(spark, sf_mid).toPandas().merge(test, on="row_ord")
    assert len(pred) == len(test)
    rmse = np.sqrt(((pred.predicted_fare - pred.fare_amount) ** 2).mean())
    base = np.sqrt(((train.fare_amount.mean() - pred.fare_amount) ** 2).mean())
    assert rmse <= 0.4 * base


def test_duration_model_beats_the_median(spark, sf_mid, valid_mid):
    test, train = _held_out(valid_mid)
    pred = reports.duration_regression(spark, sf_mid).toPandas().merge(test, on="row_ord")
    assert len(pred) == len(test)
    mae = (pred.predicted_minutes - pred.trip_duration_minutes).abs().mean()
    base = (train.trip_duration_minutes.median() - pred.trip_duration_minutes).abs().mean()
    assert mae <= 0.7 * base


def test_card_classifier_auc(spark, sf_mid, valid_mid):
    test, _ = _held_out(valid_mid)
    test = test[test.payment_type.isin([1, 2])]
    pred = reports.payment_type_classifier(spark, sf_mid).toPandas().merge(test, on="row_ord")
    assert len(pred) == len(test) and pred.p_card.between(0, 1).all()
    y = (pred.payment_type == 1).values
    ranks = pd.Series(pred.p_card.values).rank().values
    auc = (ranks[y].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (~y).sum())
    assert auc >= 0.85


def test_demand_forecast_beats_last_week(spark, sf_mid, valid_mid):
    fc = reports.zone_hour_demand_forecast(spark, sf_mid).toPandas()
    assert len(fc) == 265 * 672 and (fc.forecast >= 0).all()
    trips = valid_mid.assign(hour_start=valid_mid.tpep_pickup_datetime.dt.floor("h"))
    actual = trips.groupby(["PULocationID", "hour_start"]).size().rename("actual").reset_index()
    actual = actual.rename(columns={"PULocationID": "LocationID"})
    fc = fc.merge(actual, on=["LocationID", "hour_start"], how="left").fillna({"actual": 0})
    lagged = actual.assign(hour_start=actual.hour_start + pd.Timedelta(days=7)).rename(columns={"actual": "lag"})
    fc = fc.merge(lagged, on=["LocationID", "hour_start"], how="left").fillna({"lag": 0})
    assert (fc.forecast - fc.actual).abs().mean() <= 0.9 * (fc.lag - fc.actual).abs().mean()


def test_kmeans_assigns_every_trip(spark, sf_mid, valid_mid):
    out = reports.pickup_kmeans(spark, sf_mid)
    assert out.count() == len(valid_mid)
    assert out.select("cluster").distinct().count() == 8


def test_pagerank_equals_the_linear_solution(spark, sf_mid, valid_mid, zones_mid):
    got = reports.zone_flow_pagerank(spark, sf_mid).toPandas().set_index("LocationID").pagerank
    ids = sorted(zones_mid.LocationID)
    index = {z: i for i, z in enumerate(ids)}
    n = len(ids)
    weights = np.zeros((n, n))
    for (u, v), c in valid_mid.groupby(["PULocationID", "DOLocationID"]).size().items():
        weights[index[u], index[v]] += c
    out = weights.sum(axis=1)
    trans = np.where(out[:, None] > 0, weights / np.maximum(out[:, None], 1), 1.0 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * trans.T, np.full(n, 0.15 / n))
    mine = got.reindex(ids).values
    assert np.max(np.abs(mine - exact) / exact) < 1e-6
    assert math.isclose(mine.sum(), 1.0, rel_tol=1e-9)


def _union_find(nodes, links):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in nodes}


def test_route_components_match_union_find(spark, sf_mid, valid_mid, zones_mid):
    got = {r.LocationID: (r.component_id, r.component_size) for r in reports.route_connected_components(spark, sf_mid).collect()}
    trips = valid_mid[valid_mid.PULocationID != valid_mid.DOLocationID]
    pairs = trips.assign(a=trips[["PULocationID", "DOLocationID"]].min(axis=1), b=trips[["PULocationID", "DOLocationID"]].max(axis=1))
    counts = pairs.groupby(["a", "b"]).size()
    links = [pair for pair, c in counts.items() if c >= 20]
    root = _union_find(list(zones_mid.LocationID), links)
    sizes = pd.Series(root).value_counts()
    assert got == {v: (r, int(sizes[r])) for v, r in root.items()}


def test_components_on_a_long_chain(spark):
    # A path 1-2-...-40 plus an isolated node: labels must travel the whole chain.
    nodes = spark.range(1, 42).select(F.col("id").alias("node"))
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = {r.node: (r.component_id, r.component_size) for r in connected_components(links, nodes).collect()}
    assert all(got[v] == (1, 40) for v in range(1, 41)) and got[41] == (41, 1)


def test_exact_ranks_with_ties_and_a_coarse_sketch(spark):
    from farelane.operators.sketches import values_at_ranks

    rng = np.random.default_rng(5)
    groups = np.repeat([0, 1, 2], [5000, 1, 2])
    values = np.round(rng.gamma(2.0, 3.0, size=len(groups)), 1)  # many ties
    df = spark.createDataFrame(pd.DataFrame({"g": groups.astype("int64"), "v": values}))
    n = F.col("n")
    got = values_at_ranks(
        df, "g", "v",
        {"lo": (0.5, F.floor((n + 1) / 2)), "hi": (0.5, F.floor(n / 2) + 1), "p90": (0.9, F.ceil(n * 0.9))},
        accuracy=100,
    ).toPandas().set_index("g")
    for g in (0, 1, 2):
        sorted_values = np.sort(values[groups == g])
        size = len(sorted_values)
        assert got.loc[g, "n"] == size
        assert got.loc[g, "lo"] == sorted_values[(size + 1) // 2 - 1]
        assert got.loc[g, "hi"] == sorted_values[size // 2]
        assert got.loc[g, "p90"] == sorted_values[math.ceil(size * 0.9) - 1]


def test_copies_among_many_rows_are_sought_in_more_tasks(spark, sf_small):
    rows = read_trip_records(spark, sf_small)
    few, many = trip_copies(rows), trip_copies(rows, landed=40 * COPY_ROWS)
    assert many.rdd.getNumPartitions() == 40
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, few.collect()))
