"""Travel times between zones against a plain computation over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from farelane.plans.stages import enrich_trips_job
from farelane.plans.trends import zone_travel_times
from farelane.sources.tables import read_taxi_zones


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_zone_travel_times_match_all_pairs(spark, request, tables):
    source = request.getfixturevalue(tables)
    zones = read_taxi_zones(spark, source).toPandas()
    ids = sorted({int(z) for z in zones[zones.Borough != "Unknown"].LocationID.dropna()})
    place = {z: k for k, z in enumerate(ids)}
    trips = enrich_trips_job(spark, source).select("PULocationID", "DOLocationID", "trip_duration_minutes").toPandas()
    direct = np.full((len(ids), len(ids)), np.inf)
    for (a, b), minutes in trips.groupby(["PULocationID", "DOLocationID"]).trip_duration_minutes:
        if a in place and b in place and a != b:
            direct[place[a], place[b]] = minutes.median()
    chain = direct.copy()
    for k in range(len(ids)):
        chain = np.minimum(chain, chain[:, k : k + 1] + chain[k : k + 1, :])
    found = zone_travel_times(spark, source).collect()
    assert len(found) == len({(r.PULocationID, r.DOLocationID) for r in found}) == len(ids) * (len(ids) - 1)
    for r in found:
        at = place[r.PULocationID], place[r.DOLocationID]
        assert (np.inf if r.direct_minutes is None else r.direct_minutes) == pytest.approx(direct[at])
        assert (np.inf if r.chain_minutes is None else r.chain_minutes) == pytest.approx(chain[at])
