"""Stars published as a whole, capped reads of few files, and keys numbered by ranges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from farelane.plans.star_versions import publish_monthly_stars, published_versions, read_star, version_summary
from farelane.sources.tables import read_trip_records


def _rows(tables):
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


def test_no_star_is_an_error(spark, scratch_dir):
    with pytest.raises(LookupError):
        read_star(spark, scratch_dir)


def test_months_published_again_stay_the_same(spark, sf_small, scratch_dir):
    early = read_trip_records(spark, sf_small).filter("landed_at < timestamp_ntz '2018-04-01 00:00:00'")
    publish_monthly_stars(early, scratch_dir)
    before = sorted(map(tuple, version_summary(spark, scratch_dir).collect()))
    january = _rows(read_star(spark, scratch_dir, "2018-01-01"))
    publish_monthly_stars(early, scratch_dir)
    assert sorted(map(tuple, version_summary(spark, scratch_dir).collect())) == before
    assert len(before) == published_versions(spark, scratch_dir).count() == 3
    assert _rows(read_star(spark, scratch_dir, "2018-01-01")) == january
