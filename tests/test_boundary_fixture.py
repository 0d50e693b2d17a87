"""The 22-row boundary fixture: every cleaning and anomaly rule, the star's
first-appearance ids, null payment keys and the month-free time key."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from farelane.operators.features import enrich_trips, is_valid_trip, valid_trips
from farelane.operators.quality import clean_trips
from farelane.plans.stages import quarantine_rows
from tests.fixtures import (
    BOUNDARY_ROWS,
    EXPECTED_REASONS,
    boundary_trips,
)


def test_cleaning_keeps_eleven_rows(spark):
    kept = sorted(r.row_ord for r in clean_trips(boundary_trips(spark)).collect())
    assert kept == [1, 2, 3, 4, 5, 6, 18, 19, 20, 21, 22]


def test_enrichment_keeps_six_rows(spark):
    kept = sorted(r.row_ord for r in enrich_trips(clean_trips(boundary_trips(spark))).collect())
    assert kept == [1, 2, 3, 4, 5, 6]


def test_validity_expression_agrees_with_the_stages(spark):
    raw = boundary_trips(spark)
    flagged = sorted(r.row_ord for r in raw.filter(is_valid_trip()).collect())
    assert flagged == sorted(r.row_ord for r in valid_trips(raw).collect())


def test_quarantine_reasons(spark):
    got = {r.row_ord: r.reason for r in quarantine_rows(boundary_trips(spark)).collect()}
    assert got == EXPECTED_REASONS


def test_fixture_has_all_rows():
    assert len(BOUNDARY_ROWS) == 22
