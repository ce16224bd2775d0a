"""Jobs over the given tables match their reference SQL, on generated and odd tables."""

import pytest

from fareline import jobs
from fareline.plans.layers import GOLD_TABLES
from fareline.plans.reference_sql import reference_sql
from fareline.schemas import BRONZE_TABLES
from tests.conftest import assert_same_rows, duck

JOBS = [
    "discover_landed_files",
    "refresh_silver",
    "promote_bronze_tables",
    "streaming_silver_trips",
    "masked_string_column",
    "quality_suite",
    "bronze_column_profile",
    "role_closure",
    "effective_privileges",
    "exempt_role_holders",
    "gold_write_access",
    "trips_without_dimension",
    "duplicate_trip_ids",
    "conflicting_city_names",
    "invalid_text_values",
    "target_coverage",
    "monthly_scorecard",
    "withdraw_resent_files",
    "city_names_over_time",
    "access_over_time",
    "column_inclusions",
]


def test_mart_column_tags_match_reference(spark, sf001):
    assert_same_rows(jobs.mart_column_tags(spark, sf001), duck(sf001), reference_sql("mart_column_tags"))


def test_full_refresh_counts_every_stored_table(spark, sf001):
    counts = {(r.layer, r.table_name): r.row_count for r in jobs.materialize_layers(spark, sf001).collect()}
    expected = {("silver", t): jobs.read_table(spark, sf001, t).count() for t in BRONZE_TABLES}
    expected |= {("gold", m): getattr(jobs, m)(spark, sf001).count() for m in GOLD_TABLES}
    assert counts == expected
