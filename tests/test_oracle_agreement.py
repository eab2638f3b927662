"""Every job with a DuckDB statement of its result agrees with it on the
smallest set of test tables."""

from __future__ import annotations

import os

import pytest

from folio import jobs
from folio.oracles import oracle_queries
from oracle import assert_same_rows

SQL = oracle_queries()
NAMES = sorted(n for n in SQL if hasattr(jobs, n))


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, folder, name):
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, SQL[name])


ORDERED = ["status_breakdown", "daily_bookings", "daily_revenue", "top_cities",
           "lead_time_buckets", "repeated_bookings", "stay_length_distribution"]


@pytest.mark.parametrize("name", ORDERED)
def test_report_order(spark, folder, name):
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, SQL[name], ordered=True)
