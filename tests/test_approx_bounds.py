"""The approximate reports stay within their stated error bounds, checked
against exact answers computed by DuckDB over the same tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from folio import jobs
from folio.oracles import oracle_queries
from folio.plans.fact_sql import with_fact
from oracle import duckdb_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_daily_distinct_within_five_percent(spark, folder):
    exact = {r[0]: r[1] for r in duckdb_rows(folder, oracle_queries()["daily_bookings"])[1]}
    for day, approx_n, rows in jobs.approx_daily_distinct_bookings(spark, folder).collect():
        assert abs(approx_n - exact[day]) <= 0.05 * exact[day]


def test_distinct_guests_within_five_percent(spark, folder):
    sql = with_fact("SELECT country, count(DISTINCT guest_id), count(*) FROM fact GROUP BY 1")
    exact = {r[0]: (r[1], r[2]) for r in duckdb_rows(folder, sql)[1]}
    for country, guests, rows in jobs.approx_distinct_guests_by_country(spark, folder).collect():
        assert abs(guests - exact[country][0]) <= 0.05 * exact[country][0]
        assert rows == exact[country][1]


def test_quantile_ranks_within_one_percent(spark, folder):
    sql = with_fact("SELECT channel_type, datediff('day', CAST(booking_timestamp AS DATE), "
                    "check_in_date) FROM fact WHERE upper(trim(booking_status)) = 'CONFIRMED' "
                    "AND booking_timestamp IS NOT NULL")
    leads = defaultdict(list)
    for channel_type, lead in duckdb_rows(folder, sql)[1]:
        leads[channel_type].append(lead)
    for r in jobs.approx_lead_time_quantiles(spark, folder).collect():
        values = sorted(leads[r["channel_type"]])
        n = len(values)
        assert r["row_count"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert any((q - 0.01) * n <= k <= (q + 0.01) * n for k in ranks)


def test_heavy_hitters(spark, folder):
    sql = with_fact("SELECT property_name, city, country, count(*) FROM fact "
                    "GROUP BY ALL ORDER BY 4 DESC")
    props = duckdb_rows(folder, sql)[1]
    total = sum(p[3] for p in props)
    exact = {tuple(p[:3]): p[3] for p in props}
    kth = props[min(19, len(props) - 1)][3]
    got = jobs.approx_top_properties(spark, folder).collect()
    assert len(got) <= 20
    for r in got:
        assert abs(r["est_rows"] - exact[tuple(r[:3])]) <= 0.001 * total
        assert exact[tuple(r[:3])] >= kth - 0.002 * total
    present = {tuple(r[:3]) for r in got}
    assert all(tuple(p[:3]) in present for p in props if p[3] > kth + 0.002 * total)
