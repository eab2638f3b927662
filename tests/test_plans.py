"""Physical plans: dimensions are broadcast, filters reach the scan, no Python runs."""

from __future__ import annotations

import os

import pytest

from folio.plans import daily_load
from folio.plans.fact import build_fact
from folio.reports import events
from folio.sources.tables import open_partitions, read_inputs
from helpers import channels, feed, line, properties


@pytest.fixture(scope="module")
def load(spark, data_dir):
    return build_fact(*read_inputs(spark, os.path.join(data_dir, "sf0.001")))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_broadcasts_both_dimensions(load):
    plan = _plan(load.fact)
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan


def test_gate_filter_reaches_the_scan(load):
    plan = _plan(load.fact)
    assert "PushedFilters: [In(date" in plan


def test_reports_stay_in_the_jvm(load):
    for report in (events.channel_mix, events.top_cities, events.repeated_bookings,
                   events.payment_method_share, events.room_nights_by_stay_date):
        plan = _plan(report(load.fact))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(load):
    plan = _plan(events.fact_row_count(load.fact))
    scan = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("guest_id", "room_type", "currency", "payment_method", "created_at"):
        assert unused not in scan


def test_partitioned_writes_do_not_sort_whole_tasks(spark):
    spark.sql("CREATE TABLE IF NOT EXISTS written_by_day (n BIGINT, day STRING) USING parquet PARTITIONED BY (day)")
    insert = "EXPLAIN INSERT INTO written_by_day SELECT id, string(id % 3) FROM range(9)"
    with open_partitions(spark):
        assert "Sort" not in spark.sql(insert).first()[0]
    assert "Sort" in spark.sql(insert).first()[0]  # the session is as before


def test_a_load_keeps_no_whole_task_in_memory(spark, tmp_path, monkeypatch):
    seen, write = [], daily_load._overwrite_partitions
    monkeypatch.setattr(daily_load, "_overwrite_partitions", lambda *args, **options: (
        seen.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))), write(*args, **options)))
    rows = feed(spark, [line(date=f"202601{day:02}") for day in (1, 2, 1, 3)])
    fact = daily_load.backfill(rows, properties(spark), channels(spark), daily_load.Warehouse(str(tmp_path)))
    assert fact.count() == 4
    assert len(seen) == 3 and min(seen) > 3  # quarantine, audit and fact: more open files than days
