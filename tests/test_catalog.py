"""Catalog tables: repeatable setup, day replacement, declared widths enforced."""

from __future__ import annotations

import pytest

from folio.plans.fact import build_fact
from folio.sources import catalog
from helpers import channels, feed, line, properties


def test_star_schema_and_fact_days(spark, tmp_path):
    db = "folio_test_star"
    catalog.create_star_schema(spark, db, str(tmp_path / "db"))
    catalog.create_star_schema(spark, db, str(tmp_path / "db"))
    table = f"{db}.{catalog.FACT_TABLE}"
    rows = [line(booking_id=f"BK{i:012d}") for i in range(5)]
    fact = build_fact(feed(spark, rows), properties(spark), channels(spark)).fact
    catalog.insert_fact_days(fact, table)
    catalog.insert_fact_days(fact, table)
    assert catalog.scan_fact(spark, table).count() == 5
    catalog.insert_dimension(channels(spark), f"{db}.{catalog.CHANNELS_TABLE}")
    assert spark.table(f"{db}.{catalog.CHANNELS_TABLE}").count() == 3


def test_over_long_value_fails_the_insert(spark, tmp_path):
    db = "folio_test_widths"
    catalog.create_star_schema(spark, db, str(tmp_path / "db"))
    table = f"{db}.{catalog.FACT_TABLE}"
    ok = build_fact(feed(spark, [line()]), properties(spark), channels(spark)).fact
    catalog.insert_fact_days(ok, table)
    long_id = build_fact(feed(spark, [line(booking_id="B" * 21)]), properties(spark),
                         channels(spark)).fact
    with pytest.raises(Exception):
        catalog.insert_fact_days(long_id, table)
    assert [r["booking_id"] for r in catalog.scan_fact(spark, table).collect()] == \
        ["BK000000000001"]


def test_copy_days_skips_oversized_day_and_replaces(spark, tmp_path):
    from folio.plans.warehouse_copy import copy_fact_days

    spark.sql("CREATE DATABASE IF NOT EXISTS folio_test_copy")
    table, location = "folio_test_copy.booking_fact", str(tmp_path / "booking_fact")
    rows = [line(booking_id=f"BK{i:012d}") for i in range(3)]
    rows += [line(booking_id="B" * 21, date="20260102"),
             line(booking_id="BK000000000009", date="20260102")]
    fact = build_fact(feed(spark, rows), properties(spark), channels(spark)).fact
    report = {r["feed_date"]: r["copied"] for r in copy_fact_days(spark, fact, table, location)
              .collect()}
    assert report == {"20260101": True, "20260102": False}
    copy_fact_days(spark, fact, table, location)
    assert catalog.scan_fact(spark, table).count() == 3
    # A new registration of the same location finds the copied days.
    spark.sql(f"DROP TABLE {table}")
    catalog.ensure_fact_table(spark, table, location)
    assert catalog.scan_fact(spark, table).count() == 3
