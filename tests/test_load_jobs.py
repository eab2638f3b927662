"""Side effects of the loading jobs: per-day partitions, idempotent reruns,
halted days, range reloads and the latest-booking merge."""

from __future__ import annotations

import os

import pytest

from folio.config import LoadRules
from folio.plans import daily_load, export
from helpers import channels, feed, line, properties
from oracle import normalized


def _rows():
    rows = []
    for d in range(1, 4):
        day = f"2026010{d}"
        rows += [line(booking_id=f"BK{d}{i:010d}", date=day, file_name=f"f{d}.csv",
                      created_at=f"2026-01-0{d} 0{i % 10}:00:00") for i in range(20)]
    rows.append(line(booking_id="BK1000000000", date="20260101", status="CANCELLED",
                     created_at="2026-01-01 11:00:00"))
    rows.append(line(booking_id=None, date="20260101"))
    rows += [line(booking_id=f"BQ{i}", date="20260103", amount="x") for i in range(2)]
    return rows


@pytest.fixture()
def inputs(spark):
    return feed(spark, _rows()), properties(spark), channels(spark)


def _partitions(path):
    return sorted(p for p in os.listdir(path) if "=" in p) if os.path.exists(path) else []


def test_backfill_is_idempotent_and_per_day(spark, inputs, tmp_path):
    wh = daily_load.Warehouse(str(tmp_path / "wh"))
    first = daily_load.backfill(*inputs, wh).count()
    second = daily_load.backfill(*inputs, wh).count()
    # Day 3 has 2 rejects in 22 rows (above 5%) and is halted.
    assert first == second == 41
    assert _partitions(wh.fact) == [f"feed_date=2026010{d}" for d in (1, 2, 3)]
    assert _partitions(wh.audit) == [f"feed_date=2026010{d}" for d in (1, 2, 3)]
    assert _partitions(wh.quarantine) == ["feed_date=20260101", "feed_date=20260103"]
    audit = spark.read.parquet(wh.audit).count()
    assert audit == 3


def test_halted_day_is_recorded_and_skipped(spark, inputs, tmp_path):
    wh = daily_load.Warehouse(str(tmp_path / "wh"))
    daily_load.backfill(*inputs, wh)
    strict = LoadRules(reject_threshold=0.05)
    with pytest.raises(daily_load.BatchHalted, match="20260103"):
        daily_load.load_daily_bookings(*inputs, "20260103", wh, strict)
    # The day's old rows are gone, its quarantine and audit were rewritten.
    assert daily_load.read_fact(spark, wh, ["20260103"]).count() == 0
    assert daily_load.read_fact(spark, wh, ["20260102"]).count() == 20
    audit = {r["feed_date"]: r["outcome"] for r in spark.read.parquet(wh.audit).collect()
             if str(r["feed_date"]) == "20260103"}
    assert list(audit.values()) == ["halted"]


def test_reload_range_replaces_only_its_days(spark, inputs, tmp_path):
    wh = daily_load.Warehouse(str(tmp_path / "wh"))
    raw, props, chans = inputs
    daily_load.backfill(raw, props, chans, wh)
    got = daily_load.reload_date_range(raw, props, chans, "20260102", "20260103", wh)
    assert got.count() == 20
    assert daily_load.read_fact(spark, wh).count() == 41
    daily_load.reload_date_range(raw, props, chans, "20260101", "20260101", wh,
                                 LoadRules(reject_threshold=0.0))
    assert daily_load.read_fact(spark, wh).count() == 20


def test_partitioned_export_round_trip(spark, inputs, tmp_path):
    wh = daily_load.Warehouse(str(tmp_path / "wh"))
    fact = daily_load.backfill(*inputs, wh)
    out = export.write_partitioned_fact(fact, str(tmp_path / "by_day"))
    assert out.count() == fact.count()
    assert _partitions(str(tmp_path / "by_day")) == [
        f"booking_date=2026-01-0{d}" for d in (1, 2)]
    export.write_partitioned_fact(fact, str(tmp_path / "by_day"))
    assert spark.read.parquet(str(tmp_path / "by_day")).count() == fact.count()


def test_partitioned_export_takes_more_tasks_for_more_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(export, "SORTED_ROWS", 10)
    raw = feed(spark, [line(booking_id=f"BK{i}", created_at=f"2026-01-01 10:{i // 60:02}:{i % 60:02}") for i in range(200)])
    fact = daily_load.backfill(raw, properties(spark), channels(spark), daily_load.Warehouse(str(tmp_path / "load")))
    out = export.write_partitioned_fact(fact, str(tmp_path / "by_day"))
    assert out.count() == 200
    assert len(out.inputFiles()) > 15


def test_dashboard_refresh_counts(spark, inputs, tmp_path):
    wh = daily_load.Warehouse(str(tmp_path / "wh"))
    fact = daily_load.backfill(*inputs, wh)
    counts = {r["dataset"]: r["row_count"] for r in
              export.refresh_datasets(fact, str(tmp_path / "datasets")).collect()}
    assert len(counts) == 16 and counts["fact_row_count"] == 1
    assert export.read_dataset(spark, str(tmp_path / "datasets"), "top_cities").count() \
        == counts["top_cities"]


def test_reload_from_folders_reads_only_the_range(spark, inputs, tmp_path):
    raw, props, chans = inputs
    wh, landing = daily_load.Warehouse(str(tmp_path / "wh")), str(tmp_path / "landing")
    raw.write.options(**daily_load.CSV_WRITE_OPTIONS).option("nullValue", "").partitionBy("date", "file_name").csv(landing)
    days = sorted(r[0] for r in raw.select("date").distinct().collect())
    for day in (days[0], "20991231"):  # folders out of the range, whose header would fail the load
        (tmp_path / "landing" / f"date={day}").mkdir(exist_ok=True)
        (tmp_path / "landing" / f"date={day}" / "other.csv").write_text("not,an,export\n1,2,3\n")
    daily_load.backfill(raw, props, chans, wh)
    before = normalized(map(tuple, daily_load.read_fact_days(spark, wh).collect()))
    got = daily_load.reload_landed_range(spark, landing, props, chans, days[1], days[-1], wh)
    assert got.count() == daily_load.read_fact(spark, wh, days[1:]).count() > 0
    assert normalized(map(tuple, daily_load.read_fact_days(spark, wh).collect())) == before


def test_quarantine_csv_keeps_raw_text(spark, tmp_path):
    rows = [line(booking_id="BKQ1", room_type=" Suite ", amount="1,200.00"),
            line(booking_id="BKQ2", status=' "quoted", status ')]
    wh = daily_load.Warehouse(str(tmp_path / "wh"))
    daily_load.load_days(feed(spark, rows), properties(spark), channels(spark), wh)
    back = (spark.read.option("header", True).option("escape", '"')
            .csv(wh.quarantine).orderBy("booking_id").collect())
    assert [(r["room_type"], r["amount"], r["status"], r["reasons"]) for r in back] == [
        (" Suite ", "1,200.00", "CONFIRMED", "bad_amount"),
        ("Standard", "100.00", ' "quoted", status ', "bad_status")]
