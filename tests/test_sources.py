"""Reading landed export files in batch: header binding, day folders, file names."""

from __future__ import annotations

import csv
import os

import pytest

from folio.operators import quality
from folio.plans import daily_load
from folio.schemas import FEED_COLUMNS, FEED_FILE_COLUMNS
from folio.sources.tables import MissingColumns, read_feed_csv
from helpers import VALID, channels, feed, line, properties


def _land(root, day, name, n, header=FEED_FILE_COLUMNS):
    path = os.path.join(root, f"date={day}", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for i in range(n):
            row = dict(VALID, booking_id=f"BK{day}{i:04d}")
            w.writerow([row[c] for c in header])


def test_reads_all_days_with_day_and_file(spark, tmp_path):
    root = str(tmp_path / "landing")
    _land(root, "20260101", "a.csv", 3)
    _land(root, "20260102", "b.csv", 2)
    df = read_feed_csv(spark, root)
    assert df.columns == FEED_COLUMNS
    got = sorted((r["date"], r["file_name"]) for r in df.collect())
    assert got == [("20260101", "a.csv")] * 3 + [("20260102", "b.csv")] * 2


def test_reads_only_requested_days(spark, tmp_path):
    root = str(tmp_path / "landing")
    _land(root, "20260101", "a.csv", 3)
    _land(root, "20260102", "b.csv", 2)
    df = read_feed_csv(spark, root, dates=["20260102"])
    assert [r["date"] for r in df.collect()] == ["20260102", "20260102"]


def test_binds_columns_by_header_name(spark, tmp_path):
    root = str(tmp_path / "landing")
    header = list(reversed(FEED_FILE_COLUMNS))
    _land(root, "20260101", "a.csv", 1, header=header)
    row = read_feed_csv(spark, root).first()
    assert row["booking_id"] == "BK202601010000" and row["amount"] == VALID["amount"]


def test_each_file_may_have_its_own_column_order_and_line_breaks_in_text(spark, tmp_path):
    root = str(tmp_path / "landing")
    _land(root, "20260101", "a.csv", 2)
    _land(root, "20260101", "b.csv", 2, header=[*reversed(FEED_FILE_COLUMNS)])
    path = os.path.join(root, "date=20260101", "c.csv")
    with open(path, "w", newline="") as fh:
        csv.writer(fh, lineterminator="\n").writerows([FEED_FILE_COLUMNS, [dict(VALID, room_type='two\r\nlines, "quoted"')[c] for c in FEED_FILE_COLUMNS]])
    rows = read_feed_csv(spark, root).collect()
    assert sorted(r["booking_id"] for r in rows if r["file_name"] != "c.csv") == ["BK202601010000", "BK202601010000", "BK202601010001", "BK202601010001"]
    assert [r["room_type"] for r in rows if r["file_name"] == "c.csv"] == ['two\r\nlines, "quoted"']
    assert {r["amount"] for r in rows} == {VALID["amount"]}


def test_landed_folders_load_by_day(spark, tmp_path):
    root, wh = str(tmp_path / "landing"), daily_load.Warehouse(str(tmp_path / "warehouse"))
    props, chans = properties(spark), channels(spark)
    with pytest.raises(daily_load.NoStoredFact):
        daily_load.stored_fact(spark, wh)
    for day, n in (("20260101", 3), ("20260102", 2), ("20260103", 4)):
        _land(root, day, "a.csv", n)
    load = lambda days=None: daily_load.load_landed_folders(spark, root, props, chans, wh, days).count()
    assert load(["20260101", "20260102"]) == 5 and load() == 9
    _land(root, "20260102", "a.csv", 1)
    assert load(["20260102"]) == 8 and daily_load.stored_fact(spark, wh).count() == 8
    _land(root, "20260104", "a.csv", 1, header=[c for c in FEED_FILE_COLUMNS if c != "amount"])
    with pytest.raises(MissingColumns, match="amount"):
        load()
    assert daily_load.read_fact(spark, wh).count() == 8


def test_a_quarantine_written_anew_holds_no_older_days(spark, tmp_path):
    bad = lambda day: line(date=day, status="PENDING")
    both = quality.check_feed(feed(spark, [bad("20260101"), bad("20260102")]), quality.Dimensions.prepare(properties(spark), channels(spark)))
    path = str(tmp_path / "quarantine")
    for days, rows in ((2, both), (1, both.filter("date = '20260101'"))):
        daily_load.write_quarantine(quality.quarantine_rows(rows), path, whole=True)
        assert len([d for d in os.listdir(path) if d.startswith("feed_date=")]) == days
