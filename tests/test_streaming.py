"""The file stream: one file per batch, restarts, halted files, header checks."""

from __future__ import annotations

import csv
import os

import pytest
from folio.schemas import FEED_FILE_COLUMNS
from folio.streaming import notices
from helpers import VALID, channels, properties


def _write(path, rows, header=FEED_FILE_COLUMNS, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if r.get(c) is None else r[c] for c in FEED_FILE_COLUMNS])
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def _rows(prefix, n, **changes):
    out = []
    for i in range(n):
        r = dict(VALID)
        r["booking_id"] = f"{prefix}{i:08d}"
        r["created_at"] = f"2026-01-0{1 + i % 3} 1{i % 10}:00:00"
        r.update(changes)
        out.append(r)
    return out


def test_notices_collapse_per_file(spark, tmp_path):
    import datetime as dt

    rows = [(1, "a.csv", "20260101", "k/a.csv", dt.datetime(2026, 1, 2, 5, 0)),
            (2, "a.csv", "20260101", "k/a.csv", dt.datetime(2026, 1, 2, 9, 0)),
            (3, "b.csv", "20260101", "k/b.csv", dt.datetime(2026, 1, 4, 1, 0))]
    src = str(tmp_path / "notices")
    spark.createDataFrame(rows, notices.NOTICE_SCHEMA).write.parquet(src)
    got = {r["file_name"]: (r["notices"], r["days_late"])
           for r in notices.run_dedupe(spark, src, str(tmp_path / "out"))
           .collect()}
    assert got == {"a.csv": (2, 0), "b.csv": (1, 2)}


def test_quotes_commas_and_empty_text_survive_landing(spark, tmp_path):
    # Made-up export lines: text that only reads back right with doubled quotes.
    from folio.plans.daily_load import CSV_WRITE_OPTIONS
    from folio.sources.tables import read_feed_csv

    land = str(tmp_path / "land")
    texts = ['a "quoted" room, large', "", None, 'ends with "']
    columns = ["booking_id", *[c for c in FEED_FILE_COLUMNS if c != "booking_id"]]
    rows = [(f"BK{i}", *[t if c == "room_type" else "x" for c in columns[1:]], "20260101") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*columns, "date"]))
    (frame.select(*FEED_FILE_COLUMNS, "date").coalesce(1).write.options(**CSV_WRITE_OPTIONS)
     .option("nullValue", "").partitionBy("date").csv(land))
    read = {r["booking_id"]: r["room_type"] for r in read_feed_csv(spark, land).collect()}
    assert read == {f"BK{i}": t for i, t in enumerate(texts)}
