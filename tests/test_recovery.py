"""Repairing quarantined lines: what is added, what stays, reruns and runs after a stop. All lines are made up for the tests."""

from __future__ import annotations

import pytest

from folio.plans import daily_load, recovery
from helpers import channels, feed, line, properties

DAYS = ("20260101", "20260102", "20260103", "20260104")


@pytest.fixture()
def inputs(spark):
    rows = [line(booking_id=f"BK{day}{i}", date=day) for day in DAYS for i in range(30)]
    rows += [line(booking_id="R1", date=DAYS[0], status=" no-show ", currency="", room_type=None)]
    rows += [line(booking_id=f"R2{i}", date=DAYS[1], amount="1,234.50", payment_method='a "b"\n\\c') for i in range(4)]  # halts the day
    rows += [line(booking_id="R3", date=DAYS[1], status="Canceled", checkin="2026-1-9", checkout="2026-01-10"),
             line(booking_id="X1", date=DAYS[1], amount="12,34", currency=" x ")]
    rows += [line(booking_id=f"X2{i}", date=DAYS[2], amount="n/a") for i in range(9)]  # stays halted
    rows += [line(booking_id="R4", date=DAYS[2], amount="1,000")]
    return feed(spark, rows), properties(spark), channels(spark)


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def _tables(spark, wh):
    return [_rows(daily_load.read_fact_days(spark, wh)), _rows(recovery.read_quarantine(spark, wh.quarantine)), _rows(spark.read.parquet(wh.audit))]


def test_recovered_rows_complete_the_fact(spark, inputs, tmp_path):
    wh, whole = (daily_load.Warehouse(str(tmp_path / name)) for name in ("stored", "whole"))
    raw, props, chans = inputs
    before = daily_load.backfill(raw, props, chans, wh).count()
    added = _rows(recovery.recover_quarantined(raw, props, chans, wh))
    daily_load.backfill(recovery.repaired(raw), props, chans, whole)
    assert before == 60 and len(added) == 36
    fact, quarantine, audit = _tables(spark, wh)
    assert fact == _rows(daily_load.read_fact_days(spark, whole))
    # A day that stays halted keeps its whole quarantine, and its counts.
    assert {r[0] for r in quarantine} == {"X1", "R4", *[f"X2{i}" for i in range(9)]}
    assert [(r[11], r[12], r[-1]) for r in quarantine if r[0] == "X1"] == [("12,34", " x ", ["bad_amount"])]
    assert {str(r[-1]): r[2] for r in audit} == {"20260101": 0, "20260102": 1, "20260103": 10, "20260104": 0}
    assert recovery.recover_quarantined(raw, props, chans, wh).count() == 0
    assert _tables(spark, wh) == [fact, quarantine, audit]


@pytest.mark.parametrize("stopped_at", ["write_quarantine", "clear_quarantine", "replace_audit"])
def test_a_run_after_a_stop_finishes_the_job(spark, inputs, tmp_path, monkeypatch, stopped_at):
    wh, other = (daily_load.Warehouse(str(tmp_path / name)) for name in ("stopped", "other"))
    for w in (wh, other):
        daily_load.backfill(*inputs, w)
    recovery.recover_quarantined(*inputs, other)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(daily_load, stopped_at, stop)
        recovery.recover_quarantined(*inputs, wh)
    assert recovery.recover_quarantined(*inputs, wh).count() == 0
    assert _tables(spark, wh) == _tables(spark, other)


def test_nothing_rejected_recovers_nothing(spark, tmp_path):
    wh = daily_load.Warehouse(str(tmp_path / "clean"))
    tables = feed(spark, [line()]), properties(spark), channels(spark)
    daily_load.backfill(*tables, wh)
    assert recovery.recover_quarantined(*tables, wh).count() == 0
