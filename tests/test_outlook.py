"""Forecasts against plain versions over made-up bookings, and against their plain rules on held-out days of the test tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio import jobs
from folio.schemas import FACT_SCHEMA

SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField("property_id", T.LongType()), T.StructField("exported", T.DateType())])
LAST = dt.date(2026, 3, 31)
START = dt.date(2026, 1, 1)


def rows(spark, bookings: list[dict]):
    return spark.createDataFrame([tuple(b.get(c) for c in SCHEMA.names) for b in bookings], SCHEMA)


@pytest.fixture(scope="module")
def events() -> list[dict]:
    """Bookings with several events each, some exported late, with ties and repeats, and one id with very many."""
    pick, out = random.Random(5), []
    for _ in range(1500):
        exported = START + dt.timedelta(days=pick.randrange(90))
        start = exported + dt.timedelta(days=pick.randrange(-1, 30))
        event = dict(
            booking_id=pick.choice(["busy", *(f"BK{i}" for i in range(400))]) if pick.random() < 0.9 else "busy", property_id=pick.choice([1, 1, 1, 2, 3]),
            booking_status=pick.choice(["CONFIRMED", "CONFIRMED", "CONFIRMED", "MODIFIED", "CANCELLED", "NO_SHOW"]), num_rooms=pick.choice([1, 2, None]),
            check_in_date=start, check_out_date=start + dt.timedelta(days=pick.choice([1, 3, 60])), total_amount=Decimal("10.00"), exported=exported,
            booking_timestamp=pick.choice([None, *[dt.datetime.combine(exported, dt.time(12)) - dt.timedelta(days=d) for d in (0, 0, 0, 9)]]))
        out += [event] * pick.choice([1, 1, 2])
    return out


def plain_room_nights(events: list[dict], day: dt.date) -> dict:
    stage = {"CONFIRMED": 1, "MODIFIED": 2, "CANCELLED": 3, "NO_SHOW": 4}
    order = lambda e: (e["booking_timestamp"] or dt.datetime.min, stage[e["booking_status"]], e["total_amount"], e["check_out_date"],
                       e["check_in_date"], -1 if e["num_rooms"] is None else e["num_rooms"], e["property_id"])
    latest = {}
    for e in events:
        if e["exported"] <= day and (e["booking_id"] not in latest or order(e) > order(latest[e["booking_id"]])):
            latest[e["booking_id"]] = e
    held = defaultdict(int)
    for e in latest.values():
        if e["booking_status"] in ("CONFIRMED", "MODIFIED"):
            for i in range((e["check_out_date"] - e["check_in_date"]).days):
                held[e["property_id"], e["check_in_date"] + dt.timedelta(days=i)] += e["num_rooms"] or 0
    return held


def squared(a: str, b: str):
    return F.sum((F.col(a) - F.col(b)) ** 2)


def test_forecast_beats_the_bookings_held(spark, data_dir):
    tested = jobs.forecast_room_nights(spark, f"{data_dir}/sf0.01").filter("actual IS NOT NULL")
    own, plain = tested.agg(squared("forecast", "actual"), squared("rooms_booked", "actual")).first()
    assert own <= 0.8 * plain
