"""Building small feeds and dimensions in tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from folio.schemas import CHANNELS_SCHEMA, FEED_COLUMNS, FEED_SCHEMA, PROPERTIES_SCHEMA

# A valid raw line; tests change one field at a time. Made-up values.
VALID = {
    "booking_id": "BK000000000001",
    "guest_id": "1000000001",
    "property_id": "10000001",
    "channel_id": "1",
    "status": "CONFIRMED",
    "rooms": "1",
    "adults": "2",
    "children": "0",
    "room_type": "Standard",
    "checkin": "2026-01-10",
    "checkout": "2026-01-12",
    "amount": "100.00",
    "currency": "USD",
    "payment_method": "credit_card",
    "created_at": "2026-01-01 10:00:00",
    "date": "20260101",
    "file_name": "bookings_20260101_000_00.csv",
}


def line(**changes) -> tuple:
    row = dict(VALID)
    row.update(changes)
    return tuple(row[c] for c in FEED_COLUMNS)


def feed(spark: SparkSession, rows: list[tuple]):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def properties(spark: SparkSession, ids=(10000001, 10000002)):
    rows = [(pid, f"Hotel {pid}", "Hotel", 4, None if pid % 2 else "Chain A", f"City {pid % 3}",
             "Lumeria", "LM") for pid in ids]
    return spark.createDataFrame(rows, PROPERTIES_SCHEMA)


def channels(spark: SparkSession, ids=(1, 2, 5)):
    kinds = {1: "Direct", 2: "Direct", 5: "Metasearch"}
    rows = [(cid, f"Channel {cid}", kinds.get(cid, "Direct")) for cid in ids]
    return spark.createDataFrame(rows, CHANNELS_SCHEMA)
