"""Table layouts used across the library.

One definition of each table drives reading, typing, table DDL and the
width checks, so the feed, the staging table, the fact and the dimensions
cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one raw export line, all read as text and bound by header name.
FEED_COLUMNS = [
    "booking_id",
    "guest_id",
    "property_id",
    "channel_id",
    "status",
    "rooms",
    "adults",
    "children",
    "room_type",
    "checkin",
    "checkout",
    "amount",
    "currency",
    "payment_method",
    "created_at",
    "date",
    "file_name",
]

# The export columns that appear inside one CSV file; `date` comes from the
# `date=yyyyMMdd/` folder and `file_name` from the file's own name.
FEED_FILE_COLUMNS = [c for c in FEED_COLUMNS if c not in ("date", "file_name")]

FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS])
FEED_FILE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in FEED_FILE_COLUMNS]
)

# The typed staging table: one row per raw line, nothing dropped.
STAGED_SCHEMA = T.StructType(
    [
        T.StructField("booking_id", T.StringType()),
        T.StructField("guest_id", T.LongType()),
        T.StructField("property_id", T.LongType()),
        T.StructField("channel_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("adults", T.IntegerType()),
        T.StructField("children", T.IntegerType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("checkin", T.DateType()),
        T.StructField("checkout", T.DateType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("date", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ]
)

PROPERTIES_SCHEMA = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("property_name", T.StringType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("chain_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)

CHANNELS_SCHEMA = T.StructType(
    [
        T.StructField("channel_id", T.LongType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("channel_type", T.StringType()),
    ]
)

PROPERTY_ATTRIBUTES = [
    "property_name",
    "property_type",
    "star_rating",
    "chain_name",
    "city",
    "country",
    "country_code",
]
CHANNEL_ATTRIBUTES = ["channel_name", "channel_type"]

# The booking fact: one row per accepted booking event, append-only.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("booking_id", T.StringType()),
        T.StructField("guest_id", T.LongType()),
        T.StructField("property_name", T.StringType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("chain_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("channel_type", T.StringType()),
        T.StructField("booking_status", T.StringType()),
        T.StructField("num_rooms", T.IntegerType()),
        T.StructField("num_adults", T.IntegerType()),
        T.StructField("num_children", T.IntegerType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("check_in_date", T.DateType()),
        T.StructField("check_out_date", T.DateType()),
        T.StructField("total_amount", T.DecimalType(10, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("booking_timestamp", T.TimestampNTZType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Declared character widths of the fact's text columns in the warehouse.
FACT_WIDTHS = {
    "booking_id": 20,
    "property_name": 200,
    "property_type": 50,
    "chain_name": 100,
    "city": 100,
    "country": 100,
    "country_code": 5,
    "channel_name": 100,
    "channel_type": 50,
    "booking_status": 20,
    "room_type": 50,
    "currency": 5,
    "payment_method": 30,
}

# Declared widths of the dimension tables' text columns.
PROPERTY_WIDTHS = {
    "property_name": 200,
    "property_type": 50,
    "chain_name": 100,
    "city": 100,
    "country": 100,
    "country_code": 5,
}
CHANNEL_WIDTHS = {"channel_name": 100, "channel_type": 50}

# Quarantine rows keep the raw text of every feed column plus the reasons.
QUARANTINE_SCHEMA = T.StructType(
    FEED_SCHEMA.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))]
)

# One row per checked batch (an export day or a landed file).
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("feed_date", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("good_rows", T.LongType()),
        T.StructField("bad_rows", T.LongType()),
        T.StructField("bad_ratio", T.DoubleType()),
        T.StructField("outcome", T.StringType()),
    ]
)


def ddl(schema: T.StructType, widths: dict[str, int] | None = None) -> str:
    """Column list for CREATE TABLE, with VARCHAR(n) where a width is declared."""
    widths = widths or {}
    parts = []
    for field in schema.fields:
        if field.name in widths:
            type_sql = f"VARCHAR({widths[field.name]})"
        else:
            type_sql = field.dataType.simpleString().upper()
        parts.append(f"`{field.name}` {type_sql}")
    return ", ".join(parts)
