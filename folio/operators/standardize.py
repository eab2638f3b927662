"""Standardise and type raw export lines (the staging step).

Nothing is dropped here: every raw line becomes one typed row, and text
that does not parse becomes NULL for the checks to catch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.parsing import (
    decimal_amount,
    integer_part,
    normalize_status,
    strict_date,
    strict_timestamp_ntz,
)
from folio.schemas import FEED_COLUMNS, STAGED_SCHEMA

# Feed columns that are typed; the others pass through unchanged.
TYPED_FEED_COLUMNS = [
    "guest_id",
    "property_id",
    "channel_id",
    "status",
    "rooms",
    "adults",
    "children",
    "checkin",
    "checkout",
    "amount",
    "created_at",
]


def typed_expressions() -> dict[str, Column]:
    """Typed value of each typed feed column, as an expression over the raw text."""
    return {
        "guest_id": integer_part("guest_id", "bigint"),
        "property_id": integer_part("property_id", "bigint"),
        "channel_id": integer_part("channel_id", "bigint"),
        "status": normalize_status("status"),
        "rooms": integer_part("rooms", "int"),
        "adults": integer_part("adults", "int"),
        "children": integer_part("children", "int"),
        "checkin": strict_date("checkin"),
        "checkout": strict_date("checkout"),
        "amount": decimal_amount("amount"),
        "created_at": strict_timestamp_ntz("created_at"),
    }


def stage_typed(raw: DataFrame) -> DataFrame:
    """One typed row per raw line, in the staging table's column order."""
    exprs = typed_expressions()
    return raw.select(
        *[(exprs[f.name] if f.name in exprs else F.col(f.name)).alias(f.name)
          for f in STAGED_SCHEMA.fields]
    )


def with_typed(raw: DataFrame, prefix: str = "t_", carry: tuple[str, ...] = ()) -> DataFrame:
    """The raw text columns plus a typed copy of each typed column, named prefix+name.

    Keeping both lets the quarantine hold the original text while the checks
    and the fact use the typed values, from one projection. `carry` names further
    columns to keep.
    """
    exprs = typed_expressions()
    return raw.select(
        *[F.col(c) for c in (*FEED_COLUMNS, *carry)],
        *[exprs[c].alias(prefix + c) for c in TYPED_FEED_COLUMNS],
    )
