"""Map checked, enriched lines onto the fact table's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.config import DEFAULT_RULES, LoadRules
from folio.functions.parsing import map_values
from folio.schemas import FACT_SCHEMA


def fact_columns(rules: LoadRules = DEFAULT_RULES, with_feed_date: bool = True):
    """Projection from a checked frame to the 22 fact columns (plus the export
    day the row was loaded with, used to partition and replace a day's rows)."""
    source = {
        "booking_id": F.col("booking_id"),
        "guest_id": F.col("t_guest_id"),
        "booking_status": F.col("t_status"),
        "num_rooms": F.col("t_rooms"),
        "num_adults": F.col("t_adults"),
        "num_children": F.col("t_children"),
        "room_type": F.col("room_type"),
        "check_in_date": F.col("t_checkin"),
        "check_out_date": F.col("t_checkout"),
        "total_amount": F.col("t_amount"),
        "currency": F.col("currency"),
        "payment_method": map_values("payment_method", rules.payment_labels),
        "booking_timestamp": F.col("t_created_at"),
    }
    cols = [
        (source[f.name] if f.name in source else F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in FACT_SCHEMA.fields
    ]
    if with_feed_date:
        cols.append(F.col("date").alias("feed_date"))
    return cols


def to_fact(checked: DataFrame, rules: LoadRules = DEFAULT_RULES,
            with_feed_date: bool = True) -> DataFrame:
    return checked.select(*fact_columns(rules, with_feed_date))
