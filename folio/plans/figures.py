"""The standard reports as one table of figures, computed from the stored fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.plans.daily_load import Warehouse, stored_fact
from folio.reports import events

# Each report's key columns; all others are figures.
REPORT_KEYS = {
    "fact_row_count": [],
    "status_breakdown": ["booking_status"],
    "confirmed_kpis": [],
    "cancellation_rate": [],
    "daily_bookings": ["booking_calendar_date"],
    "daily_revenue": ["booking_calendar_date"],
    "top_cities": ["city"],
    "channel_mix": ["channel_name", "channel_type"],
    "channel_cancellation_rate": ["channel_name"],
    "property_class_revenue": ["property_type", "star_rating"],
    "stay_length_by_room_type": ["room_type"],
    "lead_time_buckets": ["lead_time_bucket"],
    "payment_method_share": ["payment_method"],
    "chain_concentration": ["chain_name"],
    "stay_length_distribution": ["stay_nights"],
}


def figures(fact: DataFrame, report: str) -> DataFrame:
    """One row per figure of a report: report, group_1, group_2, measure and value."""
    rows, keys = getattr(events, report)(fact), REPORT_KEYS[report]
    groups = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                         for c in rows.columns if c not in keys])
    return (rows.select(groups[0].alias("group_1"), groups[1].alias("group_2"), F.explode(measures).alias("m"))
            .select(F.lit(report).alias("report"), "group_1", "group_2", "m.measure", "m.value"))


def report_figures(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Every standard report's figures, from the fact that earlier loads stored; fails if there is none."""
    fact = stored_fact(spark, warehouse)
    return reduce(DataFrame.unionByName, [figures(fact, report) for report in REPORT_KEYS])
