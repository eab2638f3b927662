"""Predicates and derived columns shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_confirmed(c: Column | str = "booking_status") -> Column:
    """Status, trimmed and upper-cased, is CONFIRMED (NULL status is not)."""
    return F.coalesce(F.upper(F.trim(_col(c))) == F.lit("CONFIRMED"), F.lit(False))


def is_cancelled(c: Column | str = "booking_status") -> Column:
    """Status, trimmed and upper-cased, is CANCELLED or its one-L spelling."""
    return F.coalesce(
        F.upper(F.trim(_col(c))).isin("CANCELLED", "CANCELED"), F.lit(False)
    )


def booking_day(c: Column | str = "booking_timestamp") -> Column:
    """Calendar day of the event time, with no zone conversion."""
    return F.to_date(_col(c))


def stay_nights(check_in: str = "check_in_date", check_out: str = "check_out_date") -> Column:
    """Signed number of nights from check-in to check-out."""
    return F.datediff(F.col(check_out), F.col(check_in))


def lead_days(timestamp: str = "booking_timestamp", check_in: str = "check_in_date") -> Column:
    """Days from the booking's calendar day to check-in; NULL without a timestamp."""
    return F.datediff(F.col(check_in), booking_day(timestamp))


# Lead-time buckets in report order; values below zero go last.
LEAD_TIME_BUCKETS = [
    "0_to_7_days",
    "8_to_30_days",
    "31_to_90_days",
    "over_90_days",
    "checkin_before_booking_date",
]


def lead_time_bucket(lead: Column) -> Column:
    """Bucket of a lead time in days; a NULL lead falls into over_90_days."""
    return (
        F.when(lead < 0, F.lit("checkin_before_booking_date"))
        .when(lead <= 7, F.lit("0_to_7_days"))
        .when(lead <= 30, F.lit("8_to_30_days"))
        .when(lead <= 90, F.lit("31_to_90_days"))
        .otherwise(F.lit("over_90_days"))
    )


def lead_time_bucket_rank(bucket: Column) -> Column:
    """Position of a bucket in report order."""
    out = None
    for i, name in enumerate(LEAD_TIME_BUCKETS):
        out = F.when(bucket == name, F.lit(i)) if out is None else out.when(bucket == name, F.lit(i))
    return out


# Lifecycle order used to break ties between events at the same time:
# a later stage wins.
STATUS_LIFECYCLE_RANK = {"CONFIRMED": 1, "MODIFIED": 2, "CANCELLED": 3, "NO_SHOW": 4}


def status_rank(c: Column | str = "booking_status") -> Column:
    col = _col(c)
    out = None
    for name, rank in STATUS_LIFECYCLE_RANK.items():
        out = (F.when(col == F.lit(name), F.lit(rank)) if out is None
               else out.when(col == F.lit(name), F.lit(rank)))
    return out.otherwise(F.lit(0))


def percent_half_up(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator, computed in exact decimals and rounded
    half up to 2 places as decimal(5,2); NULL when the denominator is 0 or NULL."""
    num = numerator.cast("decimal(20,0)") * F.lit(100)
    den = denominator.cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), 2).cast("decimal(5,2)")


def share_half_up(part: Column, total: Column) -> Column:
    """100 x part / total for decimal sums, exact, rounded half up to 2 places."""
    num = part.cast("decimal(22,2)") * F.lit(100)
    den = total.cast("decimal(22,2)")
    return F.round(F.when(den != 0, F.try_divide(num, den)), 2).cast("decimal(5,2)")


def money(c: Column) -> Column:
    """Revenue output type: a decimal sum widened to decimal(38,2)."""
    return c.cast("decimal(38,2)")
