"""Whole-query DuckDB SQL for the named jobs, composed from the SQL kept
beside each job's Spark code. The input tables are expected as views named
booking_feed, properties_dim, booking_channels_dim and feed_arrivals.
Approximate reports have no entry: their answers are not fixed.
"""

from __future__ import annotations

from folio.operators import quality_sql as q
from folio.plans.figures import REPORT_KEYS
from folio.plans.fact_sql import with_fact, with_file_gate
from folio.plans.recovery_sql import RECOVERED_ROWS_SQL
from folio.reports import events_sql as e

_FACT_COLUMNS = ("booking_id, guest_id, property_name, property_type, star_rating, chain_name, "
                 "city, country, country_code, channel_name, channel_type, booking_status, "
                 "num_rooms, num_adults, num_children, room_type, check_in_date, check_out_date, "
                 "total_amount, currency, payment_method, booking_timestamp")

_LEGACY_GATE = f"SELECT feed_date, outcome FROM ({q.LEGACY_REJECT_ACCOUNTING_SQL})"
_ALL_DAYS_GATE = "SELECT feed_date, 'loaded' AS outcome FROM day_outcomes_strict"

# Fact reports: name -> SQL over relation `fact`.
FACT_REPORTS = {
    "fact_row_count": e.FACT_ROW_COUNT_SQL,
    "status_breakdown": e.STATUS_BREAKDOWN_SQL,
    "confirmed_kpis": e.CONFIRMED_KPIS_SQL,
    "cancellation_rate": e.CANCELLATION_RATE_SQL,
    "daily_bookings": e.DAILY_BOOKINGS_SQL,
    "daily_revenue": e.DAILY_REVENUE_SQL,
    "top_cities": e.TOP_CITIES_SQL,
    "channel_mix": e.CHANNEL_MIX_SQL,
    "channel_cancellation_rate": e.CHANNEL_CANCELLATION_RATE_SQL,
    "property_class_revenue": e.PROPERTY_CLASS_REVENUE_SQL,
    "stay_length_by_room_type": e.STAY_LENGTH_BY_ROOM_TYPE_SQL,
    "lead_time_buckets": e.LEAD_TIME_BUCKETS_SQL,
    "payment_method_share": e.PAYMENT_METHOD_SHARE_SQL,
    "repeated_bookings": e.REPEATED_BOOKINGS_SQL,
    "chain_concentration": e.CHAIN_CONCENTRATION_SQL,
    "stay_length_distribution": e.STAY_LENGTH_DISTRIBUTION_SQL,
    "revenue_by_currency": e.REVENUE_BY_CURRENCY_SQL,
    "daily_channel_revenue": e.DAILY_CHANNEL_REVENUE_SQL,
    "country_revenue": e.COUNTRY_REVENUE_SQL,
    "property_scorecard": e.PROPERTY_SCORECARD_SQL,
    "room_nights_by_stay_date": e.ROOM_NIGHTS_BY_STAY_DATE_SQL,
    "channel_lead_time": e.CHANNEL_LEAD_TIME_SQL,
    "repeat_guests": e.REPEAT_GUESTS_SQL,
    "repeated_booking_ids": e.REPEATED_BOOKING_IDS_SQL,
    "confirmed_then_cancelled": e.CONFIRMED_THEN_CANCELLED_SQL,
    "current_status_breakdown": e.CURRENT_STATUS_BREAKDOWN_SQL,
    "cancellation_lead_time": e.CANCELLATION_LEAD_TIME_SQL,
}

# Datasets written by the dashboard refresh, in refresh order.
DASHBOARD_DATASETS = [
    "fact_row_count", "status_breakdown", "confirmed_kpis", "cancellation_rate",
    "daily_bookings", "daily_revenue", "top_cities", "channel_mix",
    "channel_cancellation_rate", "property_class_revenue", "stay_length_by_room_type",
    "lead_time_buckets", "payment_method_share", "repeated_bookings",
    "chain_concentration", "stay_length_distribution",
]


# One arrival per landed file from its notices.
ARRIVALS_SQL = """
SELECT file_name, min(feed_date) AS feed_date, min(object_key) AS object_key,
       min(landed_at) AS first_landed_at, count(*) AS notices,
       CAST(datediff('day', strptime(min(feed_date), '%Y%m%d')::DATE + 1,
                     CAST(min(landed_at) AS DATE)) AS INTEGER) AS days_late
FROM feed_arrivals GROUP BY file_name
"""


def _figures(report: str) -> str:
    """A report's rows as one row per figure, from the keys that `folio.plans.figures` lists."""
    keys = REPORT_KEYS[report]
    groups = [f"CAST({k} AS VARCHAR)" for k in keys] + ["NULL"] * (2 - len(keys))
    others = f"COLUMNS(* EXCLUDE ({', '.join(keys)}))" if keys else "COLUMNS(*)"
    rows = f"SELECT {', '.join([*keys, f'CAST({others} AS DOUBLE)'])} FROM ({FACT_REPORTS[report]})"
    return (f"SELECT '{report}' AS report, {groups[0]} AS group_1, {groups[1]} AS group_2, measure, value "
            f"FROM ({rows}) UNPIVOT INCLUDE NULLS (value FOR measure IN ({others}))")


def oracle_queries() -> dict[str, str]:
    out = {name: with_fact(sql) for name, sql in FACT_REPORTS.items()}
    fact_sql = with_fact(f"SELECT {_FACT_COLUMNS} FROM fact")
    out["report_stored_fact"] = with_fact(" UNION ALL ".join(f"SELECT * FROM ({_figures(r)})" for r in REPORT_KEYS))
    out["backfill_bookings"] = fact_sql
    out["load_landed_folders"] = fact_sql
    out["reload_date_range"] = fact_sql
    out["copy_fact_to_warehouse"] = fact_sql
    out["load_bookings_legacy_gate"] = with_fact(
        f"SELECT {_FACT_COLUMNS} FROM fact", gate_sql=_LEGACY_GATE)
    out["load_daily_bookings"] = with_fact(
        f"SELECT {_FACT_COLUMNS} FROM fact_days "
        "WHERE feed_date = (SELECT min(date) FROM booking_feed)")
    out["partitioned_fact_export"] = with_fact(
        f"SELECT {_FACT_COLUMNS}, CAST(booking_timestamp AS DATE) AS booking_date FROM fact")
    out["dedupe_arrival_notices"] = ARRIVALS_SQL
    out["stage_typed_bookings"] = with_fact(q.STAGE_TYPED_BOOKINGS_SQL)
    out["quarantine_rejects"] = with_fact(q.QUARANTINE_REJECTS_SQL)
    out["batch_quality_report"] = with_fact(q.BATCH_QUALITY_REPORT_SQL)
    out["legacy_reject_accounting"] = with_fact(q.LEGACY_REJECT_ACCOUNTING_SQL)
    out["reject_reason_counts"] = with_fact(q.REJECT_REASON_COUNTS_SQL)
    out["unknown_dimension_keys"] = with_fact(q.UNKNOWN_DIMENSION_KEYS_SQL)
    out["duplicate_dimension_keys"] = q.DUPLICATE_DIMENSION_KEYS_SQL
    out["recover_quarantined_rows"] = RECOVERED_ROWS_SQL
    out["feed_drift"] = q.FEED_DRIFT_SQL
    out["late_booking_rows"] = with_fact(q.LATE_BOOKING_ROWS_SQL)
    out["oversized_fact_values"] = with_fact(q.OVERSIZED_FACT_VALUES_SQL, gate_sql=_ALL_DAYS_GATE)
    counts = " UNION ALL ".join(
        f"SELECT '{name}' AS dataset, (SELECT count(*) FROM ({FACT_REPORTS[name]})) AS row_count"
        for name in DASHBOARD_DATASETS)
    out["refresh_dashboard_datasets"] = with_fact(f"SELECT * FROM ({counts}) ORDER BY dataset")
    return out
