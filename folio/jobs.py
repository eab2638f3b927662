"""Named jobs over a folder of input tables.

Every function here takes a SparkSession and the folder holding the input
Parquet tables (`booking_feed`, `properties_dim`, `booking_channels_dim`,
`feed_arrivals`) and returns a DataFrame. Reports derive the fact exactly as
a backfill of every export day would leave it; jobs with side effects write
their tables under the session's warehouse directory and return what they
read back.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.config import DEFAULT_RULES
from folio.operators import latest as latest_ops
from folio.operators import quality
from folio.operators.enrich import fact_columns, to_fact
from folio.operators.standardize import stage_typed, with_typed
from folio.plans import daily_load
from folio.plans.fact import build_fact, gate
from folio.plans.figures import report_figures
from folio.plans.recovery import recover_quarantined
from folio.reports import approx, events, outlook, stays
from folio.schemas import FACT_WIDTHS
from folio.sources.tables import default_warehouse, open_partitions, read_inputs, read_table

log = logging.getLogger(__name__)


def _run_name(job: str, folder: str) -> str:
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]
    return f"{job}_{digest}"


def warehouse_for(spark: SparkSession, job: str, folder: str) -> daily_load.Warehouse:
    return daily_load.Warehouse(default_warehouse(spark, _run_name(job, folder)))


def fact(spark: SparkSession, folder: str, mode: str = "strict") -> DataFrame:
    """The fact as a backfill of every export day leaves it (22 columns)."""
    raw, properties, channels = read_inputs(spark, folder)
    return build_fact(raw, properties, channels, DEFAULT_RULES, mode).fact.drop("feed_date")


# Reports over the fact -------------------------------------------------------

def fact_row_count(spark, folder):
    return events.fact_row_count(fact(spark, folder))


def status_breakdown(spark, folder):
    return events.status_breakdown(fact(spark, folder))


def confirmed_kpis(spark, folder):
    return events.confirmed_kpis(fact(spark, folder))


def cancellation_rate(spark, folder):
    return events.cancellation_rate(fact(spark, folder))


def daily_bookings(spark, folder):
    return events.daily_bookings(fact(spark, folder))


def daily_revenue(spark, folder):
    return events.daily_revenue(fact(spark, folder))


def top_cities(spark, folder):
    return events.top_cities(fact(spark, folder))


def channel_mix(spark, folder):
    return events.channel_mix(fact(spark, folder))


def channel_cancellation_rate(spark, folder):
    return events.channel_cancellation_rate(fact(spark, folder))


def property_class_revenue(spark, folder):
    return events.property_class_revenue(fact(spark, folder))


def stay_length_by_room_type(spark, folder):
    return events.stay_length_by_room_type(fact(spark, folder))


def lead_time_buckets(spark, folder):
    return events.lead_time_buckets(fact(spark, folder))


def payment_method_share(spark, folder):
    return events.payment_method_share(fact(spark, folder))


def repeated_bookings(spark, folder):
    return events.repeated_bookings(fact(spark, folder))


def chain_concentration(spark, folder):
    return events.chain_concentration(fact(spark, folder))


def stay_length_distribution(spark, folder):
    return events.stay_length_distribution(fact(spark, folder))


def revenue_by_currency(spark, folder):
    return events.revenue_by_currency(fact(spark, folder))


def daily_channel_revenue(spark, folder):
    return events.daily_channel_revenue(fact(spark, folder))


def country_revenue(spark, folder):
    return events.country_revenue(fact(spark, folder))


def property_scorecard(spark, folder):
    return events.property_scorecard(fact(spark, folder))


def room_nights_by_stay_date(spark, folder):
    return events.room_nights_by_stay_date(fact(spark, folder))


def channel_lead_time(spark, folder):
    return events.channel_lead_time(fact(spark, folder))


def repeat_guests(spark, folder):
    return events.repeat_guests(fact(spark, folder))


def repeated_booking_ids(spark, folder):
    return events.repeated_booking_ids(fact(spark, folder))


def confirmed_then_cancelled(spark, folder):
    return events.confirmed_then_cancelled(fact(spark, folder))


def cancellation_lead_time(spark, folder):
    return events.cancellation_lead_time(fact(spark, folder))


def _written(spark, folder, name: str, table: DataFrame) -> DataFrame:
    """The table stored beside the fact, as read back."""
    path = warehouse_for(spark, name, folder).path(name)
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def booking_history(spark, folder):
    """Every version of each booking, written as its own table beside the fact."""
    return _written(spark, folder, "booking_history", stays.booking_history(fact(spark, folder)))


def booking_pace(spark, folder):
    return stays.booking_pace(fact(spark, folder))


def earned_revenue_by_stay_month(spark, folder):
    return stays.earned_revenue_by_stay_month(fact(spark, folder))


def guest_lifetime_value(spark, folder):
    return stays.guest_lifetime_value(fact(spark, folder))


def channel_outcomes(spark, folder):
    return stays.channel_outcomes(fact(spark, folder))


def _accepted_stays(spark, folder) -> DataFrame:
    """Fact columns and property_id of all accepted rows of the days that pass."""
    raw, properties, channels = read_inputs(spark, folder)
    load = build_fact(raw, properties, channels)
    return load.accepted.select(*fact_columns(with_feed_date=False), F.col("t_property_id").alias("property_id"))


def property_occupancy(spark, folder):
    return stays.property_occupancy(_accepted_stays(spark, folder), read_table(spark, folder, "property_rooms"))


def revenue_per_available_room(spark, folder):
    return stays.revenue_per_available_room(_accepted_stays(spark, folder), read_table(spark, folder, "property_rooms"),
                                            read_table(spark, folder, "properties_dim"))


def double_booked_stays(spark, folder):
    return stays.double_booked_stays(_accepted_stays(spark, folder))


def forecast_room_nights(spark, folder):
    """Forecast from the feed's last export day, halted or not."""
    raw, properties, channels = read_inputs(spark, folder)
    accepted = build_fact(raw, properties, channels).accepted.select(
        *fact_columns(with_feed_date=False), F.col("t_property_id").alias("property_id"), F.to_date("date", "yyyyMMdd").alias("exported"))
    return outlook.forecast_room_nights(accepted, raw.agg(F.coalesce(F.to_date(F.max("date"), "yyyyMMdd"), F.current_date())).first()[0])


def cancellation_risk(spark, folder):
    return outlook.cancellation_risk(fact(spark, folder))


def latest_booking_state(spark, folder):
    """Latest event per booking, written as its own table beside the fact."""
    state = latest_ops.latest_booking_state(fact(spark, folder))
    path = warehouse_for(spark, "latest_booking_state", folder).path("latest_booking")
    state.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def current_status_breakdown(spark, folder):
    return latest_ops.current_status_breakdown(latest_ops.latest_booking_state(fact(spark, folder)))


def status_transition_counts(spark, folder):
    return latest_ops.status_transitions(fact(spark, folder))


# Approximate reports -----------------------------------------------------------

def approx_daily_distinct_bookings(spark, folder):
    return approx.approx_daily_distinct_bookings(fact(spark, folder))


def approx_distinct_guests_by_country(spark, folder):
    return approx.approx_distinct_guests_by_country(fact(spark, folder))


def approx_lead_time_quantiles(spark, folder):
    return approx.approx_lead_time_quantiles(fact(spark, folder))


def approx_top_properties(spark, folder):
    return approx.approx_top_properties(fact(spark, folder))


# Feed quality -------------------------------------------------------------------

def _checked(spark, folder, enrich: bool = False):
    """Every raw line with its reasons. Without enrichment only key membership
    is looked up, so these reports also run when a dimension repeats a key."""
    raw, properties, channels = read_inputs(spark, folder)
    dims = quality.Dimensions.prepare(properties, channels, require_unique=enrich)
    return quality.check_feed(raw, dims, DEFAULT_RULES, enrich=enrich)


def stage_typed_bookings(spark, folder):
    """Every raw line standardised and typed, written as the staging table."""
    raw, _, _ = read_inputs(spark, folder)
    path = warehouse_for(spark, "stage_typed_bookings", folder).path("staging")
    with open_partitions(spark):
        stage_typed(raw).write.mode("overwrite").partitionBy("date").parquet(path)
    staged = spark.read.parquet(path).withColumn("date", F.col("date").cast("string"))
    from folio.schemas import STAGED_SCHEMA

    return staged.select(*[F.col(f.name).cast(f.dataType) for f in STAGED_SCHEMA.fields])


def quarantine_rejects(spark, folder):
    """Every rejected line with its raw text and reasons; also written as CSV per day."""
    rejects = quality.quarantine_rows(_checked(spark, folder))
    wh = warehouse_for(spark, "quarantine_rejects", folder)
    daily_load.write_quarantine(rejects, wh.quarantine, whole=True)
    return rejects


def batch_quality_report(spark, folder):
    """Counts and outcome of each export day, also written to the audit table; logs a
    notice for each halted day."""
    load = gate(_checked(spark, folder))
    daily_load.write_audit(load, warehouse_for(spark, "batch_quality", folder).audit, whole=True)
    for notice in load.halt_notices(DEFAULT_RULES.reject_threshold):
        log.warning(notice)
    return load.audit_frame().orderBy("feed_date")


def legacy_reject_accounting(spark, folder):
    return quality.legacy_accounting(_checked(spark, folder)).orderBy("feed_date")


def reject_reason_counts(spark, folder):
    return quality.reject_reason_counts(_checked(spark, folder)).orderBy("feed_date", "reason")


def duplicate_dimension_keys(spark, folder):
    _, properties, channels = read_inputs(spark, folder)
    return quality.duplicate_dimension_keys(properties, channels).orderBy("dimension", "key_value")


def unknown_dimension_keys(spark, folder):
    raw, properties, channels = read_inputs(spark, folder)
    # Repeated keys do not change which ids are unknown, so they are allowed here.
    dims = quality.Dimensions.prepare(properties, channels, require_unique=False)
    return quality.unknown_dimension_keys(with_typed(raw), dims).orderBy("dimension", "key_value")


def feed_drift(spark, folder):
    raw, _, _ = read_inputs(spark, folder)
    return quality.feed_drift(raw).orderBy("feed_date", "column_name")


def late_booking_rows(spark, folder):
    raw, _, _ = read_inputs(spark, folder)
    return quality.late_rows_by_day(with_typed(raw)).orderBy("feed_date")


def oversized_fact_values(spark, folder):
    checked = _checked(spark, folder, enrich=True)
    accepted = to_fact(checked.filter(quality.is_accepted()))
    return quality.oversized_values(accepted, FACT_WIDTHS).orderBy("feed_date", "column_name")


# Loading jobs -------------------------------------------------------------------

def backfill_bookings(spark, folder):
    raw, properties, channels = read_inputs(spark, folder)
    return daily_load.backfill(raw, properties, channels, warehouse_for(spark, "backfill", folder))


def recover_quarantined_rows(spark, folder):
    """Backfill, then repair what is only written wrongly; returns the rows that this adds to the fact."""
    raw, properties, channels = read_inputs(spark, folder)
    wh = warehouse_for(spark, "recovery", folder)
    daily_load.backfill(raw, properties, channels, wh)
    return recover_quarantined(raw, properties, channels, wh)


def report_stored_fact(spark, folder):
    """Backfill, then answer the standard reports from the fact that this stored."""
    raw, properties, channels = read_inputs(spark, folder)
    wh = warehouse_for(spark, "stored_reports", folder)
    daily_load.backfill(raw, properties, channels, wh)
    return report_figures(spark, wh)


def load_bookings_legacy_gate(spark, folder):
    raw, properties, channels = read_inputs(spark, folder)
    return daily_load.backfill(raw, properties, channels,
                               warehouse_for(spark, "backfill_legacy", folder),
                               mode="legacy")


def load_daily_bookings(spark, folder):
    """Load the feed's first export day; a halted day yields no rows."""
    raw, properties, channels = read_inputs(spark, folder)
    first_day = raw.agg(F.min("date")).first()[0]
    return daily_load.load_daily_bookings(raw, properties, channels, first_day,
                                          warehouse_for(spark, "daily", folder),
                                          raise_on_halt=False)


def reload_date_range(spark, folder):
    """Backfill, then reload the feed's whole span of export days in place."""
    raw, properties, channels = read_inputs(spark, folder)
    wh = warehouse_for(spark, "reload", folder)
    daily_load.backfill(raw, properties, channels, wh)
    span = raw.agg(F.min("date").alias("a"), F.max("date").alias("b")).first()
    return daily_load.reload_date_range(raw, properties, channels, span["a"], span["b"], wh)


def copy_fact_to_warehouse(spark, folder):
    """Backfill, then copy every loaded day into a reporting table that declares
    the fact's widths; returns the table's rows read back."""
    from folio.plans.warehouse_copy import copy_fact_days
    from folio.sources import catalog

    raw, properties, channels = read_inputs(spark, folder)
    wh = warehouse_for(spark, "warehouse_copy", folder)
    daily_load.backfill(raw, properties, channels, wh)
    spark.sql("CREATE DATABASE IF NOT EXISTS folio_reporting")
    table = f"folio_reporting.{_run_name('booking_fact', folder)}"
    copy_fact_days(spark, daily_load.read_fact_days(spark, wh), table, wh.path("reporting_fact"))
    return catalog.scan_fact(spark, table)
