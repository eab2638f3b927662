"""Reports over the booking fact, which records events rather than current state.

Bookings are distinct booking ids over confirmed rows; revenue is the sum of
total_amount over confirmed rows, every repeated row counted. Each report is
a DataFrame-to-DataFrame function, so Catalyst plans it as one partial and
one final aggregate per grouping, with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.predicates import (
    LEAD_TIME_BUCKETS,
    booking_day,
    is_cancelled,
    is_confirmed,
    lead_days,
    lead_time_bucket,
    lead_time_bucket_rank,
    money,
    percent_half_up,
    share_half_up,
    stay_nights,
)


def _confirmed_id():
    return F.when(is_confirmed(), F.col("booking_id"))


def _confirmed_amount():
    return F.when(is_confirmed(), F.col("total_amount"))


def _mean(total, count):
    """Exact sum over count as a double; NULL when there is nothing to average."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def _revenue_or_zero(c):
    return money(F.coalesce(F.sum(c), F.lit(0)))


def fact_row_count(fact: DataFrame) -> DataFrame:
    """All fact rows, repeated rows counted each time."""
    return fact.agg(F.count(F.lit(1)).alias("total_fact_rows"))


def status_breakdown(fact: DataFrame) -> DataFrame:
    """Rows per stored status (no trimming or case folding), largest first."""
    return (fact.groupBy("booking_status").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.col("row_count").desc(), F.col("booking_status").asc_nulls_last()))


def confirmed_kpis(fact: DataFrame) -> DataFrame:
    """Bookings, revenue, mean row amount and mean nights over confirmed rows,
    unrounded; zeros when there is no confirmed row."""
    confirmed = fact.filter(is_confirmed())
    agg = confirmed.agg(
        F.count_distinct("booking_id").alias("bookings"),
        F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("amount_rows"),
        F.sum(stay_nights()).alias("nights"),
        F.count(stay_nights()).alias("night_rows"),
    )
    return agg.select(
        F.col("bookings").cast("bigint").alias("confirmed_distinct_bookings"),
        money(F.coalesce(F.col("revenue"), F.lit(0))).alias("confirmed_total_revenue"),
        F.coalesce(_mean(F.col("revenue"), F.col("amount_rows")),
                   F.lit(0.0)).alias("confirmed_average_booking_value"),
        F.coalesce(_mean(F.col("nights"), F.col("night_rows")),
                   F.lit(0.0)).alias("confirmed_average_stay_nights"),
    )


def cancellation_rate(fact: DataFrame) -> DataFrame:
    """Percent of all rows that are cancellations; NULL for an empty fact."""
    agg = fact.agg(F.count_if(is_cancelled()).alias("c"), F.count(F.lit(1)).alias("n"))
    return agg.select(percent_half_up(F.col("c"), F.col("n")).alias("percent_rows_marked_cancelled"))


def daily_bookings(fact: DataFrame) -> DataFrame:
    """Per calendar day of the event time: distinct confirmed bookings and all rows."""
    return (
        fact.groupBy(booking_day().alias("booking_calendar_date"))
        .agg(F.count_distinct(_confirmed_id()).alias("confirmed_distinct_bookings"),
             F.count(F.lit(1)).alias("all_rows_in_table_for_that_date"))
        .orderBy(F.col("booking_calendar_date").asc_nulls_last())
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Confirmed revenue per calendar day of the event time, rounded to cents."""
    return (
        fact.groupBy(booking_day().alias("booking_calendar_date"))
        .agg(F.round(_revenue_or_zero(_confirmed_amount()), 2).cast("decimal(38,2)")
             .alias("confirmed_revenue_for_date"))
        .orderBy(F.col("booking_calendar_date").asc_nulls_last())
    )


def _bookings_and_revenue(fact: DataFrame, keys: list[str]) -> DataFrame:
    return fact.groupBy(*keys).agg(
        F.count_distinct(_confirmed_id()).alias("confirmed_distinct_bookings"),
        F.round(_revenue_or_zero(_confirmed_amount()), 2).cast("decimal(38,2)")
        .alias("confirmed_total_revenue"),
    )


def top_cities(fact: DataFrame, n: int = 15) -> DataFrame:
    """The n cities (as stored text) with the highest confirmed revenue."""
    return (
        _bookings_and_revenue(fact, ["city"])
        .orderBy(F.col("confirmed_total_revenue").desc_nulls_last(), F.col("city").asc_nulls_last())
        .limit(n)
    )


def channel_mix(fact: DataFrame) -> DataFrame:
    """Bookings and revenue per sales channel; channels without confirmed rows stay with zeros."""
    return (_bookings_and_revenue(fact, ["channel_name", "channel_type"])
            .orderBy(F.col("confirmed_total_revenue").desc_nulls_last(),
                     F.col("channel_name").asc_nulls_last(), F.col("channel_type").asc_nulls_last()))


def channel_cancellation_rate(fact: DataFrame) -> DataFrame:
    """Percent of rows cancelled per channel, highest first."""
    agg = fact.groupBy("channel_name").agg(
        F.count_if(is_cancelled()).alias("c"), F.count(F.lit(1)).alias("row_count_all_statuses"))
    return (agg.select("channel_name",
                       percent_half_up(F.col("c"), F.col("row_count_all_statuses"))
                       .alias("percent_rows_cancelled"),
                       "row_count_all_statuses")
            .orderBy(F.col("percent_rows_cancelled").desc_nulls_last(),
                     F.col("channel_name").asc_nulls_last()))


def property_class_revenue(fact: DataFrame) -> DataFrame:
    """Bookings and revenue per property type and star rating."""
    return (_bookings_and_revenue(fact, ["property_type", "star_rating"])
            .orderBy(F.col("confirmed_total_revenue").desc_nulls_last(),
                     F.col("property_type").asc_nulls_last(), F.col("star_rating").asc_nulls_last()))


def stay_length_by_room_type(fact: DataFrame) -> DataFrame:
    """Mean nights (2 places) and distinct bookings per room type, confirmed rows only."""
    agg = fact.filter(is_confirmed()).groupBy("room_type").agg(
        F.sum(stay_nights()).alias("nights"), F.count(stay_nights()).alias("rows"),
        F.count_distinct("booking_id").alias("distinct_booking_count"))
    mean = F.round(F.try_divide(F.col("nights").cast("decimal(20,0)"), F.col("rows")), 2)
    return (agg.select("room_type", mean.cast("decimal(10,2)").alias("average_stay_nights"),
                       "distinct_booking_count")
            .orderBy(F.col("average_stay_nights").desc_nulls_last(), F.col("room_type").asc_nulls_last()))


def lead_time_buckets(fact: DataFrame) -> DataFrame:
    """Confirmed rows per bucket of days from the booking day to check-in."""
    bucket = lead_time_bucket(lead_days())
    return (fact.filter(is_confirmed())
            .groupBy(bucket.alias("lead_time_bucket"))
            .agg(F.count(F.lit(1)).alias("confirmed_booking_rows"))
            .orderBy(lead_time_bucket_rank(F.col("lead_time_bucket"))))


def _revenue_share(fact: DataFrame, key: str, with_bookings: bool) -> DataFrame:
    aggs = [F.sum("total_amount").alias("raw_revenue")]
    if with_bookings:
        aggs.insert(0, F.count_distinct("booking_id").alias("confirmed_distinct_bookings"))
    grouped = fact.filter(is_confirmed()).groupBy(key).agg(*aggs)
    # A window over the already aggregated groups (one row per key) gives the
    # grand total without a second scan of the fact.
    total = F.sum("raw_revenue").over(Window.partitionBy())
    cols = [key]
    if with_bookings:
        cols.append("confirmed_distinct_bookings")
    return (grouped.select(
        *cols,
        F.round(money(F.col("raw_revenue")), 2).cast("decimal(38,2)").alias("confirmed_total_revenue"),
        share_half_up(F.col("raw_revenue"), total).alias("percent_of_confirmed_revenue"),
    ).orderBy(F.col("confirmed_total_revenue").desc_nulls_last(), F.col(key).asc_nulls_last()))


def payment_method_share(fact: DataFrame) -> DataFrame:
    """Confirmed revenue per payment method and its percent of all confirmed revenue."""
    return _revenue_share(fact, "payment_method", with_bookings=False)


def chain_concentration(fact: DataFrame) -> DataFrame:
    """Bookings, revenue and revenue share per hotel chain; independents (NULL) are a group."""
    return _revenue_share(fact, "chain_name", with_bookings=True)


def repeated_bookings(fact: DataFrame, n: int = 50) -> DataFrame:
    """The first n rows, by id then event time, whose booking id occurs more than once.

    Only the first n repeated ids can contribute rows, so they are found by a
    partial aggregate and a top-n, and the fact is filtered against that
    bounded set: no shuffle join of the fact with itself.
    """
    repeated = (fact.filter(F.col("booking_id").isNotNull())
                .groupBy("booking_id").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1).select("booking_id")
                .orderBy("booking_id").limit(n))
    return (fact.join(F.broadcast(repeated), "booking_id", "left_semi")
            .select("booking_id", "booking_status",
                    booking_day().alias("event_calendar_date"), "total_amount",
                    F.col("booking_timestamp"))
            .orderBy(F.col("booking_id").asc(), F.col("booking_timestamp").asc_nulls_last(),
                     F.col("booking_status").asc_nulls_last(), F.col("total_amount").asc_nulls_last())
            .limit(n)
            .drop("booking_timestamp"))


def stay_length_distribution(fact: DataFrame) -> DataFrame:
    """Confirmed rows per number of nights stayed."""
    return (fact.filter(is_confirmed())
            .groupBy(stay_nights().alias("stay_nights"))
            .agg(F.count(F.lit(1)).alias("confirmed_rows"))
            .orderBy("stay_nights"))


def revenue_by_currency(fact: DataFrame) -> DataFrame:
    """Confirmed bookings, rows and unconverted revenue per stored currency."""
    return (fact.filter(is_confirmed()).groupBy("currency").agg(
        F.count_distinct("booking_id").alias("confirmed_distinct_bookings"),
        F.count(F.lit(1)).alias("confirmed_rows"),
        money(F.sum("total_amount")).alias("confirmed_total_revenue"),
    ).orderBy(F.col("confirmed_total_revenue").desc_nulls_last(), F.col("currency").asc_nulls_last()))


def daily_channel_revenue(fact: DataFrame) -> DataFrame:
    """Per booking day and channel type: confirmed revenue and bookings, cancelled and all rows."""
    return (fact.groupBy(booking_day().alias("booking_calendar_date"), "channel_type").agg(
        F.count_distinct(_confirmed_id()).alias("confirmed_distinct_bookings"),
        _revenue_or_zero(_confirmed_amount()).alias("confirmed_revenue"),
        F.count_if(is_cancelled()).alias("cancelled_rows"),
        F.count(F.lit(1)).alias("all_rows"),
    ).orderBy(F.col("booking_calendar_date").asc_nulls_last(), F.col("channel_type").asc_nulls_last()))


def country_revenue(fact: DataFrame) -> DataFrame:
    """Per country: confirmed bookings and revenue, and percent of rows cancelled."""
    agg = fact.groupBy("country", "country_code").agg(
        F.count_distinct(_confirmed_id()).alias("confirmed_distinct_bookings"),
        _revenue_or_zero(_confirmed_amount()).alias("confirmed_total_revenue"),
        F.count_if(is_cancelled()).alias("c"), F.count(F.lit(1)).alias("n"))
    return (agg.select("country", "country_code", "confirmed_distinct_bookings",
                       "confirmed_total_revenue",
                       percent_half_up(F.col("c"), F.col("n")).alias("percent_rows_cancelled"))
            .orderBy(F.col("confirmed_total_revenue").desc_nulls_last(),
                     F.col("country").asc_nulls_last(), F.col("country_code").asc_nulls_last()))


def property_scorecard(fact: DataFrame) -> DataFrame:
    """Per property (name, city, country): rows, bookings, revenue, cancellations, mean nights."""
    nights = F.when(is_confirmed(), stay_nights())
    agg = fact.groupBy("property_name", "city", "country").agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_distinct(_confirmed_id()).alias("confirmed_distinct_bookings"),
        _revenue_or_zero(_confirmed_amount()).alias("confirmed_total_revenue"),
        F.count_if(is_cancelled()).alias("cancelled_rows"),
        F.sum(nights).alias("nights"), F.count(nights).alias("night_rows"))
    mean = _mean(F.col("nights"), F.col("night_rows"))
    return agg.select("property_name", "city", "country", "all_rows",
                      "confirmed_distinct_bookings", "confirmed_total_revenue",
                      "cancelled_rows", mean.alias("average_stay_nights"))


def room_nights_by_stay_date(fact: DataFrame) -> DataFrame:
    """Room-nights, stays and guests per country and night of stay (confirmed rows).

    Rows with the same country and stay dates are summed first, so each stay
    range is expanded into its nights once, not once per booking row.
    """
    stays = (fact.filter(is_confirmed() & (F.col("check_out_date") > F.col("check_in_date")))
             .groupBy("country", "check_in_date", "check_out_date").agg(
                 F.count(F.lit(1)).alias("stays"),
                 F.sum(F.coalesce(F.col("num_rooms"), F.lit(0))).alias("room_nights"),
                 F.sum(F.coalesce(F.col("num_adults").cast("bigint"), F.lit(0))
                       + F.coalesce(F.col("num_children"), F.lit(0))).alias("guests")))
    nights = stays.select(
        "country", "stays", "room_nights", "guests",
        F.explode(F.sequence(F.col("check_in_date"), F.date_sub(F.col("check_out_date"), 1)))
        .alias("stay_date"))
    return (nights.groupBy("country", "stay_date").agg(
        F.sum("stays").cast("bigint").alias("stays"),
        F.sum("room_nights").cast("bigint").alias("room_nights"),
        F.sum("guests").cast("bigint").alias("guests"))
        .orderBy(F.col("country").asc_nulls_last(), "stay_date"))


def channel_lead_time(fact: DataFrame) -> DataFrame:
    """Confirmed rows per channel type and lead-time bucket."""
    bucket = lead_time_bucket(lead_days())
    return (fact.filter(is_confirmed())
            .groupBy("channel_type", bucket.alias("lead_time_bucket"))
            .agg(F.count(F.lit(1)).alias("confirmed_booking_rows"))
            .orderBy(F.col("channel_type").asc_nulls_last(),
                     lead_time_bucket_rank(F.col("lead_time_bucket"))))


def repeat_guests(fact: DataFrame) -> DataFrame:
    """Guests with two or more distinct confirmed bookings.

    Aggregated per (guest, booking) first and then per guest, so a guest
    with very many rows is combined map-side before any shuffle.
    """
    per_booking = (fact.filter(is_confirmed() & F.col("guest_id").isNotNull()
                               & F.col("booking_id").isNotNull())
                   .groupBy("guest_id", "booking_id").agg(
                       F.sum("total_amount").alias("revenue"),
                       F.min(booking_day()).alias("first_day"),
                       F.max(booking_day()).alias("last_day")))
    return (per_booking.groupBy("guest_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("confirmed_bookings"),
        money(F.sum("revenue")).alias("confirmed_revenue"),
        F.min("first_day").alias("first_booking_day"),
        F.max("last_day").alias("last_booking_day"),
    ).filter(F.col("confirmed_bookings") >= 2).orderBy("guest_id"))


def repeated_booking_ids(fact: DataFrame) -> DataFrame:
    """Every booking id on two or more rows, with row count, distinct statuses,
    first and last event, and how many rows are exact repeats.

    Whole rows are collapsed with their multiplicity first; the per-id
    aggregate then reads at most one row per distinct event. What no figure needs of
    a row stands in its SHA-256 digest, so that whole rows aren't shuffled.
    """
    keys = ["booking_id", "booking_status", "booking_timestamp"]

    def told(name: str) -> Column:
        """The value's text after its length, so that joined values can't be mistaken for others."""
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    others = [told(c) for c in fact.columns if c not in (*keys, "feed_date")]
    whole = (fact.filter(F.col("booking_id").isNotNull())
             .groupBy(*keys, F.unhex(F.sha2(F.concat(F.lit(""), *others), 256)).alias("others"))
             .agg(F.count(F.lit(1)).alias("copies")))
    per_status = whole.groupBy("booking_id", "booking_status").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.min("booking_timestamp").alias("first_event"),
        F.max("booking_timestamp").alias("last_event"))
    per_id = per_status.groupBy("booking_id").agg(
        F.sum("rows").alias("row_count"),
        F.count(F.col("booking_status")).alias("distinct_statuses"),
        F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"),
        F.sum("distinct_rows").alias("distinct_rows"))
    return (per_id.filter(F.col("row_count") >= 2).select(
        "booking_id", F.col("row_count").cast("bigint"),
        F.col("distinct_statuses").cast("bigint"), "first_event", "last_event",
        (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"))
        .orderBy("booking_id"))


def confirmed_then_cancelled(fact: DataFrame) -> DataFrame:
    """Per channel type: bookings confirmed and later cancelled, and the
    confirmed revenue the event reports still count for them.

    A booking qualifies when its earliest confirmed event precedes its latest
    cancelled event; both sides are aggregated per booking before they meet,
    so the join sees one row per booking (and type), never raw events.
    """
    ts = F.col("booking_timestamp")
    per_booking = (fact.filter(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(
        F.min(F.when(is_confirmed(), ts)).alias("first_confirmed"),
        F.max(F.when(is_cancelled(), ts)).alias("last_cancelled"))
        .filter(F.col("first_confirmed") < F.col("last_cancelled"))
        .select("booking_id"))
    per_type = (fact.filter(is_confirmed() & F.col("booking_id").isNotNull())
                .groupBy("booking_id", "channel_type")
                .agg(F.sum("total_amount").alias("revenue")))
    return (per_type.join(per_booking, "booking_id", "left_semi")
            .groupBy("channel_type").agg(
                F.count(F.lit(1)).alias("bookings"),
                money(F.sum("revenue")).alias("confirmed_revenue"))
            .orderBy(F.col("channel_type").asc_nulls_last()))


def cancellation_lead_time(fact: DataFrame) -> DataFrame:
    """How long confirmed bookings stay before they are cancelled, per channel type.

    A booking counts when its latest cancelled event comes after its first
    confirmed event; days run from the calendar day of that confirmation to
    the day of that cancellation, and the booking is placed under the channel
    type of its first confirmed event. Both are found by one aggregate per
    booking, which combines map-side.
    """
    ts = F.col("booking_timestamp")
    first = F.struct(ts.alias("ts"), F.col("channel_type").alias("channel_type"))
    per_booking = (fact.filter(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(
        F.min(F.when(is_confirmed() & ts.isNotNull(), first)).alias("first_confirmed"),
        F.max(F.when(is_cancelled(), ts)).alias("last_cancelled"))
        .filter(F.col("first_confirmed.ts") < F.col("last_cancelled")))
    days = F.datediff(F.to_date("last_cancelled"), F.to_date("first_confirmed.ts"))
    return (per_booking.select(F.col("first_confirmed.channel_type").alias("channel_type"),
                               days.alias("days"))
            .groupBy("channel_type").agg(
                F.count(F.lit(1)).alias("cancelled_bookings"),
                F.avg("days").alias("average_days_to_cancel"),
                F.max("days").alias("max_days_to_cancel"),
                F.count_if(F.col("days") <= 7).alias("cancelled_within_7_days"))
            .orderBy(F.col("channel_type").asc_nulls_last()))


__all__ = [
    "cancellation_lead_time",
    "LEAD_TIME_BUCKETS",
    "fact_row_count", "status_breakdown", "confirmed_kpis", "cancellation_rate",
    "daily_bookings", "daily_revenue", "top_cities", "channel_mix",
    "channel_cancellation_rate", "property_class_revenue", "stay_length_by_room_type",
    "lead_time_buckets", "payment_method_share", "repeated_bookings",
    "chain_concentration", "stay_length_distribution", "revenue_by_currency",
    "daily_channel_revenue", "country_revenue", "property_scorecard",
    "room_nights_by_stay_date", "channel_lead_time", "repeat_guests",
    "repeated_booking_ids", "confirmed_then_cancelled",
]
