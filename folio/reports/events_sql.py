"""The fact reports written as DuckDB SQL over a relation `fact`, to check the Spark reports.

Percentages are computed in integers and rounded half up, so both engines
agree to the cent whatever their floating-point rounding does.
"""

_CONFIRMED = "upper(trim(booking_status)) = 'CONFIRMED'"
_CANCELLED = "upper(trim(booking_status)) IN ('CANCELLED', 'CANCELED')"


def _percent(num: str, den: str) -> str:
    return (f"CAST(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"((20000 * ({num}) + ({den})) // (2 * ({den}))) * 0.01 END AS DECIMAL(5, 2))")


def _share(part: str, total: str) -> str:
    p, t = f"CAST(({part}) * 100 AS HUGEINT)", f"CAST(({total}) * 100 AS HUGEINT)"
    return _percent(p, t)


_BOOKINGS = f"count(DISTINCT CASE WHEN {_CONFIRMED} THEN booking_id END)"
_REVENUE = (f"CAST(round(coalesce(sum(CASE WHEN {_CONFIRMED} THEN total_amount END), 0), 2) "
            "AS DECIMAL(38, 2))")
_LEAD = "datediff('day', CAST(booking_timestamp AS DATE), check_in_date)"
_BUCKET = (f"CASE WHEN {_LEAD} < 0 THEN 'checkin_before_booking_date' "
           f"WHEN {_LEAD} <= 7 THEN '0_to_7_days' WHEN {_LEAD} <= 30 THEN '8_to_30_days' "
           f"WHEN {_LEAD} <= 90 THEN '31_to_90_days' ELSE 'over_90_days' END")
_BUCKET_ORDER = ("CASE lead_time_bucket WHEN '0_to_7_days' THEN 0 WHEN '8_to_30_days' THEN 1 "
                 "WHEN '31_to_90_days' THEN 2 WHEN 'over_90_days' THEN 3 ELSE 4 END")
_NIGHTS = "datediff('day', check_in_date, check_out_date)"

FACT_ROW_COUNT_SQL = "SELECT count(*) AS total_fact_rows FROM fact"

STATUS_BREAKDOWN_SQL = """
SELECT booking_status, count(*) AS row_count FROM fact
GROUP BY booking_status ORDER BY row_count DESC, booking_status NULLS LAST
"""

CONFIRMED_KPIS_SQL = f"""
SELECT count(DISTINCT booking_id) AS confirmed_distinct_bookings,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38, 2)) AS confirmed_total_revenue,
       coalesce(CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0), 0.0)
           AS confirmed_average_booking_value,
       coalesce(CAST(sum({_NIGHTS}) AS DOUBLE) / nullif(count({_NIGHTS}), 0), 0.0)
           AS confirmed_average_stay_nights
FROM fact WHERE {_CONFIRMED}
"""

CANCELLATION_RATE_SQL = f"""
SELECT {_percent(f"count(*) FILTER (WHERE {_CANCELLED})", "count(*)")}
       AS percent_rows_marked_cancelled
FROM fact
"""

DAILY_BOOKINGS_SQL = f"""
SELECT CAST(booking_timestamp AS DATE) AS booking_calendar_date,
       {_BOOKINGS} AS confirmed_distinct_bookings,
       count(*) AS all_rows_in_table_for_that_date
FROM fact GROUP BY 1 ORDER BY 1 NULLS LAST
"""

DAILY_REVENUE_SQL = f"""
SELECT CAST(booking_timestamp AS DATE) AS booking_calendar_date,
       {_REVENUE} AS confirmed_revenue_for_date
FROM fact GROUP BY 1 ORDER BY 1 NULLS LAST
"""

TOP_CITIES_SQL = f"""
SELECT city, {_BOOKINGS} AS confirmed_distinct_bookings, {_REVENUE} AS confirmed_total_revenue
FROM fact GROUP BY city
ORDER BY confirmed_total_revenue DESC NULLS LAST, city ASC NULLS LAST LIMIT 15
"""

CHANNEL_MIX_SQL = f"""
SELECT channel_name, channel_type, {_BOOKINGS} AS confirmed_distinct_bookings,
       {_REVENUE} AS confirmed_total_revenue
FROM fact GROUP BY channel_name, channel_type
ORDER BY confirmed_total_revenue DESC NULLS LAST, channel_name NULLS LAST, channel_type NULLS LAST
"""

CHANNEL_CANCELLATION_RATE_SQL = f"""
SELECT channel_name,
       {_percent(f"count(*) FILTER (WHERE {_CANCELLED})", "count(*)")} AS percent_rows_cancelled,
       count(*) AS row_count_all_statuses
FROM fact GROUP BY channel_name
ORDER BY percent_rows_cancelled DESC NULLS LAST, channel_name NULLS LAST
"""

PROPERTY_CLASS_REVENUE_SQL = f"""
SELECT property_type, star_rating, {_BOOKINGS} AS confirmed_distinct_bookings,
       {_REVENUE} AS confirmed_total_revenue
FROM fact GROUP BY property_type, star_rating
ORDER BY confirmed_total_revenue DESC NULLS LAST, property_type NULLS LAST, star_rating NULLS LAST
"""

STAY_LENGTH_BY_ROOM_TYPE_SQL = f"""
SELECT room_type,
       CAST(((200 * sum({_NIGHTS}) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(10, 2))
           AS average_stay_nights,
       count(DISTINCT booking_id) AS distinct_booking_count
FROM fact WHERE {_CONFIRMED} GROUP BY room_type
ORDER BY average_stay_nights DESC NULLS LAST, room_type NULLS LAST
"""

LEAD_TIME_BUCKETS_SQL = f"""
SELECT {_BUCKET} AS lead_time_bucket, count(*) AS confirmed_booking_rows
FROM fact WHERE {_CONFIRMED} GROUP BY 1 ORDER BY {_BUCKET_ORDER}
"""

PAYMENT_METHOD_SHARE_SQL = f"""
WITH g AS (SELECT payment_method, sum(total_amount) AS rev FROM fact WHERE {_CONFIRMED}
           GROUP BY payment_method),
     t AS (SELECT sum(rev) AS total FROM g)
SELECT payment_method, CAST(round(rev, 2) AS DECIMAL(38, 2)) AS confirmed_total_revenue,
       {_share("rev", "t.total")} AS percent_of_confirmed_revenue
FROM g, t ORDER BY confirmed_total_revenue DESC NULLS LAST, payment_method NULLS LAST
"""

CHAIN_CONCENTRATION_SQL = f"""
WITH g AS (SELECT chain_name, count(DISTINCT booking_id) AS confirmed_distinct_bookings,
                  sum(total_amount) AS rev
           FROM fact WHERE {_CONFIRMED} GROUP BY chain_name),
     t AS (SELECT sum(rev) AS total FROM g)
SELECT chain_name, confirmed_distinct_bookings,
       CAST(round(rev, 2) AS DECIMAL(38, 2)) AS confirmed_total_revenue,
       {_share("rev", "t.total")} AS percent_of_confirmed_revenue
FROM g, t ORDER BY confirmed_total_revenue DESC NULLS LAST, chain_name NULLS LAST
"""

REPEATED_BOOKINGS_SQL = """
SELECT booking_id, booking_status, CAST(booking_timestamp AS DATE) AS event_calendar_date,
       total_amount
FROM fact
WHERE booking_id IN (SELECT booking_id FROM fact GROUP BY booking_id HAVING count(*) > 1)
ORDER BY booking_id, booking_timestamp NULLS LAST, booking_status NULLS LAST,
         total_amount NULLS LAST
LIMIT 50
"""

STAY_LENGTH_DISTRIBUTION_SQL = f"""
SELECT CAST({_NIGHTS} AS INTEGER) AS stay_nights, count(*) AS confirmed_rows
FROM fact WHERE {_CONFIRMED} GROUP BY 1 ORDER BY 1
"""

REVENUE_BY_CURRENCY_SQL = f"""
SELECT currency, count(DISTINCT booking_id) AS confirmed_distinct_bookings,
       count(*) AS confirmed_rows,
       CAST(sum(total_amount) AS DECIMAL(38, 2)) AS confirmed_total_revenue
FROM fact WHERE {_CONFIRMED} GROUP BY currency
ORDER BY confirmed_total_revenue DESC NULLS LAST, currency NULLS LAST
"""

DAILY_CHANNEL_REVENUE_SQL = f"""
SELECT CAST(booking_timestamp AS DATE) AS booking_calendar_date, channel_type,
       {_BOOKINGS} AS confirmed_distinct_bookings,
       CAST(coalesce(sum(CASE WHEN {_CONFIRMED} THEN total_amount END), 0) AS DECIMAL(38, 2))
           AS confirmed_revenue,
       count(*) FILTER (WHERE {_CANCELLED}) AS cancelled_rows,
       count(*) AS all_rows
FROM fact GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

COUNTRY_REVENUE_SQL = f"""
SELECT country, country_code, {_BOOKINGS} AS confirmed_distinct_bookings,
       CAST(coalesce(sum(CASE WHEN {_CONFIRMED} THEN total_amount END), 0) AS DECIMAL(38, 2))
           AS confirmed_total_revenue,
       {_percent(f"count(*) FILTER (WHERE {_CANCELLED})", "count(*)")} AS percent_rows_cancelled
FROM fact GROUP BY country, country_code
ORDER BY confirmed_total_revenue DESC NULLS LAST, country NULLS LAST, country_code NULLS LAST
"""

PROPERTY_SCORECARD_SQL = f"""
SELECT property_name, city, country, count(*) AS all_rows,
       {_BOOKINGS} AS confirmed_distinct_bookings,
       CAST(coalesce(sum(CASE WHEN {_CONFIRMED} THEN total_amount END), 0) AS DECIMAL(38, 2))
           AS confirmed_total_revenue,
       count(*) FILTER (WHERE {_CANCELLED}) AS cancelled_rows,
       CAST(sum(CASE WHEN {_CONFIRMED} THEN {_NIGHTS} END) AS DOUBLE)
           / nullif(count(CASE WHEN {_CONFIRMED} THEN {_NIGHTS} END), 0) AS average_stay_nights
FROM fact GROUP BY property_name, city, country
"""

ROOM_NIGHTS_BY_STAY_DATE_SQL = f"""
SELECT country, CAST(stay_date AS DATE) AS stay_date, count(*) AS stays,
       CAST(sum(coalesce(num_rooms, 0)) AS BIGINT) AS room_nights,
       CAST(sum(coalesce(num_adults, 0) + coalesce(num_children, 0)) AS BIGINT) AS guests
FROM (SELECT country, num_rooms, num_adults, num_children,
             unnest(generate_series(CAST(check_in_date AS TIMESTAMP),
                                    CAST(check_out_date AS TIMESTAMP) - INTERVAL 1 DAY,
                                    INTERVAL 1 DAY)) AS stay_date
      FROM fact WHERE {_CONFIRMED} AND check_out_date > check_in_date)
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2
"""

CHANNEL_LEAD_TIME_SQL = f"""
SELECT channel_type, {_BUCKET} AS lead_time_bucket, count(*) AS confirmed_booking_rows
FROM fact WHERE {_CONFIRMED} GROUP BY 1, 2 ORDER BY 1 NULLS LAST, {_BUCKET_ORDER}
"""

REPEAT_GUESTS_SQL = f"""
SELECT guest_id, count(DISTINCT booking_id) AS confirmed_bookings,
       CAST(sum(total_amount) AS DECIMAL(38, 2)) AS confirmed_revenue,
       min(CAST(booking_timestamp AS DATE)) AS first_booking_day,
       max(CAST(booking_timestamp AS DATE)) AS last_booking_day
FROM fact WHERE {_CONFIRMED} AND guest_id IS NOT NULL
GROUP BY guest_id HAVING count(DISTINCT booking_id) >= 2 ORDER BY guest_id
"""

REPEATED_BOOKING_IDS_SQL = """
WITH d AS (SELECT booking_id, count(*) AS n FROM (SELECT DISTINCT * FROM fact) GROUP BY booking_id)
SELECT f.booking_id, count(*) AS row_count,
       count(DISTINCT booking_status) AS distinct_statuses,
       min(booking_timestamp) AS first_event, max(booking_timestamp) AS last_event,
       count(*) - any_value(d.n) AS exact_repeats
FROM fact f JOIN d USING (booking_id)
GROUP BY f.booking_id HAVING count(*) >= 2 ORDER BY f.booking_id
"""

CONFIRMED_THEN_CANCELLED_SQL = f"""
WITH q AS (
    SELECT DISTINCT a.booking_id FROM fact a JOIN fact b USING (booking_id)
    WHERE upper(trim(a.booking_status)) = 'CONFIRMED'
      AND upper(trim(b.booking_status)) IN ('CANCELLED', 'CANCELED')
      AND a.booking_timestamp IS NOT NULL AND b.booking_timestamp IS NOT NULL
      AND b.booking_timestamp > a.booking_timestamp)
SELECT channel_type, count(DISTINCT booking_id) AS bookings,
       CAST(sum(total_amount) AS DECIMAL(38, 2)) AS confirmed_revenue
FROM fact WHERE {_CONFIRMED} AND booking_id IN (SELECT booking_id FROM q)
GROUP BY channel_type ORDER BY channel_type NULLS LAST
"""

_LATEST_ORDER = ("booking_timestamp DESC NULLS LAST, "
                 "CASE booking_status WHEN 'NO_SHOW' THEN 4 WHEN 'CANCELLED' THEN 3 "
                 "WHEN 'MODIFIED' THEN 2 WHEN 'CONFIRMED' THEN 1 ELSE 0 END DESC, "
                 "total_amount DESC NULLS LAST, check_out_date DESC NULLS LAST, "
                 "check_in_date DESC NULLS LAST, booking_status DESC NULLS LAST, "
                 "guest_id DESC NULLS LAST, property_name DESC NULLS LAST, "
                 "channel_name DESC NULLS LAST")

LATEST_BOOKING_STATE_SQL = f"""
SELECT booking_id, booking_status, booking_timestamp, total_amount, check_in_date,
       check_out_date, guest_id, property_name, channel_name, event_count
FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY {_LATEST_ORDER}) AS rn,
             count(*) OVER (PARTITION BY booking_id) AS event_count
      FROM fact WHERE booking_id IS NOT NULL)
WHERE rn = 1 ORDER BY booking_id
"""

CURRENT_STATUS_BREAKDOWN_SQL = f"""
SELECT booking_status, count(*) AS bookings,
       CAST(sum(total_amount) AS DECIMAL(38, 2)) AS latest_amount_total
FROM ({LATEST_BOOKING_STATE_SQL})
GROUP BY booking_status ORDER BY bookings DESC, booking_status NULLS LAST
"""

STATUS_TRANSITION_COUNTS_SQL = """
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT booking_id) AS bookings
FROM (SELECT booking_id,
             lag(booking_status) OVER (PARTITION BY booking_id ORDER BY booking_timestamp,
                 CASE booking_status WHEN 'NO_SHOW' THEN 4 WHEN 'CANCELLED' THEN 3
                      WHEN 'MODIFIED' THEN 2 WHEN 'CONFIRMED' THEN 1 ELSE 0 END,
                 total_amount, check_out_date, check_in_date) AS from_status,
             booking_status AS to_status
      FROM fact WHERE booking_id IS NOT NULL AND booking_timestamp IS NOT NULL)
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status ORDER BY transitions DESC, from_status, to_status
"""

CANCELLATION_LEAD_TIME_SQL = f"""
WITH b AS (
    SELECT booking_id,
           arg_min(channel_type, booking_timestamp) FILTER (
               WHERE {_CONFIRMED} AND booking_timestamp IS NOT NULL) AS channel_type,
           min(booking_timestamp) FILTER (
               WHERE {_CONFIRMED} AND booking_timestamp IS NOT NULL) AS first_confirmed,
           max(booking_timestamp) FILTER (WHERE {_CANCELLED}) AS last_cancelled
    FROM fact WHERE booking_id IS NOT NULL GROUP BY booking_id)
SELECT channel_type, count(*) AS cancelled_bookings,
       avg(datediff('day', CAST(first_confirmed AS DATE), CAST(last_cancelled AS DATE)))
           AS average_days_to_cancel,
       CAST(max(datediff('day', CAST(first_confirmed AS DATE), CAST(last_cancelled AS DATE)))
            AS INTEGER) AS max_days_to_cancel,
       count(*) FILTER (WHERE datediff('day', CAST(first_confirmed AS DATE),
                                       CAST(last_cancelled AS DATE)) <= 7)
           AS cancelled_within_7_days
FROM b WHERE first_confirmed < last_cancelled
GROUP BY channel_type ORDER BY channel_type NULLS LAST
"""
