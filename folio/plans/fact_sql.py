"""The load plan written as DuckDB SQL over the input tables, to check the Spark plan.

CHECKED_BOOKINGS_SQL types every raw line, joins both dimensions and lists
the failed checks; BOOKING_FACT_SQL gates each export day and keeps the
accepted rows of the days that pass.
"""

# Every raw line with typed values, dimension attributes and its reject reasons.
CHECKED_BOOKINGS_SQL = r"""
SELECT *, len(reasons) > 0 AS rejected
FROM (
    SELECT t.*, p.property_name, p.property_type, p.star_rating, p.chain_name, p.city,
           p.country, p.country_code, c.channel_name, c.channel_type,
           list_filter([
               CASE WHEN t.booking_id IS NULL OR t.booking_id = '' THEN 'missing_booking_id' END,
               CASE WHEN t_property_id IS NULL THEN 'missing_property_id' END,
               CASE WHEN t_channel_id IS NULL THEN 'missing_channel_id' END,
               CASE WHEN t_amount IS NULL OR t_amount < 0 THEN 'bad_amount' END,
               CASE WHEN t_checkin IS NULL OR t_checkout IS NULL THEN 'missing_stay_date' END,
               CASE WHEN t_checkin IS NOT NULL AND t_checkout IS NOT NULL
                         AND t_checkout <= t_checkin THEN 'checkout_not_after_checkin' END,
               CASE WHEN NOT coalesce(t_status IN ('CONFIRMED', 'CANCELLED', 'MODIFIED', 'NO_SHOW'), false)
                    THEN 'bad_status' END,
               CASE WHEN t_property_id IS NOT NULL AND p.property_id IS NULL THEN 'unknown_property' END,
               CASE WHEN t_channel_id IS NOT NULL AND c.channel_id IS NULL THEN 'unknown_channel' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM (
        SELECT
            f.*,
            CASE WHEN regexp_full_match(trim(guest_id), '[+-]?[0-9]+([.][0-9]+)?')
                 THEN TRY_CAST(regexp_extract(trim(guest_id), '^[+-]?[0-9]+') AS BIGINT) END AS t_guest_id,
            CASE WHEN regexp_full_match(trim(property_id), '[+-]?[0-9]+([.][0-9]+)?')
                 THEN TRY_CAST(regexp_extract(trim(property_id), '^[+-]?[0-9]+') AS BIGINT) END AS t_property_id,
            CASE WHEN regexp_full_match(trim(channel_id), '[+-]?[0-9]+([.][0-9]+)?')
                 THEN TRY_CAST(regexp_extract(trim(channel_id), '^[+-]?[0-9]+') AS BIGINT) END AS t_channel_id,
            CASE WHEN upper(replace(status, '_', ' ')) = 'NO SHOW' THEN 'NO_SHOW'
                 ELSE upper(replace(status, '_', ' ')) END AS t_status,
            CASE WHEN regexp_full_match(trim(rooms), '[+-]?[0-9]+([.][0-9]+)?')
                 THEN TRY_CAST(regexp_extract(trim(rooms), '^[+-]?[0-9]+') AS INTEGER) END AS t_rooms,
            CASE WHEN regexp_full_match(trim(adults), '[+-]?[0-9]+([.][0-9]+)?')
                 THEN TRY_CAST(regexp_extract(trim(adults), '^[+-]?[0-9]+') AS INTEGER) END AS t_adults,
            CASE WHEN regexp_full_match(trim(children), '[+-]?[0-9]+([.][0-9]+)?')
                 THEN TRY_CAST(regexp_extract(trim(children), '^[+-]?[0-9]+') AS INTEGER) END AS t_children,
            CASE WHEN regexp_full_match(checkin, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(checkin AS DATE) END AS t_checkin,
            CASE WHEN regexp_full_match(checkout, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(checkout AS DATE) END AS t_checkout,
            CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+([.][0-9]+)?')
                 THEN TRY_CAST(trim(amount) AS DECIMAL(10, 2)) END AS t_amount,
            CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN TRY_CAST(created_at AS TIMESTAMP) END AS t_created_at
        FROM booking_feed f
    ) t
    LEFT JOIN (SELECT property_id, any_value(property_name) AS property_name,
                      any_value(property_type) AS property_type,
                      any_value(star_rating) AS star_rating, any_value(chain_name) AS chain_name,
                      any_value(city) AS city, any_value(country) AS country,
                      any_value(country_code) AS country_code
               FROM properties_dim WHERE property_id IS NOT NULL GROUP BY property_id) p
           ON p.property_id = t.t_property_id
    LEFT JOIN (SELECT channel_id, any_value(channel_name) AS channel_name,
                      any_value(channel_type) AS channel_type
               FROM booking_channels_dim WHERE channel_id IS NOT NULL GROUP BY channel_id) c
           ON c.channel_id = t.t_channel_id
)
"""

# Per export day: rows, rejected rows, ratio and gate outcome (relation `checked`).
DAY_OUTCOMES_SQL = r"""
SELECT date AS feed_date, count(*) AS total_rows,
       count(*) - count(*) FILTER (WHERE rejected) AS good_rows,
       count(*) FILTER (WHERE rejected) AS bad_rows,
       CAST(count(*) FILTER (WHERE rejected) AS DOUBLE) / count(*) AS bad_ratio,
       CASE WHEN CAST(count(*) FILTER (WHERE rejected) AS DOUBLE) / count(*) > 0.05
            THEN 'halted' ELSE 'loaded' END AS outcome
FROM checked GROUP BY date
"""

# Accepted rows of loaded days in fact columns (relations `checked`, `day_outcomes`).
BOOKING_FACT_SQL = r"""
SELECT
    booking_id, t_guest_id AS guest_id,
    property_name, property_type, star_rating, chain_name, city, country, country_code,
    channel_name, channel_type,
    t_status AS booking_status,
    t_rooms AS num_rooms, t_adults AS num_adults, t_children AS num_children,
    room_type,
    t_checkin AS check_in_date, t_checkout AS check_out_date,
    t_amount AS total_amount,
    currency,
    CASE payment_method
        WHEN 'credit_card' THEN 'Credit Card'
        WHEN 'debit_card' THEN 'Debit Card'
        WHEN 'paypal' THEN 'PayPal'
        WHEN 'bank_transfer' THEN 'Bank Transfer'
        WHEN 'pay_at_hotel' THEN 'Pay at Hotel'
        WHEN 'wallet' THEN 'Wallet'
        ELSE payment_method END AS payment_method,
    t_created_at AS booking_timestamp,
    date AS feed_date, t_property_id AS property_id
FROM checked JOIN day_outcomes o ON o.feed_date = checked.date
WHERE NOT rejected AND o.outcome = 'loaded'
"""


def with_fact(body: str, gate_sql: str = "SELECT feed_date, outcome FROM day_outcomes_strict") -> str:
    """Prefix `body` with CTEs `checked`, `day_outcomes`, `fact` (22 columns) and
    `stays` (these and property_id)."""
    return (
        f"WITH checked AS ({CHECKED_BOOKINGS_SQL}),\n"
        f"day_outcomes_strict AS ({DAY_OUTCOMES_SQL}),\n"
        f"day_outcomes AS ({gate_sql}),\n"
        f"fact_days AS ({BOOKING_FACT_SQL}),\n"
        "stays AS (SELECT * EXCLUDE (feed_date) FROM fact_days),\n"
        "fact AS (SELECT * EXCLUDE (feed_date, property_id) FROM fact_days)\n"
        f"SELECT * FROM ({body})"
    )


# Per landed file: rows, rejected rows, ratio and gate outcome (relation `checked`).
FILE_OUTCOMES_SQL = r"""
SELECT file_name, min(date) AS feed_date, count(*) AS total_rows,
       count(*) - count(*) FILTER (WHERE rejected) AS good_rows,
       count(*) FILTER (WHERE rejected) AS bad_rows,
       CAST(count(*) FILTER (WHERE rejected) AS DOUBLE) / count(*) AS bad_ratio,
       CASE WHEN CAST(count(*) FILTER (WHERE rejected) AS DOUBLE) / count(*) > 0.05
            THEN 'halted' ELSE 'loaded' END AS outcome
FROM checked GROUP BY file_name
"""


def with_file_gate(body: str) -> str:
    """Like with_fact, but each landed file is gated on its own (`file_outcomes`)."""
    return (
        f"WITH checked AS ({CHECKED_BOOKINGS_SQL}),\n"
        f"file_outcomes AS ({FILE_OUTCOMES_SQL}),\n"
        "day_outcomes AS (SELECT date AS feed_date, 'loaded' AS outcome "
        "FROM checked GROUP BY date),\n"
        f"fact_days AS ({BOOKING_FACT_SQL} AND file_name IN "
        "(SELECT file_name FROM file_outcomes WHERE outcome = 'loaded')),\n"
        "stays AS (SELECT * EXCLUDE (feed_date) FROM fact_days),\n"
        "fact AS (SELECT * EXCLUDE (feed_date, property_id) FROM fact_days)\n"
        f"SELECT * FROM ({body})"
    )
