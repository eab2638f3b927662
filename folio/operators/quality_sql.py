"""Feed-quality checks written as DuckDB SQL over a relation `checked`
(each raw line with typed values and reasons), to check the Spark versions."""

STAGE_TYPED_BOOKINGS_SQL = """
SELECT booking_id, t_guest_id AS guest_id, t_property_id AS property_id,
       t_channel_id AS channel_id, t_status AS status, t_rooms AS rooms, t_adults AS adults,
       t_children AS children, room_type, t_checkin AS checkin, t_checkout AS checkout,
       t_amount AS amount, currency, payment_method, t_created_at AS created_at, date, file_name
FROM checked
"""

QUARANTINE_REJECTS_SQL = """
SELECT booking_id, guest_id, property_id, channel_id, status, rooms, adults, children,
       room_type, checkin, checkout, amount, currency, payment_method, created_at, date,
       file_name, reasons
FROM checked WHERE rejected
"""

BATCH_QUALITY_REPORT_SQL = "SELECT * FROM day_outcomes_strict ORDER BY feed_date"

_RULES = ("(booking_id IS NULL OR booking_id = '' OR t_property_id IS NULL "
          "OR t_channel_id IS NULL OR t_amount IS NULL OR t_amount < 0 "
          "OR t_checkin IS NULL OR t_checkout IS NULL OR t_checkout <= t_checkin)")
_ALLOWED = "t_status IN ('CONFIRMED', 'CANCELLED', 'MODIFIED', 'NO_SHOW')"

LEGACY_REJECT_ACCOUNTING_SQL = f"""
SELECT feed_date, total_rows, rule_failures, vanished_rows, property_orphans, channel_orphans,
       rule_failures + property_orphans + channel_orphans AS reference_bad,
       CAST(rule_failures + property_orphans + channel_orphans AS DOUBLE) / total_rows
           AS reference_ratio,
       CASE WHEN CAST(rule_failures + property_orphans + channel_orphans AS DOUBLE) / total_rows
                 > 0.05 THEN 'halted' ELSE 'loaded' END AS outcome
FROM (
    SELECT date AS feed_date, count(*) AS total_rows,
           count(*) FILTER (WHERE {_RULES} OR (t_status IS NOT NULL AND NOT {_ALLOWED}))
               AS rule_failures,
           count(*) FILTER (WHERE NOT {_RULES} AND t_status IS NULL) AS vanished_rows,
           count(*) FILTER (WHERE NOT {_RULES} AND t_status IS NOT NULL AND {_ALLOWED}
                            AND list_contains(reasons, 'unknown_property')) AS property_orphans,
           count(*) FILTER (WHERE NOT {_RULES} AND t_status IS NOT NULL AND {_ALLOWED}
                            AND list_contains(reasons, 'unknown_channel')) AS channel_orphans
    FROM checked GROUP BY date
) ORDER BY feed_date
"""

REJECT_REASON_COUNTS_SQL = """
WITH days AS (SELECT date AS feed_date, count(*) AS n FROM checked GROUP BY date),
     r AS (SELECT date AS feed_date, unnest(reasons) AS reason FROM checked WHERE rejected)
SELECT feed_date, reason, count(*) AS failed_rows,
       CAST(count(*) AS DOUBLE) / any_value(days.n) AS share_of_day
FROM r JOIN days USING (feed_date) GROUP BY feed_date, reason ORDER BY feed_date, reason
"""

UNKNOWN_DIMENSION_KEYS_SQL = """
SELECT 'properties_dim' AS dimension, t_property_id AS key_value, count(*) AS feed_rows,
       min(date) AS first_feed_date, max(date) AS last_feed_date
FROM checked
WHERE t_property_id IS NOT NULL
  AND t_property_id NOT IN (SELECT property_id FROM properties_dim WHERE property_id IS NOT NULL)
GROUP BY t_property_id
UNION ALL
SELECT 'booking_channels_dim', t_channel_id, count(*), min(date), max(date)
FROM checked
WHERE t_channel_id IS NOT NULL
  AND t_channel_id NOT IN (SELECT channel_id FROM booking_channels_dim WHERE channel_id IS NOT NULL)
GROUP BY t_channel_id
ORDER BY dimension, key_value
"""

DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'properties_dim' AS dimension, property_id AS key_value, count(*) AS row_count,
       count(DISTINCT (property_id, property_name, property_type, star_rating, chain_name, city,
                       country, country_code)) AS distinct_variants
FROM properties_dim WHERE property_id IS NOT NULL GROUP BY property_id HAVING count(*) > 1
UNION ALL
SELECT 'booking_channels_dim', channel_id, count(*),
       count(DISTINCT (channel_id, channel_name, channel_type))
FROM booking_channels_dim WHERE channel_id IS NOT NULL GROUP BY channel_id HAVING count(*) > 1
ORDER BY dimension, key_value
"""

LATE_BOOKING_ROWS_SQL = """
SELECT date AS feed_date, count(*) AS total_rows, count(t_created_at) AS timed_rows,
       count(*) FILTER (WHERE CAST(t_created_at AS DATE) < strptime(date, '%Y%m%d')::DATE)
           AS late_rows,
       CAST(max(CASE WHEN CAST(t_created_at AS DATE) < strptime(date, '%Y%m%d')::DATE
                     THEN datediff('day', CAST(t_created_at AS DATE), strptime(date, '%Y%m%d')::DATE)
                END) AS INTEGER) AS max_days_late,
       count(*) FILTER (WHERE CAST(t_created_at AS DATE) > strptime(date, '%Y%m%d')::DATE)
           AS future_rows
FROM checked GROUP BY date ORDER BY feed_date
"""

_WIDTHS = [
    ("booking_id", 20), ("property_name", 200), ("property_type", 50), ("chain_name", 100),
    ("city", 100), ("country", 100), ("country_code", 5), ("channel_name", 100),
    ("channel_type", 50), ("booking_status", 20), ("room_type", 50), ("currency", 5),
    ("payment_method", 30),
]

OVERSIZED_FACT_VALUES_SQL = (
    "SELECT feed_date, column_name, count(*) AS oversized_rows, "
    "CAST(max(len) AS INTEGER) AS max_length FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT feed_date, '{c}' AS column_name, length({c}) AS len FROM fact_days "
        f"WHERE length({c}) > {w}" for c, w in _WIDTHS)
    + "\n) GROUP BY feed_date, column_name ORDER BY feed_date, column_name"
)

# The mix of each day's raw values against the seven export days before.
FEED_DRIFT_SQL = """
WITH days AS (SELECT date, row_number() OVER (ORDER BY date) AS place, count(*) AS rows FROM booking_feed
              WHERE date IS NOT NULL GROUP BY date),
counts AS (
    SELECT date, column_name, value, count(*) AS n
    FROM (SELECT date, channel_id, status, room_type, currency, payment_method FROM booking_feed)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (channel_id, status, room_type, currency, payment_method))
    GROUP BY ALL),
totals AS (SELECT d.date, d.place, d.rows, sum(e.rows) AS rows_before
           FROM days d JOIN days e ON e.place BETWEEN d.place - 7 AND d.place - 1 GROUP BY ALL),
changes AS (
    SELECT t.date AS feed_date, column_name, value, t.rows * t.rows_before AS pairs,
           coalesce(sum(n) FILTER (c.date = t.date), 0) * t.rows_before
           - coalesce(sum(n) FILTER (c.date < t.date), 0) * t.rows AS change
    FROM totals t JOIN days e ON e.place BETWEEN t.place - 7 AND t.place JOIN counts c ON c.date = e.date
    GROUP BY t.date, column_name, value, t.rows, t.rows_before),
ranked AS (SELECT *, row_number() OVER (PARTITION BY feed_date, column_name ORDER BY abs(change) DESC, value ASC NULLS LAST) AS place
           FROM changes)
SELECT feed_date, column_name, CAST(sum(abs(change)) AS DOUBLE) / 2 / any_value(pairs) AS drift,
       max(value) FILTER (place = 1) AS top_value,
       CAST(max(change) FILTER (place = 1) AS DOUBLE) / any_value(pairs) AS top_change
FROM ranked GROUP BY feed_date, column_name
"""
