"""The recovery of quarantined lines as DuckDB SQL: what a backfill over the repaired feed holds beyond one over the feed as it is."""

from folio.plans.fact_sql import with_fact


def _date(name: str) -> str:
    return (rf"CASE WHEN regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN regexp_extract({name}, '^[0-9]+') || '-' || "
            rf"lpad(regexp_extract({name}, '-([0-9]+)-', 1), 2, '0') || '-' || lpad(regexp_extract({name}, '[0-9]+$'), 2, '0') ELSE {name} END AS {name}")


_REPAIRED_FEED = rf"""(
SELECT * REPLACE (
    CASE WHEN upper(replace(trim(status, ' '), '-', '_')) = 'CANCELED' THEN 'CANCELLED' ELSE replace(trim(status, ' '), '-', '_') END AS status,
    {_date("checkin")}, {_date("checkout")},
    CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+([.][0-9]+)?') THEN replace(amount, ',', '') ELSE amount END AS amount)
FROM booking_feed)"""

_FACT_DAYS = with_fact("SELECT feed_date, * EXCLUDE (feed_date, property_id) FROM fact_days")

RECOVERED_ROWS_SQL = (f"SELECT * FROM ({_FACT_DAYS.replace('FROM booking_feed f', f'FROM {_REPAIRED_FEED} f')}) "
                      f"EXCEPT ALL SELECT * FROM ({_FACT_DAYS})")
