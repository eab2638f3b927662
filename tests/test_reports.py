"""Report semantics on built facts: empty input, ties, zero groups, lead buckets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from folio.reports import events
from folio.schemas import FACT_SCHEMA


def _fact(spark, rows):
    base = {f.name: None for f in FACT_SCHEMA.fields}
    out = []
    for r in rows:
        row = dict(base)
        row.update({"booking_id": "BK1", "booking_status": "CONFIRMED",
                    "check_in_date": dt.date(2026, 1, 10), "check_out_date": dt.date(2026, 1, 11),
                    "total_amount": Decimal("10.00"),
                    "booking_timestamp": dt.datetime(2026, 1, 1, 12, 0)})
        row.update(r)
        out.append(tuple(row[f.name] for f in FACT_SCHEMA.fields))
    return spark.createDataFrame(out, FACT_SCHEMA)


def test_empty_fact(spark):
    fact = _fact(spark, [])
    assert events.fact_row_count(fact).first()[0] == 0
    kpis = events.confirmed_kpis(fact).first()
    assert tuple(kpis) == (0, Decimal("0.00"), 0.0, 0.0)
    assert events.cancellation_rate(fact).first()[0] is None
    assert events.top_cities(fact).count() == 0
    assert events.lead_time_buckets(fact).count() == 0


def test_mean_nights_not_truncated(spark):
    fact = _fact(spark, [{"check_out_date": dt.date(2026, 1, 11)},
                         {"booking_id": "BK2", "check_out_date": dt.date(2026, 1, 12)}])
    assert events.confirmed_kpis(fact).first()["confirmed_average_stay_nights"] == 1.5


def test_events_not_state(spark):
    ts = dt.datetime(2026, 1, 1, 9, 0)
    fact = _fact(spark, [
        {"booking_timestamp": ts},
        {"booking_timestamp": ts + dt.timedelta(hours=1)},
        {"booking_status": "CANCELLED", "booking_timestamp": ts + dt.timedelta(hours=2)},
    ])
    kpis = events.confirmed_kpis(fact).first()
    assert kpis["confirmed_distinct_bookings"] == 1
    assert kpis["confirmed_total_revenue"] == Decimal("20.00")
    assert events.repeated_bookings(fact).count() == 3


def test_lead_time_bucket_edges(spark):
    day = dt.datetime(2026, 1, 1, 8, 0)
    leads = [-1, 0, 7, 8, 30, 31, 90, 91]
    fact = _fact(spark, [{"booking_id": f"B{i}", "booking_timestamp": day,
                          "check_in_date": dt.date(2026, 1, 1) + dt.timedelta(days=d),
                          "check_out_date": dt.date(2026, 1, 1) + dt.timedelta(days=d + 1)}
                         for i, d in enumerate(leads)] + [{"booking_id": "BN",
                                                           "booking_timestamp": None}])
    got = [tuple(r) for r in events.lead_time_buckets(fact).collect()]
    assert got == [("0_to_7_days", 2), ("8_to_30_days", 2), ("31_to_90_days", 2),
                   ("over_90_days", 2), ("checkin_before_booking_date", 1)]


def test_city_without_confirmed_rows_and_ties(spark):
    fact = _fact(spark, [
        {"city": "B", "booking_id": "B1"}, {"city": "A", "booking_id": "A1"},
        {"city": "C", "booking_status": "CANCELLED"}, {"city": None, "booking_id": "N1"},
    ])
    got = [tuple(r) for r in events.top_cities(fact, n=3).collect()]
    assert got == [("A", 1, Decimal("10.00")), ("B", 1, Decimal("10.00")),
                   (None, 1, Decimal("10.00"))]
    cities = {r["city"]: r for r in events.top_cities(fact, n=15).collect()}
    assert cities["C"]["confirmed_distinct_bookings"] == 0


def test_zero_revenue_share_is_null(spark):
    fact = _fact(spark, [{"total_amount": Decimal("0.00"), "payment_method": "Wallet"}])
    assert events.payment_method_share(fact).first()["percent_of_confirmed_revenue"] is None


def test_cancelled_spellings(spark):
    fact = _fact(spark, [{"booking_status": " canceled "}, {"booking_status": "CONFIRMED"}])
    assert events.cancellation_rate(fact).first()[0] == Decimal("50.00")
    assert events.status_breakdown(fact).count() == 2


def test_room_nights_expand_each_night(spark):
    fact = _fact(spark, [{"country": "X", "num_rooms": 2, "num_adults": 2, "num_children": None,
                          "check_in_date": dt.date(2026, 1, 1),
                          "check_out_date": dt.date(2026, 1, 4)},
                         {"country": "X", "num_rooms": None, "num_adults": 1, "num_children": 1,
                          "check_in_date": dt.date(2026, 1, 3),
                          "check_out_date": dt.date(2026, 1, 4)}])
    got = {r["stay_date"]: (r["stays"], r["room_nights"], r["guests"])
           for r in events.room_nights_by_stay_date(fact).collect()}
    assert got == {dt.date(2026, 1, 1): (1, 2, 2), dt.date(2026, 1, 2): (1, 2, 2),
                   dt.date(2026, 1, 3): (2, 2, 4)}


def test_exact_repeats_tell_apart_rows_whose_joined_text_is_the_same(spark):
    # Made-up places: the same letters in other columns, and empty text beside none.
    places = [("Ab", "c"), ("A", "bc"), ("A", "bc"), ("", None), (None, "")]
    fact = _fact(spark, [{"city": city, "country": country} for city, country in places])
    (row,) = events.repeated_booking_ids(fact).collect()
    assert (row["row_count"], row["distinct_statuses"], row["exact_repeats"]) == (5, 1, 1)


def test_repeated_ids_do_not_shuffle_whole_rows(spark):
    plan = events.repeated_booking_ids(_fact(spark, [{}]))._jdf.queryExecution().executedPlan().toString()
    keys = [part.split("\n")[0] for part in plan.split("Exchange hashpartitioning(")[1:]]
    assert keys and not any("property_name" in key for key in keys)
