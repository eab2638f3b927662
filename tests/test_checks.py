"""Row checks, reasons, the gate and the legacy accounting, on built rows."""

from __future__ import annotations

import pytest

from folio.operators import quality
from folio.operators.lookup import DuplicateDimensionKeyError
from folio.plans.fact import build_fact, gate
from helpers import channels, feed, line, properties


def _reasons(spark, rows):
    dims = quality.Dimensions.prepare(properties(spark), channels(spark))
    checked = quality.check_feed(feed(spark, rows), dims)
    return [r["reasons"] for r in checked.select("booking_id", "reasons").collect()]


def test_valid_line_has_no_reasons(spark):
    assert _reasons(spark, [line()]) == [[]]


@pytest.mark.parametrize("changes,expected", [
    ({"booking_id": None}, ["missing_booking_id"]),
    ({"booking_id": ""}, ["missing_booking_id"]),
    ({"booking_id": " "}, []),
    ({"property_id": "n/a"}, ["missing_property_id"]),
    ({"channel_id": None}, ["missing_channel_id"]),
    ({"amount": "-5.00"}, ["bad_amount"]),
    ({"amount": "-0.004"}, []),
    ({"amount": "0"}, []),
    ({"checkin": "2026-02-30"}, ["missing_stay_date"]),
    ({"checkout": "2026-01-10"}, ["checkout_not_after_checkin"]),
    ({"status": "PENDING"}, ["bad_status"]),
    ({"status": None}, ["bad_status"]),
    ({"status": "CANCELED"}, ["bad_status"]),
    ({"status": " CONFIRMED"}, ["bad_status"]),
    ({"status": "no show"}, []),
    ({"property_id": "9999"}, ["unknown_property"]),
    ({"channel_id": "99"}, ["unknown_channel"]),
    ({"property_id": "9999", "channel_id": "99"}, ["unknown_property", "unknown_channel"]),
    ({"property_id": "9999", "amount": "-1"}, ["bad_amount", "unknown_property"]),
    ({"rooms": "abc", "created_at": "yesterday"}, []),
])
def test_single_defects(spark, changes, expected):
    assert _reasons(spark, [line(**changes)]) == [expected]


def _batch(n_good, n_bad):
    rows = [line(booking_id=f"BK{i:012d}") for i in range(n_good)]
    rows += [line(booking_id=f"BX{i:012d}", status="PENDING") for i in range(n_bad)]
    return rows


@pytest.mark.parametrize("n_bad,outcome", [(5, "loaded"), (6, "halted")])
def test_gate_boundary(spark, n_bad, outcome):
    load = build_fact(feed(spark, _batch(100 - n_bad, n_bad)), properties(spark), channels(spark))
    assert [r["outcome"] for r in load.audit] == [outcome]
    assert load.fact.count() == (100 - n_bad if outcome == "loaded" else 0)


def test_empty_batch_loads_nothing(spark):
    load = build_fact(feed(spark, []), properties(spark), channels(spark))
    assert load.audit == [] and load.fact.count() == 0


def test_gate_is_per_day(spark):
    day2 = [line(booking_id=f"BK9{i:011d}", date="20260102", status="PENDING") for i in range(3)]
    load = build_fact(feed(spark, _batch(10, 0) + day2), properties(spark), channels(spark))
    assert load.loaded_batches == ["20260101"] and load.halted_batches == ["20260102"]
    assert load.fact.count() == 10


def test_legacy_accounting_counts(spark):
    rows = [
        line(),
        line(status=None),                                # vanishes
        line(property_id="9999", channel_id="99"),        # counted twice
        line(property_id="9999", amount="-1"),            # one rule failure
        line(status="PENDING", channel_id="99"),          # one rule failure
    ]
    dims = quality.Dimensions.prepare(properties(spark), channels(spark))
    checked = quality.check_feed(feed(spark, rows), dims)
    r = quality.legacy_accounting(checked).first()
    assert (r["total_rows"], r["rule_failures"], r["vanished_rows"],
            r["property_orphans"], r["channel_orphans"], r["reference_bad"]) == (5, 2, 1, 1, 1, 4)
    legacy_q = quality.legacy_quarantine_rows(checked).count()
    assert legacy_q == 4
    assert quality.quarantine_rows(checked).count() == 4
    strict = gate(checked)
    assert strict.audit[0]["bad_rows"] == 4


def test_duplicate_dimension_key_fails_before_load(spark):
    dup = properties(spark, ids=(10000001, 10000001))
    with pytest.raises(DuplicateDimensionKeyError):
        build_fact(feed(spark, [line()]), dup, channels(spark))


def test_duplicate_dimension_keys_report(spark):
    dup = properties(spark, ids=(10000001, 10000001, 10000002)).unionByName(
        properties(spark, ids=(10000002,)).selectExpr(
            "property_id", "'Other' AS property_name", "property_type", "star_rating",
            "chain_name", "city", "country", "country_code"))
    rows = {(r["dimension"], r["key_value"]): (r["row_count"], r["distinct_variants"])
            for r in quality.duplicate_dimension_keys(dup, channels(spark)).collect()}
    assert rows == {("properties_dim", 10000001): (2, 1), ("properties_dim", 10000002): (2, 2)}


def test_payment_and_status_in_fact(spark):
    rows = [line(payment_method="paypal", status="No_Show"),
            line(payment_method="CREDIT_CARD"), line(payment_method=None)]
    fact = build_fact(feed(spark, rows), properties(spark), channels(spark)).fact
    got = sorted((r["payment_method"] or "", r["booking_status"]) for r in fact.collect())
    assert got == [("", "CONFIRMED"), ("CREDIT_CARD", "CONFIRMED"), ("PayPal", "NO_SHOW")]
