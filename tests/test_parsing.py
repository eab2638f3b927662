"""Typing raw text: strict shapes, NULL instead of errors, no zone shifts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from folio.functions import parsing


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("x")).first()["x"]


def test_integer_part(spark):
    f = lambda c: parsing.integer_part(c, "int")
    assert _one(spark, f, "2.0") == 2
    assert _one(spark, f, "2.5") == 2
    assert _one(spark, f, " 7 ") == 7
    assert _one(spark, f, "+3") == 3
    assert _one(spark, f, "-4") == -4
    for bad in ["abc", "two", "", None, "1e2", "2.", ".5", "99999999999"]:
        assert _one(spark, f, bad) is None, bad


def test_long_keys(spark):
    f = lambda c: parsing.integer_part(c, "bigint")
    assert _one(spark, f, "10000001.0") == 10000001
    assert _one(spark, f, " 5") == 5
    assert _one(spark, f, "n/a") is None
    assert _one(spark, f, "unknown") is None


def test_amount(spark):
    f = parsing.decimal_amount
    assert _one(spark, f, "0") == Decimal("0.00")
    assert _one(spark, f, "-0.004") == Decimal("0.00")
    assert _one(spark, f, "12.345") == Decimal("12.35")
    assert _one(spark, f, "-0.005") == Decimal("-0.01")
    for bad in ["100000000", "1,200.00", "N/A", "USD 88.00", None, ""]:
        assert _one(spark, f, bad) is None, bad


def test_dates(spark):
    f = parsing.strict_date
    assert _one(spark, f, "2026-02-28") == dt.date(2026, 2, 28)
    for bad in ["2026-02-30", "2026-1-5", "31/01/2026", None, " 2026-02-01"]:
        assert _one(spark, f, bad) is None, bad


def test_timestamps_keep_wall_clock(spark):
    f = parsing.strict_timestamp_ntz
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, f, "2026-03-08 02:30:00") == dt.datetime(2026, 3, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for bad in ["2026-02-12T16:41:11", "yesterday", None, "2026-02-30 10:00:00"]:
        assert _one(spark, f, bad) is None, bad


def test_status(spark):
    f = parsing.normalize_status
    assert _one(spark, f, "no show") == "NO_SHOW"
    assert _one(spark, f, "No_Show") == "NO_SHOW"
    assert _one(spark, f, "NO SHOW") == "NO_SHOW"
    assert _one(spark, f, "Confirmed") == "CONFIRMED"
    assert _one(spark, f, " CONFIRMED") == " CONFIRMED"
    assert _one(spark, f, "no-show") == "NO-SHOW"
    assert _one(spark, f, None) is None


def test_payment_labels(spark):
    from folio.config import PAYMENT_LABELS

    f = lambda c: parsing.map_values(c, PAYMENT_LABELS)
    assert _one(spark, f, "paypal") == "PayPal"
    assert _one(spark, f, "pay_at_hotel") == "Pay at Hotel"
    assert _one(spark, f, "CREDIT_CARD") == "CREDIT_CARD"
    assert _one(spark, f, "voucher") == "voucher"
    assert _one(spark, f, None) is None
