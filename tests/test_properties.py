"""Properties of the check that must hold for any input: every line is either
accepted or quarantined, and the split does not depend on partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from folio.operators import quality
from helpers import channels, feed, line, properties

# Made-up field values, valid and broken, drawn per column.
VALUES = {
    "booking_id": st.sampled_from([None, "", " ", "BK000000000001", "BK000000000002"]),
    "property_id": st.sampled_from([None, "n/a", "10000001", "10000002.0", "9999", " 10000001 "]),
    "channel_id": st.sampled_from([None, "1", " 5", "0", "99", "2.5"]),
    "status": st.sampled_from([None, "CONFIRMED", "no show", "CANCELED", " CONFIRMED", "PENDING"]),
    "checkin": st.sampled_from([None, "2026-01-10", "2026-02-30", "2026-1-5", "31/01/2026"]),
    "checkout": st.sampled_from([None, "2026-01-12", "2026-01-10", "2026-01-09"]),
    "amount": st.sampled_from([None, "0", "-0.004", "-0.005", "12.345", "1,200.00", "100000000"]),
}

rows = st.lists(st.fixed_dictionaries(VALUES), min_size=0, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_split_is_total_and_partition_independent(spark, data):
    raw = feed(spark, [line(**r) for r in data])
    dims = quality.Dimensions.prepare(properties(spark), channels(spark))
    one = quality.check_feed(raw.coalesce(1), dims)
    many = quality.check_feed(raw.repartition(5), dims)
    total = len(data)
    accepted = one.filter(quality.is_accepted()).count()
    rejected = quality.quarantine_rows(one).count()
    assert accepted + rejected == total
    assert sorted(map(str, one.select("booking_id", "reasons").collect())) == \
        sorted(map(str, many.select("booking_id", "reasons").collect()))
    assert one.filter((F_size(one) == 0) != quality.is_accepted()).count() == 0


def F_size(df):
    from pyspark.sql import functions as F

    return F.size(df["reasons"])


events = st.lists(st.tuples(
    st.sampled_from(["BK1", "BK2", " "]),
    st.sampled_from(["CONFIRMED", "MODIFIED", "CANCELLED", "NO_SHOW"]),
    st.one_of(st.none(), st.integers(0, 5)),          # hour of the event, or no time
    st.sampled_from(["10.00", "12.50"]),
    st.integers(0, 2),                                # the day the event is loaded
), min_size=1, max_size=25)
