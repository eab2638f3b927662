"""The shuffle path of dimension lookups (rows of a key dealt over shares) gives the
same rows as the broadcast path, and reads the feed once."""

from __future__ import annotations

from folio.config import LoadRules
from folio.operators import quality
from folio.plans.fact import build_fact
from helpers import channels, feed, line, properties


def test_split_join_matches_broadcast(spark):
    rows = [line(booking_id=f"BK{i:012d}", property_id="10000001") for i in range(40)]
    rows += [line(booking_id=f"BY{i:012d}", property_id="10000002", channel_id="5") for i in range(3)]
    rows += [line(booking_id="BZ1", property_id="9999"), line(booking_id="BZ2", property_id=None)]
    props, chans = properties(spark), channels(spark)
    small = build_fact(feed(spark, rows), props, chans)
    forced = build_fact(feed(spark, rows), props, chans,
                        LoadRules(broadcast_limit_bytes=0, key_shares=4))
    a = sorted(map(tuple, small.checked.drop("reasons").collect()), key=str)
    b = sorted(map(tuple, forced.checked.drop("reasons").collect()), key=str)
    assert a == b
    assert small.fact.count() == forced.fact.count() == 43


def test_shuffled_lookup_reads_the_feed_once(spark, tmp_path):
    feed(spark, [line()]).write.parquet(str(tmp_path / "feed"))
    raw = spark.read.parquet(str(tmp_path / "feed"))
    dims = quality.Dimensions.prepare(properties(spark), channels(spark))
    checked = quality.check_feed(raw, dims, LoadRules(broadcast_limit_bytes=0))
    assert checked._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert [r["accepted"] for r in checked.collect()] == [True]
