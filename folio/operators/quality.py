"""Row checks, reject reasons, batch gates and feed-level quality reports.

Each raw line is checked once: all failing checks are collected into a
`reasons` array, in a fixed order, so a line is rejected once however many
checks it fails. Dimension lookups are done by the same left joins that
later enrich accepted rows, so no dimension is joined twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.config import DEFAULT_RULES, LoadRules
from folio.operators.lookup import (
    DimensionProfile,
    attach_dimension,
    profile_dimensions,
    require_unique_keys,
)
from folio.operators.standardize import with_typed
from folio.schemas import CHANNEL_ATTRIBUTES, FEED_COLUMNS, PROPERTY_ATTRIBUTES

# Reject reason codes, in the order a row's reasons are listed.
REASON_CODES = [
    "missing_booking_id",
    "missing_property_id",
    "missing_channel_id",
    "bad_amount",
    "missing_stay_date",
    "checkout_not_after_checkin",
    "bad_status",
    "unknown_property",
    "unknown_channel",
]

PROPERTY_FOUND = "_property_found"
CHANNEL_FOUND = "_channel_found"


def rule_conditions(rules: LoadRules = DEFAULT_RULES) -> dict[str, Column]:
    """Failing condition of each check over a typed, dimension-joined row.

    Every condition is a non-NULL boolean, so three-valued logic cannot make
    a row vanish from both the accepted and the rejected side.
    """
    bid = F.col("booking_id")
    checkin, checkout = F.col("t_checkin"), F.col("t_checkout")
    amount = F.col("t_amount")
    return {
        "missing_booking_id": bid.isNull() | (bid == F.lit("")),
        "missing_property_id": F.col("t_property_id").isNull(),
        "missing_channel_id": F.col("t_channel_id").isNull(),
        "bad_amount": amount.isNull() | (amount < F.lit(0)),
        "missing_stay_date": checkin.isNull() | checkout.isNull(),
        "checkout_not_after_checkin": checkin.isNotNull() & checkout.isNotNull()
        & (checkout <= checkin),
        "bad_status": ~F.coalesce(F.col("t_status").isin(*rules.allowed_statuses), F.lit(False)),
        "unknown_property": F.col("t_property_id").isNotNull() & F.col(PROPERTY_FOUND).isNull(),
        "unknown_channel": F.col("t_channel_id").isNotNull() & F.col(CHANNEL_FOUND).isNull(),
    }


def reasons_column(rules: LoadRules = DEFAULT_RULES) -> Column:
    conds = rule_conditions(rules)
    return F.array_compact(F.array(*[F.when(conds[c], F.lit(c)) for c in REASON_CODES]))


def accepted_column(rules: LoadRules = DEFAULT_RULES) -> Column:
    """True when no check fails: the same decision as an empty `reasons`, as a
    plain boolean that stays in generated code.

    Written as one CASE expression on purpose: a bare conjunction would be
    split and its parts pushed below the dimension joins, where each part
    re-types the raw text it reads, typing most rows twice.
    """
    conds = rule_conditions(rules)
    failed = conds[REASON_CODES[0]]
    for c in REASON_CODES[1:]:
        failed = failed | conds[c]
    return F.when(failed, F.lit(False)).otherwise(F.lit(True))


@dataclass(frozen=True)
class Dimensions:
    """The two dimensions, checked for repeated keys and measured once."""

    properties: DataFrame
    channels: DataFrame
    property_profile: DimensionProfile
    channel_profile: DimensionProfile

    @classmethod
    def prepare(cls, properties: DataFrame, channels: DataFrame,
                require_unique: bool = True) -> "Dimensions":
        """Profile both dimensions in one job; by default fail on a repeated key,
        since enriching with such a dimension would multiply fact rows."""
        profiles = profile_dimensions({"properties_dim": (properties, "property_id"),
                                       "booking_channels_dim": (channels, "channel_id")})
        pp, cp = profiles["properties_dim"], profiles["booking_channels_dim"]
        if require_unique:
            require_unique_keys(properties, "property_id", "properties_dim", pp)
            require_unique_keys(channels, "channel_id", "booking_channels_dim", cp)
        return cls(properties, channels, pp, cp)


def check_feed(raw: DataFrame, dims: Dimensions, rules: LoadRules = DEFAULT_RULES,
               enrich: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw text, typed values, dimension attributes and `reasons` for every line.

    An empty `reasons` array means the line is accepted. With enrich=False
    only key membership is looked up (against distinct keys), so checks that
    need no attributes work even when a dimension repeats a key. `carry` names
    further columns of `raw` to keep.
    """
    typed = with_typed(raw, carry=carry)
    props, chans = dims.properties, dims.channels
    prop_attrs, chan_attrs = PROPERTY_ATTRIBUTES, CHANNEL_ATTRIBUTES
    if not enrich:
        props = props.select("property_id").distinct()
        chans = chans.select("channel_id").distinct()
        prop_attrs, chan_attrs = [], []
    joined = attach_dimension(
        typed, props, "t_property_id", "property_id", prop_attrs,
        PROPERTY_FOUND, dims.property_profile, rules.broadcast_limit_bytes, rules.key_shares,
    )
    joined = attach_dimension(
        joined, chans, "t_channel_id", "channel_id", chan_attrs,
        CHANNEL_FOUND, dims.channel_profile, rules.broadcast_limit_bytes, rules.key_shares,
    )
    return joined.withColumns({"reasons": reasons_column(rules),
                               "accepted": accepted_column(rules)})


def is_accepted() -> Column:
    return F.col("accepted")


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Rejected lines with their original text and every reason they failed."""
    return checked.filter(~is_accepted()).select(*FEED_COLUMNS, "reasons")


def outcome(ratio: Column, threshold: float) -> Column:
    """`halted` when the rejected share is above the threshold, else `loaded`."""
    return F.when(ratio > F.lit(threshold), F.lit("halted")).otherwise(F.lit("loaded"))


def batch_quality(checked: DataFrame, by: str = "date",
                  rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """One row per batch: input, accepted and rejected counts, ratio and outcome."""
    counts = checked.groupBy(F.col(by).alias("batch")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~is_accepted()).alias("bad_rows"),
    )
    ratio = (F.col("bad_rows") / F.col("total_rows")).cast("double")
    return counts.select(
        F.col("batch").alias("feed_date"),
        F.col("total_rows"),
        (F.col("total_rows") - F.col("bad_rows")).alias("good_rows"),
        F.col("bad_rows"),
        ratio.alias("bad_ratio"),
        outcome(ratio, rules.reject_threshold).alias("outcome"),
    )


def legacy_accounting(checked: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Per export day, reject counts under the legacy accounting.

    A NULL status makes its row unknown rather than failed, so a row that
    fails nothing else is counted in the total only; each orphan check is
    counted separately, so a row orphaned on both sides counts twice.
    """
    conds = rule_conditions(rules)
    core = [conds[c] for c in REASON_CODES[:6]]
    other_rule_fails = core[0]
    for c in core[1:]:
        other_rule_fails = other_rule_fails | c
    status = F.col("t_status")
    status_fails = status.isNotNull() & ~status.isin(*rules.allowed_statuses)
    rule_failure = other_rule_fails | status_fails
    passes = ~other_rule_fails & status.isNotNull() & status.isin(*rules.allowed_statuses)
    vanished = ~other_rule_fails & status.isNull()
    counts = checked.groupBy(F.col("date").alias("feed_date")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(rule_failure).alias("rule_failures"),
        F.count_if(vanished).alias("vanished_rows"),
        F.count_if(passes & conds["unknown_property"]).alias("property_orphans"),
        F.count_if(passes & conds["unknown_channel"]).alias("channel_orphans"),
    )
    bad = F.col("rule_failures") + F.col("property_orphans") + F.col("channel_orphans")
    ratio = (bad / F.col("total_rows")).cast("double")
    return counts.select(
        "feed_date", "total_rows", "rule_failures", "vanished_rows",
        "property_orphans", "channel_orphans",
        bad.alias("reference_bad"),
        ratio.alias("reference_ratio"),
        outcome(ratio, rules.reject_threshold).alias("outcome"),
    )


def legacy_quarantine_rows(checked: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """The legacy quarantine: rule failures once, then each orphan check's
    rows, so a double orphan appears twice; NULL-status rows appear nowhere."""
    conds = rule_conditions(rules)
    other = conds[REASON_CODES[0]]
    for c in REASON_CODES[1:6]:
        other = other | conds[c]
    status = F.col("t_status")
    allowed = status.isNotNull() & status.isin(*rules.allowed_statuses)
    rule_failure = other | (status.isNotNull() & ~status.isin(*rules.allowed_statuses))
    passes = ~other & allowed
    cols = [*FEED_COLUMNS, "reasons"]
    failed = checked.filter(rule_failure).select(*cols)
    prop = checked.filter(passes & conds["unknown_property"]).select(*cols)
    chan = checked.filter(passes & conds["unknown_channel"]).select(*cols)
    return failed.unionByName(prop).unionByName(chan)


def reject_reason_counts(checked: DataFrame) -> DataFrame:
    """Per export day and reason: rejected rows listing it and their share of the day."""
    day_totals = checked.groupBy(F.col("date").alias("feed_date")).agg(
        F.count(F.lit(1)).alias("day_rows"))
    per_reason = (
        checked.filter(~is_accepted())
        .select(F.col("date").alias("feed_date"), F.explode("reasons").alias("reason"))
        .groupBy("feed_date", "reason").agg(F.count(F.lit(1)).alias("failed_rows"))
    )
    return per_reason.join(day_totals, "feed_date").select(
        "feed_date", "reason", "failed_rows",
        (F.col("failed_rows") / F.col("day_rows")).cast("double").alias("share_of_day"),
    )


def unknown_dimension_keys(typed: DataFrame, dims: Dimensions,
                           rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Typed property and channel ids of the feed that no dimension row carries."""

    def unknown(key: str, dim: DataFrame, dim_key: str, name: str,
                profile: DimensionProfile) -> DataFrame:
        keys = dim.filter(F.col(dim_key).isNotNull()).select(F.col(dim_key).alias(key)).distinct()
        if profile.measured_bytes <= rules.broadcast_limit_bytes:
            keys = F.broadcast(keys)
        rows = typed.filter(F.col(key).isNotNull()).select(key, "date")
        # Pre-aggregate per (key, day) before the anti join so the join sees
        # one row per key and day, not one per feed line.
        per_day = rows.groupBy(key, "date").agg(F.count(F.lit(1)).alias("n"))
        return (
            per_day.join(keys, on=key, how="left_anti")
            .groupBy(key).agg(
                F.sum("n").alias("feed_rows"),
                F.min("date").alias("first_feed_date"),
                F.max("date").alias("last_feed_date"),
            )
            .select(F.lit(name).alias("dimension"), F.col(key).alias("key_value"),
                    F.col("feed_rows").cast("bigint"), "first_feed_date", "last_feed_date")
        )

    return unknown("t_property_id", dims.properties, "property_id", "properties_dim",
                   dims.property_profile).unionByName(
        unknown("t_channel_id", dims.channels, "channel_id", "booking_channels_dim",
                dims.channel_profile))


def duplicate_dimension_keys(properties: DataFrame, channels: DataFrame) -> DataFrame:
    """Dimension keys found on more than one row, with how many distinct variants."""

    def repeated(dim: DataFrame, key: str, name: str) -> DataFrame:
        whole_rows = dim.filter(F.col(key).isNotNull()).groupBy(*dim.columns).agg(
            F.count(F.lit(1)).alias("n"))
        return (
            whole_rows.groupBy(key).agg(
                F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_variants"))
            .filter(F.col("row_count") > 1)
            .select(F.lit(name).alias("dimension"), F.col(key).cast("bigint").alias("key_value"),
                    F.col("row_count").cast("bigint"), F.col("distinct_variants").cast("bigint"))
        )

    return repeated(properties, "property_id", "properties_dim").unionByName(
        repeated(channels, "channel_id", "booking_channels_dim"))


def late_rows_by_day(typed: DataFrame) -> DataFrame:
    """Per export day: rows, timed rows, rows whose event day is earlier or later
    than the export day, and the greatest lateness in days."""
    from folio.functions.parsing import export_day

    event_day = F.to_date(F.col("t_created_at"))
    lateness = F.datediff(export_day("date"), event_day)
    return typed.groupBy(F.col("date").alias("feed_date")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.col("t_created_at")).alias("timed_rows"),
        F.count_if(lateness > 0).alias("late_rows"),
        F.max(F.when(lateness > 0, lateness)).cast("int").alias("max_days_late"),
        F.count_if(lateness < 0).alias("future_rows"),
    )


def oversized_values(fact_rows: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Per (feed_date, column): accepted rows whose text is longer than the
    declared width (in characters) and the longest length seen."""
    checks = F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 F.char_length(F.col(name)).alias("length"),
                 F.lit(width).alias("width"))
        for name, width in widths.items()
    ])
    too_long = F.filter(checks, lambda s: s["length"] > s["width"])
    return (
        fact_rows.select(F.col("feed_date"), F.explode(too_long).alias("v"))
        .groupBy("feed_date", F.col("v.column_name").alias("column_name"))
        .agg(F.count(F.lit(1)).alias("oversized_rows"),
             F.max("v.length").cast("int").alias("max_length"))
    )


# Feed columns whose mix of values is compared from day to day, and the days before that it is compared with.
MIXED_COLUMNS = ("channel_id", "status", "room_type", "currency", "payment_method")
BASELINE_DAYS = 7


def feed_drift(raw: DataFrame) -> DataFrame:
    """Per export day and column: how far the mix of raw values is from that of the week before.

    drift is half the sum of all differences between a value's share of the day and its share
    of the (up to) BASELINE_DAYS export days before. Rows are counted once per day and value; a
    day's counts then also go to the days that look back on it. Differences are compared as whole numbers.
    """
    raw = raw.filter(F.col("date").isNotNull())
    by_day = Window.orderBy("date")  # over one row per export day
    days = raw.groupBy("date").agg(F.count(F.lit(1)).alias("rows")).select(
        "date", F.collect_list("date").over(by_day.rowsBetween(0, BASELINE_DAYS)).alias("seen_from"), "rows",
        F.sum("rows").over(by_day.rowsBetween(-BASELINE_DAYS, -1)).alias("rows_before"))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in MIXED_COLUMNS])
    counts = (raw.select("date", F.explode(values).alias("v")).groupBy("date", "v.column_name", "v.value")
              .agg(F.count(F.lit(1)).alias("n")))
    seen = (counts.join(days.select("date", "seen_from"), "date")
            .select("column_name", "value", "n", "date", F.explode("seen_from").alias("feed_date")))
    own = F.col("date") == F.col("feed_date")
    whole = "decimal(19,0)"
    shares = (seen.groupBy("feed_date", "column_name", "value")
              .agg(F.sum(F.when(own, F.col("n")).otherwise(0)).cast(whole).alias("now"),
                   F.sum(F.when(own, 0).otherwise(F.col("n"))).cast(whole).alias("before"))
              .join(days.filter("rows_before IS NOT NULL").select(
                  F.col("date").alias("feed_date"), F.col("rows").cast(whole).alias("rows"),
                  F.col("rows_before").cast(whole).alias("rows_before")), "feed_date")
              .withColumn("change", (F.col("now") * F.col("rows_before") - F.col("before") * F.col("rows")).cast("decimal(38,0)")))
    size = F.abs("change")
    first = F.min(F.struct((-size).alias("size"), F.col("value").isNull().alias("none"), "value", "change"))
    pairs = F.first(F.col("rows").cast("double") * F.col("rows_before").cast("double"))
    return (shares.groupBy("feed_date", "column_name")
            .agg(F.sum(size).cast("double").alias("sum"), first.alias("top"), pairs.alias("pairs"))
            .select("feed_date", "column_name", (F.col("sum") / 2 / F.col("pairs")).alias("drift"),
                    F.col("top.value").alias("top_value"), (F.col("top.change").cast("double") / F.col("pairs")).alias("top_change")))
