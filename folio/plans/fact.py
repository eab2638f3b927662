"""The load plan from raw export lines to fact rows, as one lazy DataFrame.

Checking is a single projection plus two dimension lookups. The gate needs
each batch's counts before any row may be published, so the plan runs one
small aggregate (one row per export day) and then keeps accepted rows of
the days that passed; the day filter reaches the scan as a partition or
pushed filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from folio.config import DEFAULT_RULES, LoadRules
from folio.operators.enrich import to_fact
from folio.operators.quality import (
    Dimensions,
    batch_quality,
    check_feed,
    is_accepted,
    legacy_accounting,
)


@dataclass
class GatedLoad:
    """Checked rows, one audit row per batch and the rows that may be published."""

    checked: DataFrame
    audit: list  # of Row(feed_date, total_rows, good_rows, bad_rows, bad_ratio, outcome)
    loaded_batches: list[str]
    halted_batches: list[str]
    rules: LoadRules = DEFAULT_RULES
    by: str = "date"

    @property
    def accepted(self) -> DataFrame:
        """Accepted rows of the batches that passed, with all that the checks know of them."""
        if not self.loaded_batches:
            return self.checked.limit(0)
        return self.checked.filter(is_accepted() & F.col(self.by).isin(self.loaded_batches))

    @property
    def fact(self) -> DataFrame:
        """The accepted rows' fact columns plus feed_date; needs rows checked with enrichment."""
        return to_fact(self.accepted, self.rules)

    def halt_notices(self, threshold: float) -> list[str]:
        """One failure notice per halted batch, naming its counts, ratio and threshold."""
        out = []
        for r in self.audit:
            if r["feed_date"] in self.halted_batches:
                out.append(f"batch {r['feed_date']} halted: {r['bad_rows']} of {r['total_rows']} "
                           f"rows rejected (ratio {r['bad_ratio']:.4f}, threshold {threshold})")
        return out

    def audit_frame(self) -> DataFrame:
        from folio.schemas import AUDIT_SCHEMA

        spark = self.checked.sparkSession
        return spark.createDataFrame([tuple(r) for r in self.audit], AUDIT_SCHEMA)


def gate(checked: DataFrame, rules: LoadRules = DEFAULT_RULES, by: str = "date",
         mode: str = "strict", stored: tuple[DataFrame, DataFrame] | None = None) -> GatedLoad:
    """Count every batch and decide its outcome; the counts need no dimension attributes.

    mode="strict" counts each rejected line once; mode="legacy" gates on the
    legacy counts (NULL-status rows vanish, double orphans count twice).
    Accepted rows are the same in both modes. stored, if given, is the batches' raw lines and
    their stored rejects: the counts then come from these and no line is checked again.
    """
    counted = checked if stored is None else stored[1]
    if mode == "strict":
        counts = {r["feed_date"]: (r["total_rows"], r["bad_rows"])
                  for r in batch_quality(counted, by, rules).collect()}
    elif mode == "legacy":
        if by != "date":
            raise ValueError("legacy accounting is defined per export day")
        counts = {r["feed_date"]: (r["total_rows"], r["reference_bad"])
                  for r in legacy_accounting(counted, rules).collect()}
    else:
        raise ValueError(f"unknown accounting mode {mode!r}")
    if stored is not None:
        lines = stored[0].groupBy(by).agg(F.count(F.lit(1))).collect()
        counts = {batch: (total, counts.get(batch, (0, 0))[1]) for batch, total in lines}
    audit = [Row(feed_date=batch, total_rows=total, good_rows=total - bad, bad_rows=bad,
                 bad_ratio=bad / total,
                 outcome="halted" if bad / total > rules.reject_threshold else "loaded")
             for batch, (total, bad) in sorted(counts.items())]
    loaded = [r["feed_date"] for r in audit if r["outcome"] == "loaded"]
    halted = [r["feed_date"] for r in audit if r["outcome"] != "loaded"]
    return GatedLoad(checked, audit, loaded, halted, rules, by)


def build_fact(raw: DataFrame, properties: DataFrame, channels: DataFrame,
               rules: LoadRules = DEFAULT_RULES, mode: str = "strict") -> GatedLoad:
    """Check every export day of `raw` and return the gated load.

    `.fact` is the union over all days that pass the gate of their accepted
    rows, repeats kept: what a day-by-day backfill leaves in the fact table.
    Raises DuplicateDimensionKeyError before anything runs if a dimension
    key repeats.
    """
    dims = Dimensions.prepare(properties, channels)
    return gate(check_feed(raw, dims, rules), rules, "date", mode)
