"""Batch loading jobs: one export day, a backfill of all days, a date-range reload.

Each job checks its days in one set-based plan (no per-day Spark job). The first pass
stores the rejects in a staging table, which the next load replaces; the gate's counts and
the quarantine come from there. Then it publishes per export day:

* the quarantine, as CSV under `quarantine/feed_date=<day>/` (raw text and
  reasons), written before the gate, also for halted days;
* one audit row per day under `audit/feed_date=<day>/`;
* accepted rows of days that pass, under `fact/feed_date=<day>/`.

Every write replaces exactly the partitions of the days it covers (dynamic
partition overwrite), so rerunning a day replaces its rows instead of adding
them, and days outside the run keep theirs. A halted day's fact partition
is replaced by an empty one.
"""

from __future__ import annotations

import logging
import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.config import DEFAULT_RULES, LoadRules
from folio.operators.quality import (
    Dimensions,
    check_feed,
    is_accepted,
    legacy_quarantine_rows,
    quarantine_rows,
)
from folio.plans.fact import GatedLoad, gate
from folio.schemas import FACT_COLUMNS, FACT_SCHEMA
from folio.sources.tables import landed_days, open_partitions, read_feed_csv


log = logging.getLogger(__name__)

# Raw text is written exactly: no trimming, RFC 4180 quote doubling.
CSV_WRITE_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class NoStoredFact(RuntimeError):
    """No load has stored a fact table in this warehouse."""


class BatchHalted(RuntimeError):
    """A batch's rejected share is above the threshold; nothing was published."""


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the job's tables."""

    root: str

    def path(self, name: str) -> str:
        return posixpath.join(self.root.rstrip("/"), name)

    @property
    def staging(self) -> str:
        return self.path("staging")

    @property
    def fact(self) -> str:
        return self.path("fact")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def audit(self) -> str:
        return self.path("audit")


def _overwrite_partitions(df: DataFrame, path: str, column: str, fmt: str = "parquet",
                          whole: bool = False, **options) -> None:
    """Replace the partitions that df has rows for, or the whole table."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
     .options(**options).partitionBy(column).format(fmt).save(path))


def _empty_partitions(spark: SparkSession, path: str, column: str, values: list[str],
                      schema) -> None:
    """Replace the given partitions with empty ones (a halted or reloaded day)."""
    for value in values:
        (spark.createDataFrame([], schema).write.mode("overwrite")
         .parquet(posixpath.join(path, f"{column}={value}")))


def write_quarantine(rejects: DataFrame, path: str, whole: bool = False) -> None:
    """Rejected lines as CSV, one folder per export day; days without rejects get none.

    CSV has no array type, so the reasons are joined with '|'.
    """
    out = rejects.select(
        *[F.col(c) for c in rejects.columns if c not in ("reasons", "date")],
        F.concat_ws("|", "reasons").alias("reasons"),
        F.col("date").alias("feed_date"),
    )
    _overwrite_partitions(out, path, "feed_date", "csv", whole, **CSV_WRITE_OPTIONS)


def clear_quarantine(spark: SparkSession, path: str, days: list[str]) -> None:
    """Leave no rejects of the given days, which now have none, from earlier runs."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        stored = {r[0] for r in files.select(
            F.regexp_extract("path", r"feed_date=([^/]+)/", 1)).distinct().collect()}
    except Exception as exc:  # nothing was ever rejected
        if "PATH_NOT_FOUND" in str(exc):
            return
        raise
    for day in stored.intersection(days):
        (spark.createDataFrame([], "reasons string").write.mode("overwrite")
         .csv(posixpath.join(path, f"feed_date={day}")))


def write_audit(load: GatedLoad, path: str, whole: bool = False) -> None:
    replace_audit(load.audit_frame(), path, whole)


def replace_audit(rows: DataFrame, path: str, whole: bool = False) -> None:
    """Write audit rows in place of those of the same days, or of all days."""
    _overwrite_partitions(rows, path, "feed_date", whole=whole)


def publish(load: GatedLoad, warehouse: Warehouse, quarantine: DataFrame,
            whole: bool = False) -> None:
    """Write the quarantine, the audit rows and the fact rows of the days that
    passed the gate (already decided), then empty the fact partitions of
    halted days. The three writes are independent jobs and run side by side;
    each replaces only the partitions of the days it covers, or the whole
    table if asked to."""
    spark = load.checked.sparkSession
    writes = [lambda: write_quarantine(quarantine, warehouse.quarantine, whole),
              lambda: write_audit(load, warehouse.audit, whole)]
    if load.loaded_batches or whole:
        writes.append(lambda: _overwrite_partitions(load.fact, warehouse.fact, "feed_date",
                                                    whole=whole))
    with open_partitions(spark), ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()
    _empty_partitions(spark, warehouse.fact, "feed_date", load.halted_batches, FACT_SCHEMA)
    if not whole:
        clear_quarantine(spark, warehouse.quarantine,
                         [r["feed_date"] for r in load.audit if not r["bad_rows"]])


def stage_rejects(checked: DataFrame, path: str) -> DataFrame:
    """Store the rejected lines and return them as read back."""
    rejects = checked.filter(~is_accepted())
    rejects.write.mode("overwrite").parquet(path)
    return rejects.sparkSession.read.schema(rejects.schema).parquet(path)


def load_days(raw: DataFrame, properties: DataFrame, channels: DataFrame,
              warehouse: Warehouse, rules: LoadRules = DEFAULT_RULES,
              mode: str = "strict", whole: bool = False) -> GatedLoad:
    """Check, gate and publish every export day present in `raw`; `whole` also
    removes the days that the tables hold from earlier runs.

    Fails before any write if a dimension key repeats. Halted days are
    recorded in the audit and their quarantine written; they add no rows.
    """
    dims = Dimensions.prepare(properties, channels)
    checked = check_feed(raw, dims, rules)
    rejects = stage_rejects(checked, warehouse.staging)
    load = gate(checked, rules, "date", mode, stored=(raw, rejects))
    rejects = (quarantine_rows(rejects) if mode == "strict"
               else legacy_quarantine_rows(rejects, rules))
    publish(load, warehouse, rejects, whole)
    for notice in load.halt_notices(rules.reject_threshold):
        log.warning(notice)
    return load


def read_fact_days(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The stored fact's 22 columns plus the export day each row was loaded with."""
    fact = read_fact(spark, warehouse, with_feed_date=True)
    return fact


def read_fact(spark: SparkSession, warehouse: Warehouse, days: list[str] | None = None,
              with_feed_date: bool = False) -> DataFrame:
    """The stored fact's 22 columns, optionally only the given export days."""
    try:
        df = spark.read.parquet(warehouse.fact)
    except Exception as exc:  # no day loaded yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            empty = spark.createDataFrame([], FACT_SCHEMA)
            return empty.withColumn("feed_date", F.lit(None).cast("string")) \
                if with_feed_date else empty
        raise
    df = df.withColumn("feed_date", F.col("feed_date").cast("string"))
    if days is not None:
        df = df.filter(F.col("feed_date").isin(days))
    extra = [F.col("feed_date")] if with_feed_date else []
    return df.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields], *extra)


def stored_fact(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The stored fact; unlike read_fact, this fails if no load has stored one."""
    try:
        spark.read.format("binaryFile").load(warehouse.audit)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise NoStoredFact(f"no fact table is stored in {warehouse.root}; load export days first") from None
    return read_fact(spark, warehouse)


def load_daily_bookings(raw: DataFrame, properties: DataFrame, channels: DataFrame,
                        day: str, warehouse: Warehouse, rules: LoadRules = DEFAULT_RULES,
                        raise_on_halt: bool = True) -> DataFrame:
    """Load one export day and return the rows it added to the fact.

    Raises BatchHalted (after writing the quarantine and the audit row) when
    the day's rejected share is above the threshold and raise_on_halt is set.
    """
    batch = raw.filter(F.col("date") == F.lit(day))
    load = load_days(batch, properties, channels, warehouse, rules)
    if day in load.halted_batches and raise_on_halt:
        row = next(r for r in load.audit if r["feed_date"] == day)
        raise BatchHalted(
            f"export day {day} halted: {row['bad_rows']} of {row['total_rows']} rows rejected "
            f"(ratio {row['bad_ratio']:.4f} > threshold {rules.reject_threshold})")
    return read_fact(raw.sparkSession, warehouse, [day])


def backfill(raw: DataFrame, properties: DataFrame, channels: DataFrame,
             warehouse: Warehouse, rules: LoadRules = DEFAULT_RULES,
             mode: str = "strict") -> DataFrame:
    """Load every export day of `raw` (halted days recorded and skipped) into
    tables that hold nothing else afterwards, and return the fact table."""
    load_days(raw, properties, channels, warehouse, rules, mode, whole=True)
    return read_fact(raw.sparkSession, warehouse)


def load_landed_folders(spark: SparkSession, landing: str, properties: DataFrame, channels: DataFrame,
                        warehouse: Warehouse, days: list[str] | None = None,
                        rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Load export days from the CSV files in their folders `<landing>/date=<day>/`, and return the fact.

    Only the chosen days' folders are read, by default all. Their rows in the fact are replaced, other
    days' rows stay. Raises MissingColumns before anything is loaded if a header lacks a column.
    """
    load_days(read_feed_csv(spark, landing, days), properties, channels, warehouse, rules)
    return read_fact(spark, warehouse)


def reload_landed_range(spark: SparkSession, landing: str, properties: DataFrame, channels: DataFrame, first_day: str, last_day: str,
                        warehouse: Warehouse, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Re-run the load for the landed folders of export days first_day..last_day (yyyyMMdd, inclusive).

    No other day's folder is read, and a day whose folder is gone keeps its rows. Returns the fact rows of the days that were reloaded.
    """
    days = [day for day in landed_days(spark, landing) if first_day <= day <= last_day]
    load_days(read_feed_csv(spark, landing, days), properties, channels, warehouse, rules)
    return read_fact(spark, warehouse, days)


def reload_date_range(raw: DataFrame, properties: DataFrame, channels: DataFrame,
                      first_day: str, last_day: str, warehouse: Warehouse,
                      rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Re-run the load for export days first_day..last_day (yyyyMMdd, inclusive).

    Only those days are read (the filter reaches the scan), their fact,
    quarantine and audit partitions are replaced, and other days are left
    untouched. Returns the fact rows of the range afterwards.
    """
    batch = raw.filter((F.col("date") >= F.lit(first_day)) & (F.col("date") <= F.lit(last_day)))
    load = load_days(batch, properties, channels, warehouse, rules)
    days = load.loaded_batches + load.halted_batches
    return read_fact(raw.sparkSession, warehouse, days)


__all__ = ["BatchHalted", "Warehouse", "load_days", "load_daily_bookings", "backfill",
           "reload_date_range", "reload_landed_range", "read_fact", "write_quarantine", "FACT_COLUMNS"]
