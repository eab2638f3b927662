"""Repair quarantined lines that are only written wrongly, and load what then passes.

Only the quarantine is checked again, and the raw feed is read for no other days than
those that were halted and now stay under the limit. Each day's audit row says how many
rows its fact holds, so a run that follows a stopped one sees which days already have
their recovered rows and only finishes the quarantine and the audit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from folio.config import DEFAULT_RULES, LoadRules
from folio.operators.enrich import to_fact
from folio.operators.quality import Dimensions, check_feed, is_accepted
from folio.plans import daily_load
from folio.schemas import AUDIT_SCHEMA, FACT_COLUMNS, FEED_COLUMNS

# A date whose month or day may lack its leading zero, and a number with commas between groups of three digits.
SHORT_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
GROUPED_NUMBER = r"^ *[+-]?[0-9]{1,3}(,[0-9]{3})+([.][0-9]+)? *\z"

# Stands for quoted empty text while the quarantine is read, since Spark would make it NULL.
EMPTY = "\0"


class UnexpectedFactRows(RuntimeError):
    """A day's fact holds neither the rows of its last load nor these and the recovered ones."""


def _repaired_date(name: str) -> Column:
    part = lambda i: F.lpad(F.regexp_extract(name, SHORT_DATE, i), 2, "0")
    return F.when(F.col(name).rlike(SHORT_DATE),
                  F.concat_ws("-", F.regexp_extract(name, SHORT_DATE, 1), part(2), part(3))).otherwise(F.col(name))


def repaired(lines: DataFrame) -> DataFrame:
    """Raw lines with slips of writing put right: spaces around the status, hyphens in it and CANCELED,
    dates without leading zeros, and amounts with commas between thousands."""
    status = F.translate(F.trim("status"), "-", "_")
    return lines.withColumns({
        "status": F.when(F.upper(status) == "CANCELED", F.lit("CANCELLED")).otherwise(status),
        "checkin": _repaired_date("checkin"),
        "checkout": _repaired_date("checkout"),
        "amount": F.when(F.col("amount").rlike(GROUPED_NUMBER), F.translate("amount", ",", "")).otherwise(F.col("amount")),
    })


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine's raw lines with their reasons; no rows if nothing was ever rejected."""
    names = [c for c in FEED_COLUMNS if c != "date"]
    schema = ", ".join(f"`{c}` string" for c in (*names, "reasons", "feed_date"))
    try:
        rows = (spark.read.schema(schema).options(header=True, quote='"', escape='"', multiLine=True, emptyValue=EMPTY).csv(path))
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        rows = spark.createDataFrame([], schema)
    rows = rows.withColumns({c: F.when(F.col(c) == EMPTY, F.lit("")).otherwise(F.col(c)) for c in names})
    return rows.withColumnRenamed("feed_date", "date").select(*FEED_COLUMNS, F.split("reasons", r"\|").alias("reasons"))


def recover_quarantined(raw: DataFrame, properties: DataFrame, channels: DataFrame,
                        warehouse: daily_load.Warehouse, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Append what the repairs recover to the stored fact, and return these rows with their feed_date.

    These are the repaired lines that now pass and, for days that were halted and now stay under the
    limit, all their accepted lines. They leave the quarantine, and the audit follows. Days that
    stay halted keep everything as it is. A second run adds nothing.
    """
    spark = raw.sparkSession
    dims = Dimensions.prepare(properties, channels)
    written = read_quarantine(spark, warehouse.quarantine)
    checked = check_feed(repaired(written.withColumn("written", F.struct("*")).drop("reasons")), dims, rules, carry=("written",))
    path = warehouse.path("recovery/checked")
    checked.write.mode("overwrite").parquet(path)  # the quarantine is about to be replaced
    checked = spark.read.schema(checked.schema).parquet(path)

    left = {r["date"]: r["n"] for r in checked.filter(~is_accepted()).groupBy("date").agg(F.count(F.lit(1)).alias("n")).collect()}
    stored = {r["feed_date"]: r["count"] for r in daily_load.read_fact_days(spark, warehouse).groupBy("feed_date").count().collect()}
    audit, pending, reopened = [], [], []
    for day in spark.read.schema(AUDIT_SCHEMA).parquet(warehouse.audit).collect():
        total, bad = day["total_rows"], left.get(day["feed_date"], 0)
        if bad == day["bad_rows"] or bad / total > rules.reject_threshold:
            continue
        halted = day["outcome"] == "halted"
        held = stored.get(day["feed_date"], 0)
        if held == (0 if halted else day["good_rows"]) and held != total - bad:
            pending.append(day["feed_date"])
            reopened += [day["feed_date"]] * halted
        elif held != total - bad:
            raise UnexpectedFactRows(f"export day {day['feed_date']} holds {held} fact rows, not {total - bad}; load it again")
        audit.append(Row(feed_date=day["feed_date"], total_rows=total, good_rows=total - bad, bad_rows=bad,
                         bad_ratio=bad / total, outcome="loaded"))

    parts = [checked.filter(is_accepted() & F.col("date").isin(pending)).drop("written")]
    if reopened:
        parts.append(check_feed(raw.filter(F.col("date").isin(reopened)), dims, rules).filter(is_accepted()))
    path = warehouse.path("recovery/added")
    added = to_fact(reduce(DataFrame.unionByName, parts), rules)
    added.write.mode("overwrite").parquet(path)
    added = spark.read.schema(added.schema).parquet(path)
    if pending:
        added.write.mode("append").partitionBy("feed_date").parquet(warehouse.fact)
    if audit:
        days = [r["feed_date"] for r in audit]
        still = checked.filter(~is_accepted() & F.col("date").isin(days)).select("written.*")
        daily_load.write_quarantine(still, warehouse.quarantine)
        daily_load.clear_quarantine(spark, warehouse.quarantine, [r["feed_date"] for r in audit if not r["bad_rows"]])
        daily_load.replace_audit(spark.createDataFrame(audit, AUDIT_SCHEMA), warehouse.audit)
    return added.select("feed_date", *FACT_COLUMNS)
