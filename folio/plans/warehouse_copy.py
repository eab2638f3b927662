"""Copying loaded fact days into the reporting warehouse table.

The target table declares the fact's column widths and types, so it is the
table itself that refuses a value that does not fit. Days are checked first:
a day holding any over-long value is left out whole and reported, the other
days are written in one statement that replaces exactly those days, so a
day copied again replaces its earlier copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.operators.quality import oversized_values
from folio.schemas import FACT_WIDTHS
from folio.sources import catalog

COPY_REPORT_SCHEMA = T.StructType([
    T.StructField("feed_date", T.StringType()),
    T.StructField("copied", T.BooleanType()),
    T.StructField("problem", T.StringType()),
])


def copy_fact_days(spark: SparkSession, fact_days: DataFrame, table: str,
                   location: str | None = None) -> DataFrame:
    """Copy the days in `fact_days` (fact columns plus feed_date) into `table`.

    Returns one row per day: whether it was copied and, if not, why.
    """
    catalog.ensure_fact_table(spark, table, location)
    problems = (oversized_values(fact_days, FACT_WIDTHS)
                .groupBy("feed_date").agg(F.concat_ws(", ", F.sort_array(F.collect_set(
                    F.concat(F.col("column_name"), F.lit(" longer than declared"))))).alias("problem"))
                .collect())
    refused = {r["feed_date"]: r["problem"] for r in problems}
    days = [r["feed_date"] for r in fact_days.select("feed_date").distinct().collect()]
    accepted = sorted(d for d in days if d not in refused)
    if accepted:
        catalog.insert_fact_days(fact_days.filter(F.col("feed_date").isin(accepted)), table)
    rows = [(d, d not in refused, refused.get(d)) for d in sorted(days)]
    return spark.createDataFrame(rows, COPY_REPORT_SCHEMA)
