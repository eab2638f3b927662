"""Turning the at-least-once stream of file landing notices into one arrival per file.

Notices are aggregated per file in a streaming aggregation whose state holds
one row per file (earliest landing, notice count), so repeated notices of a
file collapse however far apart they arrive. After every micro-batch the
full per-file result is written as a new snapshot keyed by the batch id.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOTICE_SCHEMA = T.StructType([
    T.StructField("notice_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("feed_date", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])


def arrivals(notices: DataFrame) -> DataFrame:
    """One row per file: its day and key, first landing, notice count and days late.

    days_late counts calendar days from the day after the export day to the
    day the file first landed (0 when it landed on the next day).
    """
    per_file = notices.groupBy("file_name").agg(
        F.min("feed_date").alias("feed_date"),
        F.min("object_key").alias("object_key"),
        F.min("landed_at").alias("first_landed_at"),
        F.count(F.lit(1)).alias("notices"))
    expected = F.date_add(F.try_to_date(F.col("feed_date"), "yyyyMMdd"), 1)
    return per_file.select(
        "file_name", "feed_date", "object_key", "first_landed_at", "notices",
        F.datediff(F.to_date("first_landed_at"), expected).alias("days_late"))


def notice_stream(spark: SparkSession, root: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(NOTICE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(root))


def run_dedupe(spark: SparkSession, notices_root: str, out_root: str,
               checkpoint: str | None = None) -> DataFrame:
    """Process every notice landed so far and return the current arrivals table."""
    checkpoint = checkpoint or posixpath.join(out_root.rstrip("/"), "_checkpoint")
    snapshots = posixpath.join(out_root.rstrip("/"), "arrivals")

    def write_snapshot(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(posixpath.join(snapshots, f"batch={batch_id}"))

    query = (arrivals(notice_stream(spark, notices_root)).writeStream
             .outputMode("complete")
             .foreachBatch(write_snapshot)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_arrivals(spark, out_root)


def read_arrivals(spark: SparkSession, out_root: str) -> DataFrame:
    path = posixpath.join(out_root.rstrip("/"), "arrivals")
    ids = spark.read.parquet(path).select("batch").distinct().collect()
    newest = max(int(r["batch"]) for r in ids)
    return (spark.read.parquet(posixpath.join(path, f"batch={newest}"))
            .select("file_name", "feed_date", "object_key", "first_landed_at",
                    F.col("notices").cast("bigint"), F.col("days_late").cast("int")))
