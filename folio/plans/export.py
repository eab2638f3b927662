"""Jobs that publish tables derived from the fact: a day-partitioned export,
the dashboard datasets, and the latest-booking table merged day by day."""

from __future__ import annotations

import math
import posixpath
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.plans import daily_load
from folio.plans.latest_store import LatestStore
from folio.reports import events
from folio.schemas import FACT_SCHEMA
from folio.sources.tables import read_inputs

# Dashboard datasets and the report computing each, in refresh order.
DASHBOARD_REPORTS = {
    "fact_row_count": events.fact_row_count,
    "status_breakdown": events.status_breakdown,
    "confirmed_kpis": events.confirmed_kpis,
    "cancellation_rate": events.cancellation_rate,
    "daily_bookings": events.daily_bookings,
    "daily_revenue": events.daily_revenue,
    "top_cities": events.top_cities,
    "channel_mix": events.channel_mix,
    "channel_cancellation_rate": events.channel_cancellation_rate,
    "property_class_revenue": events.property_class_revenue,
    "stay_length_by_room_type": events.stay_length_by_room_type,
    "lead_time_buckets": events.lead_time_buckets,
    "payment_method_share": events.payment_method_share,
    "repeated_bookings": events.repeated_bookings,
    "chain_concentration": events.chain_concentration,
    "stay_length_distribution": events.stay_length_distribution,
}

MANIFEST_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("version", T.LongType()),
])


# Rows that one task of the export sorts, about 300 MB in memory.
SORTED_ROWS = 250_000


def write_partitioned_fact(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by booking day, rows in each file ordered by time.

    Range partitioning on (day, time) lets one busy day spread over several
    tasks instead of one; NULL timestamps get their own partition. There are more
    ranges for more rows, so that tasks can sort theirs in memory. The write
    replaces whatever the path held. Returns the table as read back.
    """
    ranges = math.ceil(fact.count() / SORTED_ROWS)
    enough = ranges <= int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [f.name for f in FACT_SCHEMA.fields]
    out = (fact.select(*cols, F.to_date("booking_timestamp").alias("booking_date"))
           .repartitionByRange(*([] if enough else [ranges]), "booking_date", "booking_timestamp")
           .sortWithinPartitions("booking_date", "booking_timestamp"))
    out.write.mode("overwrite").partitionBy("booking_date").parquet(path)
    schema = T.StructType(FACT_SCHEMA.fields + [T.StructField("booking_date", T.DateType())])
    return fact.sparkSession.read.schema(schema).parquet(path)


def refresh_datasets(fact: DataFrame, root: str, parallelism: int = 4) -> DataFrame:
    """Recompute every dashboard dataset into a new version folder, then publish
    its manifest. Readers follow the newest manifest, so a refresh that fails
    midway leaves the previous version readable and whole."""
    spark = fact.sparkSession
    version = int(time.time() * 1000)
    version_dir = posixpath.join(root, f"version={version}")

    def write(name: str) -> tuple:
        path = posixpath.join(version_dir, name)
        DASHBOARD_REPORTS[name](fact).write.mode("overwrite").parquet(path)
        return (name, spark.read.parquet(path).count(), version)

    # The datasets are independent jobs over the same fact; a few run at once.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(write, DASHBOARD_REPORTS))
    manifest = spark.createDataFrame(counts, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").parquet(
        posixpath.join(root, "manifests", f"published={version}"))
    return manifest.select("dataset", "row_count")


def read_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest published version of one dashboard dataset."""
    manifests = spark.read.parquet(posixpath.join(root, "manifests"))
    version = manifests.agg(F.max("version")).first()[0]
    return spark.read.parquet(posixpath.join(root, f"version={version}", name))


def merge_latest_daily(spark: SparkSession, warehouse: daily_load.Warehouse,
                       days: list[str]) -> DataFrame:
    """Merge each loaded export day of the stored fact into the latest-booking table,
    one day at a time in ascending order, and return the table. Days that it
    holds from earlier runs and that aren't given lose their rows."""
    store = LatestStore(spark, warehouse.path("latest_booking_daily"))
    fact = daily_load.read_fact_days(spark, warehouse)
    for day in sorted({int(day) for day in days}.union(store.batches())):
        store.merge(day, fact.filter(F.col("feed_date") == str(day)) if str(day) in days else fact.limit(0))
    return store.read()


# Named jobs over a folder of input tables ---------------------------------------

def _warehouse(spark, job, folder):
    from folio.jobs import warehouse_for

    return warehouse_for(spark, job, folder)


def partitioned_fact_export(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the fact, then export it partitioned by booking day."""
    raw, properties, channels = read_inputs(spark, folder)
    wh = _warehouse(spark, "partitioned_export", folder)
    fact = daily_load.backfill(raw, properties, channels, wh)
    return write_partitioned_fact(fact, wh.path("fact_by_booking_day"))


def refresh_dashboard_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the fact, then rewrite all dashboard datasets from the stored fact."""
    raw, properties, channels = read_inputs(spark, folder)
    wh = _warehouse(spark, "dashboard", folder)
    fact = daily_load.backfill(raw, properties, channels, wh)
    return refresh_datasets(fact, wh.path("datasets"))


def merge_latest_booking_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill, then build the latest-booking table by merging one day at a time."""
    raw, properties, channels = read_inputs(spark, folder)
    wh = _warehouse(spark, "latest_daily", folder)
    load = daily_load.load_days(raw, properties, channels, wh, whole=True)
    return merge_latest_daily(spark, wh, load.loaded_batches)
