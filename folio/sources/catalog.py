"""The star schema as catalog tables: two dimensions and the partitioned fact.

Text columns are declared with their widths (VARCHAR(n)), so an insert of a
longer value fails the statement instead of being cut. Every statement is
IF NOT EXISTS, so setting up again is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.schemas import (
    CHANNEL_WIDTHS,
    CHANNELS_SCHEMA,
    FACT_SCHEMA,
    FACT_WIDTHS,
    PROPERTIES_SCHEMA,
    PROPERTY_WIDTHS,
    ddl,
)
from folio.sources.tables import open_partitions

PROPERTIES_TABLE = "properties_dim"
CHANNELS_TABLE = "booking_channels_dim"
FACT_TABLE = "daily_bookings_fact"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_star_schema(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database, both dimension tables and the fact table if missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(database + '.' + PROPERTIES_TABLE)} "
              f"({ddl(PROPERTIES_SCHEMA, PROPERTY_WIDTHS)}) USING parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(database + '.' + CHANNELS_TABLE)} "
              f"({ddl(CHANNELS_SCHEMA, CHANNEL_WIDTHS)}) USING parquet")
    ensure_fact_table(spark, f"{database}.{FACT_TABLE}")


def ensure_fact_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the fact table, partitioned by export day, if it does not exist.

    With a location the table is external: registering it again in a new
    session finds the days already stored there.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} "
              f"({ddl(FACT_SCHEMA, FACT_WIDTHS)}, `feed_date` STRING) "
              f"USING parquet PARTITIONED BY (feed_date){where}")
    if location:
        try:
            spark.sql(f"MSCK REPAIR TABLE {_quote(table)}")
        except Exception as exc:  # a new location holds no days yet
            if "does not exist" not in str(exc) and "PATH_NOT_FOUND" not in str(exc):
                raise


def insert_fact_days(fact_days: DataFrame, table: str) -> None:
    """Replace the export days present in `fact_days` (fact columns + feed_date).

    Widths are checked by the table on insert: a day with an over-long value
    fails the statement and the table keeps its previous rows for that day.
    """
    ordered = fact_days.select(*[F.col(f.name) for f in FACT_SCHEMA.fields], F.col("feed_date"))
    spark = fact_days.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        with open_partitions(spark):
            ordered.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def insert_dimension(dim: DataFrame, table: str) -> None:
    """Replace a dimension table's rows (columns in table order)."""
    dim.write.insertInto(table, overwrite=True)


def scan_fact(spark: SparkSession, table: str) -> DataFrame:
    """The fact table's 22 columns, as every report reads it."""
    return spark.table(table).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])
