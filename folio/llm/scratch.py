"""Folders that the driver and all executors share, for tables that cut a job's lineage."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path under the session's checkpoint folder, or under its warehouse if it has none."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{uuid4()}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table as written to a shared folder: later jobs read it even if executors are lost."""
    path = shared_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
