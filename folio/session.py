"""A SparkSession configured for this library's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  scratch: str | None = None, app_name: str = "folio") -> SparkSession:
    """A local session for tests and single-machine runs.

    Adaptive execution re-plans joins and coalesces partitions at run time;
    the UI stays off. `scratch` becomes the checkpoint and warehouse folder
    when given.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if scratch:
        builder = (builder.config("spark.checkpoint.dir", f"{scratch}/checkpoints")
                   .config("spark.sql.warehouse.dir", f"{scratch}/warehouse"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
