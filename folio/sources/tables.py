"""Reading the input tables and reading/writing the job's own tables.

Inputs are Parquet tables named after their content in one folder
(`<folder>/booking_feed.parquet`, ...). The job's outputs live under a
warehouse root the caller passes in; by default it is the session's
`spark.sql.warehouse.dir`, so on a cluster everything lands in shared
storage, never on a machine-local folder.
"""

from __future__ import annotations

import csv
import posixpath
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.schemas import CHANNELS_SCHEMA, FEED_COLUMNS, FEED_SCHEMA, PROPERTIES_SCHEMA


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_feed_table(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed as all-text columns, bound by name and in feed order."""
    raw = read_table(spark, folder, "booking_feed")
    return raw.select(*[F.col(c).cast("string").alias(c) for c in FEED_COLUMNS])


def read_properties(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "properties_dim")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PROPERTIES_SCHEMA.fields])


def read_channels(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "booking_channels_dim")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CHANNELS_SCHEMA.fields])


def read_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_feed_table(spark, folder), read_properties(spark, folder), read_channels(spark, folder)


# Quotes inside a quoted field are doubled; an empty quoted field is empty text,
# an empty unquoted one NULL: the parser puts the null value there, which must
# then differ from empty text.
CSV_READ_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": ""}


class MissingColumns(ValueError):
    """A landed file's header lacks columns of the feed."""


def landed_file_name() -> Column:
    """The export file a row came from: the value of a `file_name=<name>/` folder
    when files were written into one, else the file's own base name."""
    from_folder = F.regexp_extract(F.col("_metadata.file_path"), r"file_name=([^/]+)/[^/]*$", 1)
    return F.when(from_folder != F.lit(""), from_folder).otherwise(F.col("_metadata.file_name"))


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in a CSV file's first line; the rest of the file isn't read."""
    jvm = spark._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark._jsc.hadoopConfiguration()).open(file)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([line or ""]), ()))


def landed_days(spark: SparkSession, root: str) -> list[str]:
    """The export days that have a folder `root/date=yyyyMMdd/`, in order; the folders aren't opened."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    names = [entry.getPath().getName() for entry in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    return sorted(name.removeprefix("date=") for name in names if name.startswith("date="))


def read_feed_csv(spark: SparkSession, root: str, dates: list[str] | None = None) -> DataFrame:
    """The landed export files under `root/date=yyyyMMdd/`, all columns as text.

    Columns are taken by the names in each file's header, whatever their order, and further
    ones are left out. Line breaks in quoted text stay as they are, but for CRLF in files whose
    lines end in CRLF, which becomes LF. A header that lacks a column raises MissingColumns before any
    row is read. `date` comes from the folder and `file_name` from the file. With
    `dates`, only those days' folders are listed and read.
    """
    from folio.schemas import FEED_FILE_COLUMNS

    paths = [posixpath.join(root.rstrip("/"), f"date={d}") for d in dates] if dates is not None else [root]
    files = [] if not paths else [r["path"] for r in spark.read.format("binaryFile").option("recursiveFileLookup", True)
                                  .option("pathGlobFilter", "*.csv").load(paths).select("path").collect()]
    with ThreadPoolExecutor(16) as pool:
        headers = dict(zip(files, pool.map(lambda path: _header(spark, path), files)))
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path, header in headers.items():
        if not header:
            continue  # an empty file
        if missing := [c for c in FEED_FILE_COLUMNS if c not in header]:
            raise MissingColumns(f"{path}: the header lacks {', '.join(missing)}")
        by_header.setdefault(header, []).append(path)
    if not by_header:
        return spark.createDataFrame([], FEED_SCHEMA)
    path = F.col("_metadata.file_path")
    groups = [
        spark.read.schema(", ".join(f"`{c}` string" for c in header))
        .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST").option("multiLine", True)
        .options(**CSV_READ_OPTIONS).csv(group)
        .select(*[F.col(f"`{c}`") for c in FEED_FILE_COLUMNS],
                F.regexp_extract(path, r"/date=([^/]+)/", 1).alias("date"), landed_file_name().alias("file_name"))
        for header, group in by_header.items()]
    return reduce(DataFrame.unionByName, groups).select(*FEED_COLUMNS)


# Partitions that a task writes side by side; a task that meets more sorts the rest of its rows.
OPEN_PARTITIONS = 100
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Within this, partitioned writes keep a file open for each partition of a task.

    Otherwise each task sorts its whole rows by partition first, which takes memory (or disk)
    for all of them at once. An export spans few days, so the open files stay few.
    """
    before = spark.conf.get(_WRITERS)
    spark.conf.set(_WRITERS, max(OPEN_PARTITIONS, int(before)))
    try:
        yield
    finally:
        spark.conf.set(_WRITERS, before)


_SAFE = re.compile(r"[^A-Za-z0-9_.-]+")


def default_warehouse(spark: SparkSession, job: str) -> str:
    """A folder for a job's tables under the session's warehouse directory."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return posixpath.join(base.rstrip("/"), "folio", _SAFE.sub("_", job))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder for lineage cuts.

    Uses the folder the session names (`spark.checkpoint.dir`); only when it
    names none is one set under the warehouse directory, which is shared
    storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or posixpath.join(
        spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), "folio", "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


__all__ = ["FEED_SCHEMA", "read_table", "read_feed_table", "read_properties", "read_channels",
           "read_inputs", "landed_days", "read_feed_csv", "default_warehouse", "ensure_checkpoint_dir", "open_partitions", "table_path"]
