"""Write pages as WARC archives that store each payload once, and read them back.

Equal payloads are found by their digests alone. The page with the
smallest id of those keeps its payload as a response; the others become revisit
records that refer to it and name its digest and size. Archives are WARC 1.1 files
under gzip, which Spark's own writer puts into any store that it can reach.

A null html is an empty payload. A null page_id is written without an id and
sorts last. Rows that repeat a response's page_id are responses too. An empty
table gives archives without records.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from folio.llm.scratch import shared_folder, stored

RECORDS_PER_FILE = 5000
SHARES = 32
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n\r\n"


def payload_digest(text: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32."""
    digits = F.sha1(F.encode(text, "UTF-8"))
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of pages (page_id, url, html) to a new folder."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", payload_digest(F.col("html")))
    copies = (pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")))
    # Very many pages may have one payload, so that they are dealt over shares.
    pages = pages.withColumn("share", F.pmod(F.xxhash64("page_id", "url"), F.lit(SHARES)).cast("int"))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    size = F.octet_length("html").cast("string")
    page = lambda id_: F.concat(F.lit("<urn:page:"), F.coalesce(id_.cast("string"), F.lit("")), F.lit(">"))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(_END),
                     F.when(revisit, "").otherwise(F.col("html")))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), page(F.col("page_id"))), F.concat(F.lit("WARC-Date: "), now),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), page(F.col("first")))),
        F.when(revisit, F.lit(f"WARC-Profile: {IDENTICAL}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")))
    (pages.join(copies, ["digest", "share"], "left").withColumn("block", block)
     .select(F.concat(header, F.lit(_END), F.col("block")).alias("record"))
     .write.option("lineSep", _END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip"))


def _fields(file: BinaryIO) -> dict[str, str]:
    """Header fields up to the next empty line; none at the file's end."""
    fields = {}
    while line := file.readline().strip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        fields[name.lower()] = value
    return fields


def _records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and payload of each record."""
    while header := _fields(archive):
        end = archive.tell() + int(header["content-length"])
        _fields(archive)  # of HTTP
        yield header, archive.read(end - archive.tell())
        archive.read(len(_END))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder: page_id, url, record_type, refers_to, payload_digest, payload_bytes, html.

    html is null for revisits. Their digest and size are those of the response that they refer to,
    and null if it is missing or its payload is not the one that the revisit names.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "html", "named_digest"]
        types = [pa.int64(), *[pa.string()] * 2, pa.int64(), *[pa.string()] * 2]
        number = lambda header, name: int(m[0]) if (m := re.search(r"-?\d+", header.get(name, ""))) else None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for header, payload in _records(gzip.open(pa.BufferReader(archive.as_buffer()))):
                    kind = header["warc-type"]
                    rows.append((number(header, "warc-record-id"), header.get("warc-target-uri"), kind, number(header, "warc-refers-to"),
                                 payload.decode() if kind == "response" else None,
                                 header["warc-payload-digest"].removeprefix("sha1:")))
                    if len(rows) == 500:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    records = (spark.read.format("binaryFile").load(path).select("content")
               .mapInArrow(parse, "page_id long, url string, record_type string, refers_to long, html string, named_digest string")
               .withColumns({"payload_digest": F.coalesce(payload_digest(F.col("html")), "named_digest"),
                             "payload_bytes": F.octet_length("html").cast("long")}).drop("named_digest"))
    return records.where("record_type = 'response'").unionByName(_resolved(stored(records.drop("html"), "records")))


def _resolved(records: DataFrame) -> DataFrame:
    """The revisits among records without html, with digest and size of their responses."""
    revisits = records.where("record_type != 'response'").drop("payload_bytes").withColumnRenamed("payload_digest", "named")
    responses = (records.where("record_type = 'response'")
                 .select(F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("named"), "payload_bytes"))
    # Very many revisits may refer to one response, so that each response that any refer to is there for SHARES shares of them.
    found = (revisits.select("refers_to", "named").distinct().join(responses, ["refers_to", "named"]).distinct()
             .select("*", F.col("named").alias("payload_digest"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")))
    return (revisits.withColumn("share", F.pmod(F.xxhash64("page_id", "url"), F.lit(SHARES)).cast("int"))
            .join(found, ["refers_to", "named", "share"], "left").drop("named", "share")
            .withColumn("html", F.lit(None).cast("string")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the folder's table, as found in archives written from it to the session's shared folder."""
    path = shared_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
