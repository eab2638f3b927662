"""Fingerprints of documents by their Lempel-Ziv phrases.

A text is parsed as LZ78 compression would: each phrase is the shortest run of
symbols that is no phrase yet. Texts that would compress well together share
phrases. The fingerprint holds the smallest hashes of the phrase set, from which
the share of common phrases of two texts is estimated; for texts of fewer
phrases than that it is exact. Symbols are words, long ones in parts.

Null and empty texts have an empty fingerprint, alike only with another one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from folio.llm.words import SPACED, chunks, split_words, unpacked

HASHES = 64
MOST_RANGES = 5000
_SYMBOLS = re.compile(r"\w{1,8}|[^\w\s]")


def fingerprint(text: str) -> np.ndarray:
    """The smallest hashes of the text's phrases, in order."""
    phrases, phrase = set(), ""
    for symbol in _SYMBOLS.findall(text):
        phrase += symbol
        if phrase in phrases:
            phrase += "\x01"
        else:
            phrases.add(phrase)
            phrase = ""
    hashes = np.unique(split_words([p.encode() for p in phrases], SPACED).hashes >> np.uint64(32)).astype(">u4")
    return hashes[:HASHES]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two fingerprints' texts have in common, 0 to 1."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both, n = np.unique(np.concatenate([a, b]), return_counts=True)
    return float((n[:HASHES] == 2).mean())


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint, held against that of the next document and of an edited text.

    The next document is the one with the next smaller doc_id (after the smallest: the largest). The
    edited text has the document's last third replaced by the beginning of the next one. Gives doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. Null doc_ids
    count as the smallest. Rows that share a doc_id follow one another in the order of their texts' hashes.

    Documents are dealt out by ranges of doc_id. The largest id of each range also goes to the range
    above, where it follows the last document.
    """
    spark = documents.sparkSession
    id_type = documents.schema["doc_id"].dataType.simpleString()
    documents = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
                                 "doc_id", F.xxhash64("text").alias("tie"), "text")
    ranges = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MOST_RANGES)
    shares = [(i + 1) / ranges for i in range(ranges)]
    tops = np.unique(documents.agg(F.percentile_approx("doc", shares, 10 * MOST_RANGES)).first()[0] or [0])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = zstandard.ZstdCompressor(1)
        for batch in batches:
            for rows, texts in chunks(batch):
                doc = rows.column("doc").to_numpy()
                home = np.searchsorted(tops, doc)
                guests = np.flatnonzero(tops[home] == doc)
                rows = rows.drop_columns("text").append_column("packed", pa.array([tool.compress(t) for t in texts], pa.binary()))
                for guest, part, own in ((False, home, rows), (True, (home[guests] + 1) % len(tops), rows.take(pa.array(guests)))):
                    yield own.append_column("part", pa.array(part, pa.int32())).append_column("guest", pa.array(np.full(len(part), guest)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        last = None
        for rows, texts in unpacked(batches):
            out = []
            for part, guest, doc_id, text in zip(*(rows.column(c).to_pylist() for c in ("part", "guest", "doc_id")), texts):
                text = text.decode()
                if guest and (last is None or last[0] != part):
                    continue  # the first guest has been used, or the range has no documents of its own
                own = fingerprint(text)
                if last is not None and last[0] == part:
                    _, before_id, before, print_ = last
                    cut = len(before) // 3
                    edited = before[:len(before) - cut] + text[:cut]
                    edited_print = fingerprint(edited)
                    out.append((before_id, len(before), hashlib.sha256(edited.encode()).hexdigest(), print_.tobytes().hex(),
                                edited_print.tobytes().hex(), likeness(print_, edited_print), likeness(print_, own)))
                last = None if guest else (part, doc_id, text, own)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [
                    rows.column("doc_id").type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2])], names)

    return (documents.mapInArrow(deal, f"doc long, doc_id {id_type}, tie long, packed binary, part int, guest boolean")
            .repartitionById(len(tops), "part").sortWithinPartitions("part", "guest", F.desc("doc"), "tie")
            .mapInArrow(compare, f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprints of every document of the folder's table."""
    return edited_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
