"""Draw documents that resemble a target collection, by importance resampling.

Each text is split into words, and its runs of up to LONGEST_RUN words fall into
buckets by their checksum. A bucket's gain says how much more common it is in the
target than in the documents. A document's weight is the sum of its features' gains;
noise that depends on its id alone turns the highest weights into a random draw.

Texts are split once: the buckets of each document's features are stored, and both the
counts and the weights are read from there. Only one count for each bucket reaches the driver.

Null and empty texts have no features and weight 0. Repeated rows are drawn on their own.
An empty table gives no rows, and an empty target the same gains as one that holds nothing.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from folio.llm.scratch import stored
from folio.llm.words import chunks

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
CACHED_FEATURES = 400_000

#: Letters and digits; every character beyond ASCII belongs to a word. Texts are in lower case by then.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class FeatureBuckets(dict):
    """The bucket of each feature, kept for later texts."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: str) -> int:
        bucket = zlib.crc32(feature.encode()) % self.buckets
        if len(self) < CACHED_FEATURES:
            self[feature] = bucket
        return bucket


def word_runs(words: list[str], longest: int) -> Iterator[str]:
    """All runs of 1 to longest words, joined by one space."""
    yield from words
    if longest > 1:
        line = " ".join(words)
        stops = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
        starts = [0, *(stop + 1 for stop in stops)]
        for more in range(1, longest):
            yield from (line[start:stop] for start, stop in zip(starts, stops[more:]))


def feature_buckets(texts: DataFrame, buckets: int = BUCKETS, longest_run: int = LONGEST_RUN) -> DataFrame:
    """The columns of texts, and instead of text n_words, n_features and features: each one's bucket, as little-endian integers."""
    kind = _kind(buckets)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, words_of = FeatureBuckets(buckets), Split(Regex(WORD), "removed", invert=True)
        for batch in batches:
            for rows, parts in chunks(batch):
                words = [[word for word, _ in words_of.pre_tokenize_str(t.lower().decode())] for t in parts]  # bytes.lower changes A-Z only
                features = [np.fromiter(map(known.__getitem__, word_runs(w, longest_run)), kind) for w in words]
                out = rows.drop_columns(["text"])
                for name, column in (("n_words", pa.array(map(len, words), pa.int64())), ("n_features", pa.array(map(len, features), pa.int64())),
                                     ("features", pa.array([f.tobytes() for f in features], pa.binary()))):
                    out = out.append_column(name, column)
                yield out

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text"]
    return texts.select(*[c for c in texts.columns if c != "text"], "text").mapInArrow(
        split, ", ".join([*fields, "n_words long, n_features long, features binary"]))


def _kind(buckets: int) -> np.dtype:
    return np.min_scalar_type(buckets - 1).newbyteorder("<")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features fall into each bucket, over all rows."""
    kind = _kind(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column("features"):
                total += np.bincount(np.frombuffer(row.as_buffer(), kind), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, with one more feature in every bucket of both."""
    of_documents, of_target = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((int(t) + 1) * of_documents / ((int(s) + 1) * of_target)))
                     for s, t in zip(documents, target)], np.int64)


def _weighed(features: DataFrame, gains: np.ndarray) -> DataFrame:
    kind, table = _kind(len(gains)), features.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(table.value[np.frombuffer(row.as_buffer(), kind)].sum()) for row in batch.column("features")]
            yield batch.drop_columns(["features"]).append_column("weight", pa.array(weights, pa.int64()))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in features.schema if f.name != "features"]
    return features.mapInArrow(weigh, ", ".join([*fields, "weight long"]))


def _with_places(table: DataFrame, order: list) -> DataFrame:
    """The table with place, each row's number in that order from 1 on.

    Rows are sorted in ranges; one number for each range tells how many rows lie before it.
    """
    sorted_ = stored(table.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "sorted")
    range_ = F.shiftright("_at", 33).alias("_range")
    before = F.coalesce(F.sum("n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sorted_.groupBy(range_).agg(F.count("*").alias("n")).select("_range", before.alias("_before"))
    return (sorted_.withColumn("_range", range_).join(F.broadcast(starts), "_range")
            .withColumn("place", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).drop("_at", "_range", "_before"))


def resampled(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, buckets: int = BUCKETS,
              longest_run: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank for each row of documents (doc_id, text); target has a column text.

    Of the documents of at least so many words, the given percentage with the highest scores is drawn,
    rounded down; of equal scores, the smaller doc_id. rank counts them from 1 on and is null for all others.
    """
    features = stored(feature_buckets(documents.select("doc_id", "text"), buckets, longest_run), "features")
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(feature_buckets(target.select("text"), buckets, longest_run), buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = stored(_weighed(features, gains).select(
        "doc_id", "n_features", "weight", (F.col("weight") + F.floor(-1000 * F.ln(-F.ln(chance)))).alias("score"),
        (F.col("n_words") >= least_words).alias("_able"), F.monotonically_increasing_id().alias("_row")), "scored")
    drawn = scored.where("_able").count() * percent // 100
    placed = _with_places(scored, [F.desc("_able"), F.desc("score"), F.asc("doc_id"), F.asc("_row")])
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents, with the draw of those most like its benchmark texts."""
    return resampled(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
