"""Find benchmark passages in training documents by winnowed word n-grams.

Of every span of words, only its smallest n-gram hash is kept (winnowing). Equal spans
keep equal n-grams at the same place, so every shared span of the full length is found.
The kept n-grams of documents and benchmark are joined, each with the words around it
that a span could reach. Each match is extended both ways as far as the words agree, and
counts if it is as long as a span.

Documents send only n-grams that may belong to a benchmark: a bit table of fixed size
tells, whatever the benchmark's size. Those without any don't enter the join.

Null and empty texts have no words and are clean. Repeated rows give one result
row each. Benchmark items without words, or without an id, name no document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from folio.llm.scratch import stored
from folio.llm.words import ALPHANUMERIC, Words, chunks, sliding_min, split_words

SPAN_WORDS = 13
GRAM_WORDS = 5
FILTER_BITS = 22


def _kept_grams(words: Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the n-grams that are the smallest of some span of so many words within one text."""
    grams = words.grams(min(GRAM_WORDS, span))
    width = span - min(GRAM_WORDS, span) + 1
    least = np.where(np.arange(len(grams)) + span <= words.ends(), sliding_min(grams, width), np.uint64(0))
    # No n-gram is smaller than the least one of a span that it lies in; it is kept where it equals the greatest of these.
    kept = np.flatnonzero((~sliding_min(~least[::-1], width)[::-1] == grams) & (grams != 0))
    return kept, grams[kept]


def _around(words: Words, at: np.ndarray, span: int, outside: int) -> pa.Array:
    """The words that spans with the n-grams at these places may reach, as hashes; outside stands for those beyond the text."""
    reach = span - min(GRAM_WORDS, span)
    places = at[:, None] + np.arange(-reach, span)
    of = words.text_of_word()[at]
    inside = (places >= words.firsts[of][:, None]) & (places < words.firsts[of + 1][:, None])
    hashes = np.where(inside, words.hashes[np.clip(places, 0, max(0, len(words.hashes) - 1))], np.uint64(outside))
    return pa.array([row.tobytes() for row in hashes], pa.binary())


def benchmark_grams(benchmark: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """The items' kept n-grams: length of their span in words, hash, the words around and the ids of the items.

    An item of fewer words than a span is one span of its own length.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(batch):
                words = split_words(texts, ALPHANUMERIC)
                lengths = np.minimum(np.diff(words.firsts), span_words)
                for span in np.unique(lengths[lengths > 0]):
                    at, hashes = _kept_grams(words, int(span))
                    of = words.text_of_word()[at]
                    own = lengths[of] == span
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("item").take(pa.array(of[own])), pa.array(np.full(own.sum(), span, np.int32)),
                         pa.array(hashes[own].view(np.int64)), _around(words, at[own], int(span), 1)], ["item", "span", "hash", "item_words"])

    found = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").mapInArrow(
        grams, "item string, span int, hash long, item_words binary")
    return found.groupBy("span", "hash", "item_words").agg(F.collect_set("item").alias("items"))


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend joined n-grams to all words that agree; gives the stretches that are at least one span long."""
    for batch in batches:
        spans = batch.column("span").to_numpy()
        for span in np.unique(spans):
            some = np.flatnonzero(spans == span)
            rows, gram = batch.take(pa.array(some)), min(GRAM_WORDS, int(span))
            document, item = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint64).reshape(len(some), -1) for c in ("words", "item_words"))
            agree, reach = document == item, int(span) - gram
            before = np.cumprod(agree[:, :reach][:, ::-1], axis=1).sum(axis=1)
            after = np.cumprod(agree[:, reach:], axis=1).sum(axis=1)
            at, hit = rows.column("at").to_numpy(), before + after >= span
            found = rows.filter(pa.array(hit))
            yield pa.RecordBatch.from_arrays([found.column("row"), found.column("items"), pa.array((at - before)[hit]), pa.array((at + after)[hit])],
                                             ["row", "items", "start", "stop"])


def contamination(documents: DataFrame, benchmark: DataFrame, span_words: int = SPAN_WORDS,
                  least_share: float = 0.05) -> DataFrame:
    """For each row of documents (doc_id, text): doc_id, n_words, n_hit, items, contaminated, text_key.

    n_hit counts the words inside a benchmark span, items holds the sorted ids of the items that have
    one there. A document is contaminated if n_hit is above 0 and at least least_share of its words.
    """
    grams = stored(benchmark_grams(benchmark, span_words), "benchmark")
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS).cast("int")
    known, lengths = np.zeros(1 << FILTER_BITS, bool), set()
    # The table's size bounds these rows, however large the benchmark is.
    for row in grams.select("span", slot.alias("slot")).distinct().toLocalIterator():
        lengths.add(row["span"])
        known[row["slot"]] = True
    table = documents.sparkSession.sparkContext.broadcast((np.packbits(known), sorted(lengths)))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, lengths = table.value
        known = np.unpackbits(bits).view(bool)
        for batch in batches:
            for rows, texts in chunks(batch):
                words = split_words(texts, ALPHANUMERIC)
                places, columns = [np.zeros(0, np.int64)], [[pa.array([], t)] for t in (pa.int32(), pa.int64(), pa.binary())]
                for span in lengths:
                    at, hashes = _kept_grams(words, span)
                    hit = known[hashes >> np.uint64(64 - FILTER_BITS)]
                    at = at[hit]
                    places.append(at)
                    for column, values in zip(columns, (pa.array(np.full(len(at), span, np.int32)), pa.array(hashes[hit].view(np.int64)), _around(words, at, span, 2))):
                        column.append(values)
                at = np.concatenate(places)
                order = np.argsort(at, kind="stable")
                offsets = np.searchsorted(at[order], words.firsts).astype(np.int32)
                starts = at[order] - np.repeat(words.firsts[:-1], np.diff(offsets))
                structs = pa.StructArray.from_arrays(
                    [pa.array(starts), *(pa.concat_arrays(c).take(pa.array(order)) for c in columns)], ["at", "span", "hash", "words"])
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("row", "doc_id", "text_key")), pa.array(np.diff(words.firsts)),
                     pa.ListArray.from_arrays(pa.array(offsets), structs)],
                    ["row", "doc_id", "text_key", "n_words", "grams"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    scanned = stored(documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_key"), "text",
    ).mapInArrow(candidates, f"row long, doc_id {id_type}, text_key long, n_words long, "
                             "grams array<struct<at:long,span:int,hash:long,words:binary>>"), "scanned")
    hits = (scanned.select("row", F.explode("grams").alias("g")).select("row", "g.*").join(grams, ["span", "hash"])
            .mapInArrow(_extended, "row long, items array<string>, start long, stop long"))
    covered = F.aggregate(
        F.array_sort("stretches"), F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("n")),
        lambda a, x: F.struct(F.greatest(a.stop, x.stop).alias("stop"),
                              (a.n + F.greatest(F.lit(0), x.stop - F.greatest(a.stop, x.start))).alias("n")),
        lambda a: a.n)
    found = (hits.groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("stretches"), F.collect_set("items").alias("items"))
             .select("row", covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))
    return (scanned.select("row", "doc_id", "n_words", "text_key").join(found, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), "text_key")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= least_share * F.col("n_words"))))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder's table held against its benchmark table."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "items")
