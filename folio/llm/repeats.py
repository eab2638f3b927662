"""Remove passages that occur earlier in the corpus: seed and extend.

Every span of SPAN_WORDS words holds an anchor, its smallest n-gram hash, so equal
spans share an anchor at the same place. An anchor is judged with its
surroundings, the words of all spans that it can belong to:

1. Surroundings that occur earlier are repeated as a whole.
2. The first occurrence of surroundings can still share single spans with other
   surroundings of the same anchor, where a repeat begins or ends. Only there the
   spans themselves are compared.

An occurrence is never compared with all others, but with the first one in sort
order. Those that a task can already tell are repeated within its own texts don't
wait for the anchor's task, so that a passage in a third of all documents costs it
one row for each batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from folio.llm.words import SPACED, Words, chunks, compressed, mix, range_hashes, sliding_min, split_words, unpacked

SPAN_WORDS = 20
GRAM_WORDS = 6
BATCH_SEEDS = 1 << 18

SEEDS = "key long, span long, doc long, at long, known boolean"


def _anchors(words: Words, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram hashes, the smallest one in each span (0 where no span begins), and the anchors' places."""
    reach = span - GRAM_WORDS + 1
    grams = words.grams(GRAM_WORDS)
    smallest = sliding_min(grams, reach)
    smallest[np.arange(len(grams)) + span > words.ends()] = 0
    largest = ~sliding_min(~smallest[::-1], reach)[::-1]  # over the spans that begin up to reach - 1 words before
    return grams, smallest, np.flatnonzero(grams == largest)


def _seeds(key: np.ndarray, span: np.ndarray, doc: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Rows of SEEDS. Those with an earlier one of their span among them are known to be repeated, and go anywhere."""
    order = np.lexsort((at, doc, span))
    key, span, doc, at = key[order], span[order], doc[order], at[order]
    same = np.zeros(len(span), bool)
    same[1:] = (span[1:] == span[:-1])
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(span))))
    known = same & ((doc != doc[first]) | (at != at[first]))
    key = np.where(known, mix(doc.view(np.uint64) ^ mix(at.view(np.uint64))), key)
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(span.view(np.int64)), pa.array(doc), pa.array(at), pa.array(known)],
        ["key", "span", "doc", "at", "known"])


def _gathered(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part[0])
        if n >= BATCH_SEEDS:
            yield _seeds(*map(np.concatenate, zip(*held)))
            held, n = [], 0
    if n:
        yield _seeds(*map(np.concatenate, zip(*held)))


def _judged(seeds: DataFrame) -> DataFrame:
    """doc, at, repeated: true for all but the first occurrence of a span; false for a first one whose key has other spans."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = lambda doc, at, repeated: pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(at), pa.array(np.full(len(doc), repeated))], ["doc", "at", "repeated"])
        last = np.zeros((4, 0), np.int64)  # the first occurrence of the latest span
        before = np.zeros(0, np.int64)  # the key of the span before that
        for batch in batches:
            known = batch.column("known").to_numpy(zero_copy_only=False)
            rows = np.stack([batch.column(i).to_numpy() for i in range(4)])
            yield out(*rows[2:, known], True)
            rows = np.concatenate([last, rows[:, ~known]], axis=1)
            if not rows.shape[1]:
                continue
            new = np.ones(rows.shape[1], bool)
            new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            yield out(*rows[2:, (rows[2:] != rows[2:, first]).any(axis=0)], True)
            rows = rows[:, new]
            keys = np.concatenate([before, rows[0]])
            shared = np.zeros(len(keys) + 1, bool)
            shared[1:-1] = keys[1:] == keys[:-1]
            shared = (shared[1:] | shared[:-1])[len(before):]
            yield out(*rows[2:, :-1][:, shared[:-1]], False)
            before, last = (rows[0, -2:-1] if rows.shape[1] > 1 else before), rows[:, -1:]
        yield out(*last[2:, last[0] == before] if len(before) else last[2:, :0], False)

    return (seeds.repartition("key").sortWithinPartitions("key", "span", "doc", "at")
            .mapInArrow(judge, "doc long, at long, repeated boolean"))


def without_repeats(documents: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """doc_id, text, n_words and n_removed for each row of documents (doc_id, text).

    Words are what stands between ASCII white space. The text keeps, joined by single spaces, those
    that no repeated span covers: one of span_words words that also starts earlier, in a document of
    smaller doc_id or further up in the same one. Null doc_ids come first and count as one document;
    rows of one doc_id and text don't repeat each other. Null texts have no words.
    """
    reach = span_words - GRAM_WORDS + 1
    documents = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), "doc_id", "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                for rows, texts in chunks(batch):
                    words = split_words(texts, SPACED)
                    grams, _, at = _anchors(words, span_words)
                    of = words.text_of_word()[at]
                    start = np.maximum(at - reach + 1, words.firsts[of])
                    stop = np.minimum(at + span_words, words.firsts[of + 1])
                    around = mix(range_hashes(words.hashes, start, stop) + (at - start).astype(np.uint64))
                    yield grams[at], around, rows.column("doc").to_numpy()[of], at - words.firsts[of]
        return _gathered(found())

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for rows, texts in unpacked(batches):
                words = split_words(texts, SPACED)
                grams, smallest, _ = _anchors(words, span_words)
                whole = words.grams(span_words)
                places = rows.column("places")
                at = places.flatten().to_numpy() + np.repeat(words.firsts[:-1], places.value_lengths().to_numpy())
                starts = (at[:, None] - np.arange(reach)).ravel()
                starts = np.unique(starts[(starts >= 0) & (smallest[starts] == np.repeat(grams[at], reach))])
                of = words.text_of_word()[starts]
                yield whole[starts], whole[starts], rows.column("doc").to_numpy()[of], starts - words.firsts[of]
        return _gathered(found())

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in unpacked(batches):
            out = []
            for text, stretches in zip(texts, rows.column("stretches")):
                words = text.split()
                if stretches.is_valid:
                    turns = np.zeros(len(words) + 1, np.int64)
                    start, stop = (stretches.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(turns, np.maximum(start, 0), 1)
                    np.add.at(turns, np.minimum(stop, len(words)), -1)
                    kept = list(compress(words, (np.cumsum(turns) == 0).tolist()))
                else:
                    kept = words
                out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
            text, n, removed = zip(*out)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(text, pa.string()), pa.array(n, pa.int64()), pa.array(removed, pa.int64())],
                                             ["doc_id", "text", "n_words", "n_removed"])

    judged = _judged(documents.mapInArrow(anchors, SEEDS)).persist(StorageLevel.DISK_ONLY)
    edges = judged.where(~F.col("repeated")).groupBy("doc").agg(F.collect_set("at").alias("places"))
    single = _judged(compressed(documents, "doc").join(edges, "doc").mapInArrow(spans, SEEDS))
    stretch = lambda start, stop: F.struct(start.alias("start"), stop.alias("stop"))
    at = F.col("at")
    stretches = (judged.where("repeated").select("doc", stretch(at - (reach - 1), at + span_words).alias("s"))
                 .union(single.where("repeated").select("doc", stretch(at, at + span_words)))
                 .groupBy("doc").agg(F.collect_list("s").alias("stretches")))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (compressed(documents, "doc", "doc_id").join(stretches, "doc", "left")
            .mapInArrow(keep, f"doc_id {id_type}, text string, n_words long, n_removed long"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder's table without its repeated passages; kept_sha256 stands for what is left."""
    return (without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
