"""Join documents whose word n-gram sets have a high Jaccard similarity, by chosen paths.

1. Equal sets are one from here on. Each is sampled: for each of TOKENS hash
   functions, the n-gram with the smallest hash. Two sets have the same sample with a
   chance equal to their similarity.
2. Each set walks RUNS trees of buckets. A bucket's path decides which samples split
   it, sometimes two instead of one, so that similar sets keep a path in common while
   others part. The sets of a bucket of at most SMALL_BUCKET are held against each other
   by their samples. In a larger one, all are held against the first set. If some are
   unlike it, they and all that may still be similar to them are split further. Each
   split parts some similar sets, so that the sets concerned walk further trees then.
3. Sets found alike form groups, in which exact similarities are computed for all
   pairs, in blocks of bounded size. Links, not pairs, leave a block.

Two sets of just the least similarity share a bucket in one run with chance 0.58, and
so in RUNS runs with 0.999; more similar ones are found more surely. After splits the
chance in one run is lower, and the number of runs grows until it makes up for that.

A text of fewer words than an n-gram is one n-gram; one without words is its own. A
null or empty text is like no other. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from folio.llm.components import components
from folio.llm.scratch import stored
from folio.llm.words import ALPHANUMERIC, chunks, compressed, mix, range_hashes, split_words, unpacked

GRAM_WORDS = 5
SIMILARITY = 0.8
TOKENS = 128
RUNS = 8
FIRST_LEVELS = 4
LEVELS = 3
SMALL_BUCKET = 2000
BLOCK_SETS = 700

_i = np.arange(TOKENS, dtype=np.uint64)
_MASKS, _FACTORS = mix(_i + np.uint64(1)), mix(_i + np.uint64(1 << 32)) | np.uint64(1)


def gram_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text."""
    words = split_words(texts, ALPHANUMERIC)
    grams = words.grams(GRAM_WORDS)
    whole = range_hashes(words.hashes, words.firsts[:-1], words.firsts[1:])
    for text, first, end, all_ in zip(texts, words.firsts, words.firsts[1:], whole):
        if end - first >= GRAM_WORDS:
            yield np.unique(grams[first:end - GRAM_WORDS + 1])
        elif end > first or not text:
            yield np.array([all_][:end - first], np.uint64)
        else:
            codes = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
            yield range_hashes(codes, np.array([0]), np.array([len(codes)]))


def _samples(grams: np.ndarray) -> bytes:
    least = np.full(TOKENS, 2**64 - 1, np.uint64)
    for at in range(0, len(grams), 2048):
        np.minimum(least, ((grams[at:at + 2048, None] ^ _MASKS) * _FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(20)).astype("u1").tobytes()


def _walk(batch: pa.RecordBatch, paths: np.ndarray, of: np.ndarray, levels: int) -> pa.RecordBatch:
    """Walk on from paths, each of the set in row of; gives set and path of every bucket reached."""
    samples = np.frombuffer(b"".join(batch.column("samples").to_pylist()), "u1").reshape(-1, TOKENS)
    for _ in range(levels):
        more = (paths >> np.uint64(40)) % np.uint64(4) == 0
        paths, of = np.concatenate([paths, ~paths[more]]), np.concatenate([of, of[more]])
        chosen = mix(paths) % np.uint64(TOKENS)
        paths = mix(paths + np.uint64(0x9E3779B97F4A7C15) * (samples[of, chosen.astype(np.int64)].astype(np.uint64) + np.uint64(1)))
    return pa.RecordBatch.from_arrays([batch.column("set").take(pa.array(of)), pa.array(paths.view(np.int64))], ["set", "path"])


def _runs(levels: int, similarity: float) -> int:
    """How many runs of so many levels find a pair of that similarity as surely as RUNS runs of FIRST_LEVELS."""
    def missed(levels: int) -> float:
        shared = 1.0
        for _ in range(levels):
            kept = similarity * shared
            shared = 0.75 * kept + 0.25 * (1 - (1 - kept) ** 2)  # a path in four forks
        return 1 - shared
    return RUNS if similarity >= 1 else math.ceil(RUNS * math.log(missed(FIRST_LEVELS)) / math.log(missed(levels)) - 1e-9)


def _enter(first: int, stop: int, levels: int):
    """Walk the runs from first up to stop from their roots."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots = mix(np.arange(first + 1, stop + 1, dtype=np.uint64))
        for batch in batches:
            yield _walk(batch, np.tile(roots, len(batch)), np.repeat(np.arange(len(batch)), len(roots)), levels)

    return enter


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _walk(batch, batch.column("path").to_numpy().view(np.uint64), np.arange(len(batch)), LEVELS)


def _least_alike(similarity: float) -> float:
    """The share of equal samples that two sets of that similarity have at least, but for one pair in ten thousand."""
    return similarity - 4 * (similarity * (1 - similarity) / TOKENS) ** 0.5


def _connected(n: int, a: np.ndarray, b: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """For each of n sets, the smallest one that the links a, b connect it with."""
    order = np.argsort(sets, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    a, b, label, before = rank[a], rank[b], np.arange(n), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, b, before[a])
        np.minimum.at(label, a, before[b])
        label = label[label]
    return sets[order][label[rank]]


def _within(similarity: float):
    """Links that connect all sets of a bucket whose samples are alike. Rows (path, set, samples) come sorted by path."""
    least = _least_alike(similarity)

    def links_of(path: np.ndarray, sets: np.ndarray, samples: np.ndarray) -> pa.RecordBatch:
        pairs, apart = [np.zeros((2, 0), np.int64)], 1
        while len(i := np.flatnonzero(path[apart:] == path[:-apart])):
            for at in range(0, len(i), 1 << 14):
                a = i[at:at + (1 << 14)]
                a = a[(samples[a] == samples[a + apart]).mean(axis=1) >= least]
                pairs.append(np.stack([a, a + apart]))
            apart += 1
        a, b = np.concatenate(pairs, axis=1)
        smallest = _connected(len(sets), a, b, sets)
        linked = smallest != sets
        return pa.RecordBatch.from_arrays([pa.array(sets[linked]), pa.array(smallest[linked])], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, TOKENS), "u1")
        for batch in batches:
            samples = np.frombuffer(b"".join(batch.column("samples").to_pylist()), "u1").reshape(-1, TOKENS)
            rows = [np.concatenate(x) for x in zip(held, (batch.column("path").to_numpy(), batch.column("set").to_numpy(), samples))]
            last = np.searchsorted(rows[0], rows[0][-1:])[0] if len(rows[0]) else 0  # its bucket may go on in the next batch
            yield links_of(*(x[:last] for x in rows))
            held = [x[last:] for x in rows]
        yield links_of(*held)

    return compare


def _alike(similarity: float):
    """Whether two sets' samples leave it possible that they are similar, and whether others like one may still be unlike the other."""
    error = (similarity * (1 - similarity) / TOKENS) ** 0.5
    least = _least_alike(similarity)
    # Distances add up at most: what is similar to a set this close to the first one is like the first, too.
    close = least + (1 - similarity) + 2 * error

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "u1").reshape(-1, TOKENS) for c in ("samples", "first_samples"))
            share = (a == b).mean(axis=1)
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("path", "set", "first", "samples")), pa.array(share >= least), pa.array(share < close)],
                                             ["path", "set", "first", "samples", "alike", "onward"])

    return compare


def candidate_links(sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links a, b of sets (set, samples) that connect all that are likely to be similar."""
    place, levels = "set long, path long", FIRST_LEVELS
    places, links = sets.mapInArrow(_enter(0, RUNS, levels), place), None
    while True:
        buckets = places.groupBy("path").agg(F.min("set").alias("first"), F.count("*").alias("size")).where("size > 1")
        met = stored(places.join(buckets, "path"), "met")
        small = met.where(F.col("size") <= SMALL_BUCKET).select("path", "set").join(sets, "set")
        found = stored(small.repartition("path").sortWithinPartitions("path").mapInArrow(_within(similarity), "a long, b long"), "within")
        links = found if links is None else links.union(found)
        large = met.where(F.col("size") > SMALL_BUCKET)
        if large.isEmpty():
            return links
        first_samples = large.select("first").distinct().join(sets.toDF("first", "first_samples"), "first")
        judged = stored(large.join(sets, "set").join(first_samples, "first").mapInArrow(
            _alike(similarity), "path long, set long, first long, samples binary, alike boolean, onward boolean"), "judged")
        links = links.union(judged.where("alike and set != first").select(F.col("set").alias("a"), F.col("first").alias("b")).distinct())
        mixed = stored(judged.groupBy("path").agg(F.bool_and("alike").alias("all_alike"), F.count_if("onward").alias("left"))
                       .where("not all_alike").select("path", "left"), "mixed")
        if mixed.isEmpty():
            return links
        onward = judged.where("onward").join(mixed, "path")
        split = onward.where(F.col("left") > SMALL_BUCKET).select("set", "path", "samples")
        # All places of a turn are equally deep, and whatever is split now was in each split before.
        more = _enter(_runs(levels, similarity), _runs(levels + LEVELS, similarity), levels + LEVELS)
        levels += LEVELS
        places = (onward.where(F.col("left") <= SMALL_BUCKET).select("set", "path")  # these are compared outright
                  .union(split.mapInArrow(_split, place))
                  .union(split.select("set").distinct().join(sets, "set").mapInArrow(more, place)))


def _exact_links(similarity: float):
    """Links within each block: for each set the documents it is linked with there, and the smallest set that links connect it with."""

    def links_of(rows: list[tuple], texts: list[bytes]) -> pa.RecordBatch:
        left, right, sets, copies = (np.array(c) for c in zip(*rows))
        grams = list(gram_sets(texts))
        size = np.array([len(g) for g in grams])
        _, column, n = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
        of, shared = np.repeat(np.arange(len(grams)), size), n[column] > 1
        of, column = of[shared], (np.cumsum(n > 1) - 1)[column[shared]]
        a, b = np.flatnonzero(left), np.flatnonzero(right)
        common = np.zeros((len(a), len(b)), np.float32)
        order = np.argsort(column, kind="stable")
        of, column = of[order], column[order]
        width = 2048
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            i, j = np.searchsorted(column, [at, at + width])
            part = np.zeros((len(grams), width), np.float32)
            part[of[i:j], column[i:j] - at] = 1
            common += part[a] @ part[b].T
        linked = common >= similarity * (size[a][:, None] + size[b] - common) - 1e-6
        linked &= sets[a][:, None] != sets[b]
        documents = linked @ copies[b]
        smallest = _connected(len(sets), a[np.nonzero(linked)[0]], b[np.nonzero(linked)[1]], sets)
        some = linked.any(axis=1)
        other = linked.any(axis=0) & ~left[b]  # of two different blocks, both sides need their links
        both = lambda x, y: pa.array(np.concatenate([x[some], y[other]]))
        return pa.RecordBatch.from_arrays(
            [both(sets[a], sets[b]), both(smallest[a], smallest[b]),
             both(documents, linked.T @ copies[a])], ["a", "b", "documents"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, held = None, [], []
        for batch, texts in unpacked(batches):
            for *now, i, set_, copies, text in zip(*(batch.column(c).to_pylist() for c in ("label", "low", "high", "block", "set", "copies")), texts):
                if now != key and rows:
                    yield links_of(rows, held)
                    rows, held = [], []
                key = now
                rows.append((i == now[1], i == now[2], set_, copies))
                held.append(text)
        if rows:
            yield links_of(rows, held)

    return compare


def similar_documents(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, class_id, n_links, class_key and text_key for each row of documents (doc_id, text).

    n_links counts the other rows whose n-gram sets are equal or at least so similar. A class is all
    that such links connect; class_id is its smallest doc_id. class_key tells
    classes apart even where doc_ids repeat, and is null for texts without any n-gram. text_key is the text's hash.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(batch):
                grams = list(gram_sets(texts))
                ids = [int(mix(mix(g).sum(keepdims=True) ^ np.uint64(len(g)))[0] >> np.uint64(1)) if len(g) else None for g in grams]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_key"), pa.array(ids, pa.int64()), pa.array(map(_samples, grams), pa.binary())],
                                                 ["doc_id", "text_key", "set", "samples"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    documents = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    signed = stored(documents.mapInArrow(sample, f"doc_id {id_type}, text_key long, set long, samples binary"), "signed")
    sets = stored(signed.where("set is not null").groupBy("set").agg(
        F.first("samples").alias("samples"), F.count("*").alias("copies"), F.min("text_key").alias("text_key"), F.min("doc_id").alias("doc_id")), "sets")
    groups = components(candidate_links(sets.select("set", "samples"), similarity))

    # Each pair of a group's blocks is compared once.
    blocks = groups.groupBy("label").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    member = (groups.join(blocks, "label").withColumnRenamed("id", "set")
              .withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
              .join(sets.select("set", "copies", "text_key"), "set"))
    texts = compressed(documents, "text_key").dropDuplicates(["text_key"])
    pairs = (texts.join(member, "text_key")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("label", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set", "copies", "packed"))
    links = stored(pairs.repartition("label", "low", "high").sortWithinPartitions("label", "low", "high")
                   .mapInArrow(_exact_links(similarity), "a long, b long, documents long"), "links")

    near = links.groupBy(F.col("a").alias("set")).agg(F.sum("documents").alias("near"))
    classes = components(links).withColumnRenamed("id", "set")
    about = (sets.select("set", "copies", F.col("doc_id").alias("least")).join(near, "set", "left").join(classes, "set", "left")
             .withColumn("label", F.coalesce("label", "set")))
    class_ids = about.groupBy("label").agg(F.min("least").alias("class_id"))
    return (signed.select("doc_id", "text_key", "set")
            .join(about.join(class_ids, "label").select("set", "label", "class_id", "copies", "near"), "set", "left")
            .select("doc_id", F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("near", F.lit(0))).alias("n_links"),
                    F.col("label").alias("class_key"), "text_key"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document of the folder's table."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "class_id", "n_links")
