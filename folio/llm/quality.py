"""Score texts for quality: random-indexing word vectors, pooled, into a small neural network.

1. Every word adds a fixed sparse random vector to each of its neighbours'
   vectors. Summed over the whole corpus, words used alike get similar vectors.
   Words share VECTORS places by hash, which bounds the table whatever the corpus.
2. A text is the mean and the spread of its words' vectors.
3. A two-layer network learns the labels from at most a given number of texts, and
   a temperature, fitted on texts that it hasn't seen, makes its scores probabilities.

Letters and punctuation are words of their own, in their own case. Null and empty
texts have zero vectors and get the network's score for those. Without labels of
both kinds every score is the labels' mean, or 0.5 without any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from folio.llm.scratch import stored
from folio.llm.words import SPACED, Words, chunks, split_words

VECTORS = 8192
WIDTH = 32
HIDDEN = 32
LABELLED_TEXTS = 20_000
THRESHOLD = 0.3

_KINDS = np.full(256, 2, np.int8)
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KINDS[SPACED == 0] = 0


def _places(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(VECTORS)).astype(np.int64)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """VECTORS rows of length 1, or 0 where no word fell."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(VECTORS * WIDTH, np.int64)
        for batch in batches:
            for _, part in chunks(batch):
                words = split_words(part, SPACED, _KINDS)
                place, of = _places(words), words.text_of_word()
                near = of[1:] == of[:-1]
                left, right = np.flatnonzero(near), np.flatnonzero(near) + 1
                for shift in (20, 32):  # two entries of the random vector, each a column and a sign
                    column = (words.hashes >> np.uint64(shift)).astype(np.int64) % WIDTH
                    sign = 1.0 - 2 * ((words.hashes >> np.uint64(shift + 8)) & np.uint64(1)).astype(float)
                    for a, b in ((left, right), (right, left)):
                        sums += np.bincount(place[a] * WIDTH + column[b], sign[b], VECTORS * WIDTH).astype(np.int64)
        sums = sums.reshape(VECTORS, WIDTH)
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in sums[used].T)], ["place", *columns])

    columns = [f"c{i}" for i in range(WIDTH)]
    summed = (texts.select("text").mapInArrow(add_up, ", ".join(f"{c} long" for c in ["place", *columns]))
              .groupBy("place").agg(*[F.sum(c).alias(c) for c in columns]).collect())  # VECTORS rows at most
    vectors = np.zeros((VECTORS, WIDTH), np.float32)
    for row in summed:
        vectors[row[0]] = row[1:]
    vectors = np.sign(vectors) * np.log1p(np.abs(vectors))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(documents: DataFrame, vectors: np.ndarray) -> DataFrame:
    """documents without text, but with features: the mean and spread of its words' vectors."""
    table = documents.sparkSession.sparkContext.broadcast(vectors.astype(np.float32))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = np.concatenate([table.value, table.value**2], axis=1)
        for batch in batches:
            for rows, part in chunks(batch):
                words = split_words(part, SPACED, _KINDS)
                place, n = _places(words), np.diff(words.firsts)
                sums = np.zeros((len(part), 2 * WIDTH))
                for i, (start, stop) in enumerate(zip(words.firsts, words.firsts[1:])):
                    used = np.bincount(place[start:stop]) if stop - start > 2000 else None
                    if used is None:
                        sums[i] = vectors[place[start:stop]].sum(axis=0)
                    else:
                        sums[i] = used @ vectors[:len(used)]
                mean = sums / np.maximum(n, 1)[:, None]
                mean[:, WIDTH:] = np.sqrt(np.maximum(mean[:, WIDTH:] - mean[:, :WIDTH] ** 2, 0))
                features = pa.FixedSizeListArray.from_arrays(pa.array(mean.ravel().astype(np.float32)), 2 * WIDTH)
                yield rows.drop_columns("text").append_column("features", features.cast(pa.list_(pa.float32())))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name not in ("text", "features")]
    return documents.drop("features").mapInArrow(pool, ", ".join([*fields, "features array<float>"]))


class Network:
    """Two layers over standardised features, with a temperature."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, seed: int = 7, epochs: int = 40, batch: int = 128, rate: float = 3e-3):
        random = np.random.default_rng(seed)
        order = random.permutation(len(labels))
        held, order = order[:len(order) // 5], order[len(order) // 5:]
        self.constant = None if len(set(labels[order])) > 1 else float(labels.mean()) if len(labels) else 0.5
        self.temperature = 1.0
        if self.constant is not None:
            return
        self.mean, self.scale = features[order].mean(axis=0), features[order].std(axis=0) + 1e-3
        x, y = (features - self.mean) / self.scale, labels.astype(float)
        self.layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.layers]
        step = 0
        for _ in range(epochs):
            random.shuffle(order)
            for at in range(0, len(order), batch):
                step += 1
                rows = order[at:at + batch]
                w1, b1, w2, b2 = self.layers
                hidden = np.maximum(x[rows] @ w1 + b1, 0)
                error = (1 / (1 + np.exp(-(hidden @ w2 + b2))) - y[rows]) / len(rows)
                back = np.outer(error, w2) * (hidden > 0)
                slopes = [x[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
                for w, slope, (first, second) in zip(self.layers, slopes, moments):
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope**2 - second)
                    w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        if len(held):
            logits, known = self.logits(features[held]), y[held]
            loss = lambda t: np.logaddexp(0, np.where(known > 0, -1, 1) * logits / t).mean()
            self.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((features - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def scores(self, features: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(features), self.constant)
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -500, 500)))


def quality_scores(documents: DataFrame, labels: DataFrame, most_labelled: int = LABELLED_TEXTS) -> DataFrame:
    """documents without text, but with score, from 0 to 1: the chance that the label quality is 1.

    The network learns from the labelled documents (doc_id, quality) whose column learn is true; if
    there are more than most_labelled, from about so many of them, chosen by a hash of doc_id.
    """
    spark = documents.sparkSession
    features = stored(pooled(documents.drop("score"), word_vectors(documents)), "text-features")
    labelled = features.where("learn").join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    share = min(1.0, most_labelled / max(1, labelled.count()))
    chosen = (labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
              .select("features", "quality").limit(int(1.1 * most_labelled)).toPandas())
    x = np.stack(chosen["features"]).astype(float) if len(chosen) else np.zeros((0, 2 * WIDTH))
    network = spark.sparkContext.broadcast(Network(x, chosen["quality"].to_numpy(float)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, 2 * WIDTH).astype(float)
            yield batch.drop_columns("features").append_column("score", pa.array(network.value.scores(x)))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in features.schema if f.name != "features"]
    return features.mapInArrow(score, ", ".join([*fields, "score double"]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document of the folder's table, learnt from four fifths of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("learn"))
    return (quality_scores(documents, spark.read.parquet(f"{folder}/labels.parquet"))
            .select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
