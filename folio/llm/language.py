"""Tell a text's language by the ranks of its most frequent letter n-grams.

Each language has a profile: its most frequent n-grams of one to three bytes,
by rank, counted over all training texts. A text is given the language whose
profile is least out of place: the sum, over the text's own most frequent
n-grams, of how far each one's rank is from its rank in the profile.

Texts are lower-cased; what isn't a letter counts as a space. Null texts, empty
ones and those without a letter are "und" with score 0, as are all texts if
there is nothing to learn from. Ties go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from folio.llm.words import chunks

PROFILE_GRAMS = 400
TEXT_GRAMS = 300
MOST_LANGUAGES = 2000
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _grams(texts: list[bytes]) -> np.ndarray:
    """Every n-gram of every text as text number << 24 | bytes, for at most 255 texts."""
    joined = _LETTERS[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)]
    ends = np.cumsum([len(t) + 1 for t in texts])
    of = np.repeat(np.arange(len(texts), dtype=np.uint32) << 24, np.diff(ends, prepend=-1))
    keep = np.ones(len(joined), bool)
    keep[1:] = (joined[1:] != 32) | (joined[:-1] != 32)
    x, of = joined[keep], of[keep]
    letter = x != 32
    two = x[:-1] << 8 | x[1:]
    three = two[:-1] << 8 | x[2:]
    return np.concatenate([(of | x)[letter], (of[1:] | two), (of[1:-1] | three)[letter[1:-1]]])


def _counts(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams = np.sort(grams)
    at = np.flatnonzero(np.diff(grams, prepend=grams[:1] + 1)) if len(grams) else np.zeros(0, int)
    return grams[at], np.diff(at, append=len(grams))


def language_profiles(texts: DataFrame, size: int = PROFILE_GRAMS) -> DataFrame:
    """lang, gram and its rank from 0, for each language of texts (text, lang). Null languages don't count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for rows, part in chunks(batch, max_rows=255):
                of = rows.column("lang").to_pylist()
                for lang in set(of):
                    found.setdefault(lang, []).append(_grams([b" ".join(t for t, x in zip(part, of) if x == lang)]))
                    if sum(map(len, found[lang])) > 1 << 23:
                        yield counted(lang, found.pop(lang))
            for lang, grams in found.items():
                yield counted(lang, grams)

    def counted(lang: str, grams: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = _counts(np.concatenate(grams))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(grams, pa.int32()), pa.array(n, pa.int64())], ["lang", "gram", "n"])

    counts = (texts.where(F.col("lang").isNotNull()).select("lang", F.lower("text").alias("text"))
              .mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size).select("lang", "gram", "rank")


def predict_language(documents: DataFrame, profiles: DataFrame, text_grams: int = TEXT_GRAMS) -> DataFrame:
    """documents without text, but with lang_pred and score: 1 for ranks just as in the profile, 0 for no n-gram in common.

    The profiles are sent to every task: PROFILE_GRAMS rows for each of at most MOST_LANGUAGES languages.
    """
    rows = profiles.limit(MOST_LANGUAGES * PROFILE_GRAMS + 1).collect()
    if len(rows) > MOST_LANGUAGES * PROFILE_GRAMS:
        raise ValueError(f"more than {MOST_LANGUAGES} languages of {PROFILE_GRAMS} n-grams")
    languages = sorted({r["lang"] for r in rows})
    known = np.unique(np.array([r["gram"] for r in rows], np.uint32))
    worst = max([text_grams, *(r["rank"] + 1 for r in rows)])
    ranks = np.full((len(languages), len(known) + 1), 2 * worst, np.int32)
    for r in rows:
        ranks[languages.index(r["lang"]), np.searchsorted(known, r["gram"])] = r["rank"]
    table = documents.sparkSession.sparkContext.broadcast((languages, known, ranks))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, known, ranks = table.value
        for batch in batches:
            for part, texts in chunks(batch, max_rows=255):
                grams, n = _counts(_grams(texts))
                order = np.argsort((grams >> 24).astype(np.uint64) << 56 | (np.uint64((1 << 32) - 1) - n.astype(np.uint64)) << 24 | (grams & 0xFFFFFF))
                grams = grams[order]
                first = np.searchsorted(grams >> 24, np.arange(len(texts) + 1))
                rank = np.arange(len(grams)) - np.repeat(first[:-1], np.diff(first))
                top = rank < text_grams
                grams, rank = grams[top], rank[top]
                size = np.minimum(np.diff(first), text_grams)
                at = np.searchsorted(known, grams & 0xFFFFFF)
                at[(known[np.minimum(at, len(known) - 1)] if len(known) else grams + 1) != (grams & 0xFFFFFF)] = len(known)
                away = np.minimum(np.abs(ranks[:, at] - rank), worst)
                sums = np.zeros((len(languages), len(grams) + 1), np.int64)
                np.cumsum(away, axis=1, out=sums[:, 1:])
                stops = np.cumsum(size)
                total = sums[:, stops] - sums[:, stops - size]
                best = total.argmin(axis=0) if len(languages) else np.zeros(len(texts), int)
                has = part.column("_letters").to_numpy(zero_copy_only=False) & bool(languages)
                score = np.where(has, 1 - total[best, np.arange(len(texts))] / np.maximum(size * worst, 1), 0.0) if len(languages) else np.zeros(len(texts))
                named = pa.array([languages[b] if h else UNKNOWN for b, h in zip(best, has)], pa.string())
                kept = [c for c in part.schema.names if c not in ("text", "_letters")]
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), named, pa.array(score)], [*kept, "lang_pred", "score"])

    kept = documents.drop("lang_pred", "score", "_letters")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text"]
    return kept.withColumns({
        "text": F.lower("text"), "_letters": F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)),
    }).mapInArrow(predict, ", ".join([*fields, "lang_pred string", "score double"]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those with a known one."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = language_profiles(documents.where(~held_out))
    return (predict_language(documents.select("doc_id", held_out.alias("held_out"), "text"), profiles)
            .select("doc_id", "held_out", "lang_pred", "score"))
