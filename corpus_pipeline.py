"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where folder holds the other tables that
it needs, and works on all that the one before it kept. All but the last return
rows with the columns of docs; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from folio.llm import credentials, decontaminate, language, packing, similar
from folio.llm.scratch import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in which no language is recognised; without any labelled text to learn from, only those without a letter."""
    has_letter = F.col("text").rlike(r"\p{L}")
    if docs.where(F.col("lang").isNotNull() & has_letter).isEmpty():
        return docs.where(has_letter)
    whole = docs.select(F.struct("*").alias("document"), "text")
    return (language.predict_language(whole, language.language_profiles(docs))
            .where(F.col("lang_pred") != language.UNKNOWN).select("document.*"))


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies, that of the smallest doc_id, and texts without words."""
    classes = similar.similar_documents(docs)
    first = classes.where("class_key is not null").groupBy("class_key").agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.*")
    alone = classes.where("class_key is null").select("doc_id", "text_key")
    return _joined(docs, first.union(alone), "left_semi", once=True)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = decontaminate.contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _joined(docs, found.where("contaminated"), "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark; no document goes."""
    cleaned = credentials.without_secrets(docs.select(F.struct("*").alias("document"), "text"))
    cleaned = cleaned.select(F.col("document").withField("text", F.col("text")).alias("document")).select("document.*")
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of fixed length."""
    return packing.pack(docs, packing.default_vocabulary())


def _joined(docs: DataFrame, some: DataFrame, how: str, once: bool = False) -> DataFrame:
    """docs with or without some of them (doc_id, text_key); of rows that repeat both only one, if so asked."""
    id_ = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id")
    whole = docs.select(F.struct("*").alias("document"), id_, F.xxhash64("text").alias("text_key"))
    joined = whole.join(some.select(id_, "text_key"), ["id", "text_key"], how)
    return (joined.dropDuplicates(["id", "text_key"]) if once else joined).select("document.*")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_class),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each one's result is stored and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
