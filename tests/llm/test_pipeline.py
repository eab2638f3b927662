"""The corpus pipeline's stages, one after the other, over made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def survivors(session, docs, folder):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(session, docs, folder)
        assert docs.columns == columns, name
    return docs, corpus_pipeline.STAGES[-1][1](session, docs, folder)


def test_empty_table(documents, session, tmp_path):
    session.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, packed = survivors(session, documents([]).withColumn("lang", F.lit("xx")), str(tmp_path))
    assert kept.count() == packed.count() == 0
