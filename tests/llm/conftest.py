"""A session whose checkpoint folder is the test run's own."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

ROOT = str(Path(__file__).resolve().parents[2])


@pytest.fixture(scope="session", autouse=True)
def importable_in_tasks():
    os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def session(importable_in_tasks, spark: SparkSession, tmp_path_factory) -> SparkSession:
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return spark


@pytest.fixture()
def documents(session):
    """Makes a table of documents from (doc_id, text) rows."""
    return lambda rows: session.createDataFrame(rows, "doc_id long, text string")
