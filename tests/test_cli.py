"""The command line runs a named job and writes its result."""

from __future__ import annotations

import os

from folio.__main__ import main


def test_runs_a_report_to_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "top_cities")
    assert main(["top_cities", os.path.join(data_dir, "sf0.001"), "--output", out]) == 0
    assert 0 < spark.read.parquet(out).count() <= 15
