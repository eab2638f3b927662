"""Run one named job over a folder of input tables.

    spark-submit -m folio top_cities /data/tables            # show the result
    python -m folio backfill_bookings /data/tables --local   # local session
    python -m folio channel_mix /data/tables --output /data/out/channel_mix

Streaming loads take the landing folder and an output folder as well:

    python -m folio ingest_booking_files /data/tables --landing /landing/bookings --out /warehouse/stream
    python -m folio dedupe_arrival_notices /data/tables --landing /landing/notices --out /warehouse/notices
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from folio import jobs
from folio.plans import export


def available() -> list[str]:
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))]
    names += ["partitioned_fact_export", "refresh_dashboard_datasets",
              "merge_latest_booking_daily", "ingest_booking_files", "dedupe_arrival_notices"]
    return sorted(set(names) - {"fact", "warehouse_for", "build_fact", "default_warehouse",
                                "read_inputs", "read_table", "stage_typed", "with_typed", "to_fact",
                                "fact_columns", "gate", "report_figures", "recover_quarantined",
                                "DataFrame", "SparkSession"})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="folio", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=available())
    parser.add_argument("folder", help="folder holding the input Parquet tables")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--local", action="store_true", help="start a local session")
    parser.add_argument("--landing", help="landing folder read by the streaming loads")
    parser.add_argument("--out", help="output folder of the streaming loads")
    args = parser.parse_args(argv)

    if args.local:
        from folio.session import local_session

        spark = local_session()
    else:
        spark = SparkSession.builder.appName(f"folio-{args.job}").getOrCreate()
    if args.job in ("ingest_booking_files", "dedupe_arrival_notices"):
        if not (args.landing and args.out):
            parser.error(f"{args.job} needs --landing and --out")
        result = _stream(spark, args.job, args.folder, args.landing, args.out)
    else:
        fn = getattr(jobs, args.job, None) or getattr(export, args.job)
        result = fn(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


def _stream(spark, job, folder, landing, out):
    from folio.sources.tables import read_channels, read_properties
    from folio.streaming import ingest, notices

    if job == "dedupe_arrival_notices":
        return notices.run_dedupe(spark, landing, out)
    ingest.run_ingest(spark, landing, out, read_properties(spark, folder),
                      read_channels(spark, folder))
    return ingest.read_file_audit(spark, out)


if __name__ == "__main__":
    sys.exit(main())
