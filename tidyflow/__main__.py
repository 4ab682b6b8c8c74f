"""Command line: run the cleaning job, load or generate trips, or print a report.

    python -m tidyflow records-etl INPUT_FOLDER OUTPUT_FOLDER [--stop-at-short-row] [--format csv] [--whole-file-bytes N]
    python -m tidyflow generate-trips TABLES_DIR TABLE_PATH [--n N] [--seed S]
    python -m tidyflow load-trip-feed TABLES_DIR TABLE_PATH
    python -m tidyflow report NAME TABLES_DIR [--limit N]

The Spark session comes from the usual ``spark-submit`` / ``SparkSession``
configuration; set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from tidyflow.plans import csv_jobs, record_reports, trip_checks, trip_loading, trip_queries
from tidyflow.plans.records_etl import WHOLE_FILE_BYTES, run_records_etl
from tidyflow.sources.tables import read_table

REPORTS = {
    "trips_in_year": trip_queries.trips_in_year_job,
    "trips_in_range": trip_queries.trips_in_range_job,
    "zone_trips_by_fare": trip_queries.zone_trips_by_fare_job,
    "revenue_by_zone": trip_queries.revenue_by_zone_job,
    "revenue_by_zone_in_year": trip_queries.revenue_by_zone_in_year_job,
    "revenue_by_zone_payment": trip_queries.revenue_by_zone_payment_job,
    "revenue_by_zone_month": trip_queries.revenue_by_zone_month_job,
    "fare_quantiles_by_zone": trip_queries.fare_quantiles_by_zone_job,
    "zone_pair_trips": trip_queries.zone_pair_trips_job,
    "trips_per_year": trip_queries.trips_per_year_job,
    "trip_time_anomalies": trip_queries.trip_time_anomalies_job,
    "trip_key_audit": trip_checks.trip_key_audit_job,
    "trip_column_profile": trip_checks.trip_column_profile_job,
    "duplicate_trip_content": trip_checks.duplicate_trip_content_job,
    "unknown_zones": trip_checks.unknown_zones_job,
    "feed_repeated_rows": trip_checks.feed_repeated_rows_job,
    "run_counts": record_reports.run_counts_job,
    "run_counts_by_file": record_reports.run_counts_by_file_job,
    "reject_reason_counts": record_reports.reject_reason_counts_job,
    "record_key_audit": record_reports.record_key_audit_job,
    "repeated_records": record_reports.repeated_records_job,
    "record_column_profile": record_reports.record_column_profile_job,
    "approx_column_profile": record_reports.approx_column_profile_job,
    "csv_header_audit": csv_jobs.csv_header_audit_job,
    "csv_file_counts": csv_jobs.csv_file_counts_job,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidyflow")
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("records-etl", help="clean a folder of CSV record files")
    etl.add_argument("input_folder")
    etl.add_argument("output_folder")
    etl.add_argument("--stop-at-short-row", action="store_true")
    etl.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of kept and rejected records")
    etl.add_argument(
        "--whole-file-bytes",
        type=int,
        default=WHOLE_FILE_BYTES,
        help="files up to this size are read whole; larger ones as lines over many tasks",
    )
    gen = sub.add_parser("generate-trips", help="generate trips into a table (appends when it exists)")
    gen.add_argument("tables_dir", help="folder holding code_lists.parquet")
    gen.add_argument("table_path")
    gen.add_argument("--n", type=int, default=500_000)
    gen.add_argument("--seed", type=int, default=42)
    load = sub.add_parser("load-trip-feed", help="load trip_feed export rows into a trip table")
    load.add_argument("tables_dir", help="folder holding trip_feed.parquet")
    load.add_argument("table_path")
    rep = sub.add_parser("report", help="print a report over a tables folder")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("tables_dir")
    rep.add_argument("--limit", type=int, default=50, help="rows to print")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"tidyflow {args.command}").getOrCreate()
    if args.command == "records-etl":
        run = run_records_etl(
            spark, args.input_folder, args.output_folder, args.stop_at_short_row, args.whole_file_bytes, args.format
        )
        print(f"records seen {run.records_seen}, kept {run.records_kept}, failed files {run.failed_files}")
    elif args.command == "generate-trips":
        codes = read_table(spark, args.tables_dir, "code_lists")
        trip_loading.generate_trips_into(spark, codes, args.table_path, args.n, args.seed)
    elif args.command == "load-trip-feed":
        trip_loading.load_trip_feed(spark, read_table(spark, args.tables_dir, "trip_feed"), args.table_path)
    else:
        REPORTS[args.name](spark, args.tables_dir).show(args.limit, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
