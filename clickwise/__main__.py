"""Command line: run the report job over raw log files or a lines table.

    spark-submit -m clickwise report-batch --text 's3://bucket/logs/*.gz' --out s3://bucket/reports/2026-05-11
    python -m clickwise report-batch --lines /data/elb_log_lines.parquet --out /data/reports/run-1

The four tab-separated reports land in sub-folders of ``--out``, which must
not exist yet; a summary of what was written is printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from clickwise.plans.reports import run_report_batch
from clickwise.sources.text_logs import read_log_text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickwise")
    commands = parser.add_subparsers(dest="command", required=True)
    batch = commands.add_parser("report-batch", help="write the four session reports")
    source = batch.add_mutually_exclusive_group(required=True)
    source.add_argument("--text", nargs="+", help="raw log files or globs, gzip-compressed or not")
    source.add_argument("--lines", help="Parquet table with log_file, line_no, line")
    batch.add_argument("--out", required=True, help="new folder for the reports")
    batch.add_argument("--interval", type=int, default=900, help="session window in seconds")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("clickwise-report-batch").getOrCreate()
    lines = read_log_text(spark, args.text) if args.text else spark.read.parquet(args.lines)
    for row in run_report_batch(spark, lines, args.out, args.interval).collect():
        print(f"{row.report}\t{row.row_count}\t{row.total}")


if __name__ == "__main__":
    main()
