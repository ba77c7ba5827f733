"""The four session reports kept current day after day.

Each run takes in the log files of one day that no run before it has seen, and
writes the reports over everything taken in so far into a folder of its own.  The
parsed log, the list of files taken in and the summaries of the runs switch
together, after the reports are written.  So a run that dies leaves no trace but
unused folders, and the next start repeats it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise import storage
from clickwise.operators.parse import parse_lines
from clickwise.plans.reports import write_reports
from clickwise.sources import tables as sources
from clickwise.streaming.state import Tables, bucket_of, materialize

RUNS_SCHEMA = "run_date date, report string, row_count long, total double"


def _files_to_take(tables: Tables, lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Store and return the files that are new or have more lines than when they were taken in, with the day they landed."""
    present = lines.groupBy("log_file").agg(F.count(F.lit(1)).alias("rows"))
    if (taken := tables.read("files")) is not None:
        known = taken.groupBy("log_file").agg(F.max("rows").alias("_known"))
        present = present.join(known, "log_file", "left").where("_known is null or rows > _known").drop("_known")
    days = F.floor(F.unix_seconds(F.min("delivered_at")) / 86_400).cast("int")
    landed = log_files.groupBy("log_file").agg(F.date_from_unix_date(days).alias("day"))
    return materialize(present.join(landed, "log_file", "left").withColumn("bucket", bucket_of(["log_file"])), "files-to-take")


def _take_in(tables: Tables, lines: DataFrame, files: DataFrame) -> None:
    """Put the parsed lines of ``files`` into the log; those of a file taken in before are replaced."""
    parsed = parse_lines(lines.join(files.select("log_file"), "log_file", "left_semi")).where("not corrupt")
    parsed = parsed.withColumn("bucket", bucket_of(["log_file"]))
    buckets = [r[0] for r in files.select("bucket").distinct().collect()]
    taken = tables.read("files", buckets)
    repeated = None if taken is None else taken.join(files.select("log_file"), "log_file", "left_semi").select("log_file").distinct()
    if repeated is None or repeated.isEmpty():
        tables.write("log", parsed, buckets, add=True)
    else:
        kept = tables.read("log", buckets).join(repeated, "log_file", "left_anti").withColumn("bucket", bucket_of(["log_file"]))
        tables.write("log", kept.unionByName(parsed), buckets)
    tables.write("files", files.select("log_file", "rows", "day", "bucket"), buckets, add=True)


def refresh_reports(
    spark: SparkSession, lines: DataFrame, log_files: DataFrame, root: str, interval: int = 900, runs: int | None = None
) -> DataFrame:
    """Run once for each day with files not yet taken in; returns the summaries of all runs so far.

    A file's day is the UTC date of its first notice in ``log_files``; files without
    a notice come last, in a run without a date.  ``root`` keeps the state, and the
    reports below ``reports``.  With ``runs``, stop after as many.  A second run for
    a day, for files that came later, replaces that day's summaries.
    """
    tables = Tables(spark, root)
    files = _files_to_take(tables, lines, log_files)
    # One row per day.
    days = sorted((r[0] for r in files.select("day").distinct().collect()), key=lambda d: (d is None, d or dt.date.min))
    for day in days[:runs]:
        _take_in(tables, lines, files.where(F.col("day").eqNullSafe(F.lit(day).cast("date"))))
        folder = f"{tables.root}/reports/{day or 'unannounced'}-{uuid.uuid4().hex[:8]}"
        written = write_reports(tables.read("log"), folder, interval)
        summary = written.select(F.lit(day).cast("date").alias("run_date"), "report", "row_count", "total", F.lit(folder).alias("folder"))
        if (before := tables.read("runs")) is not None:
            summary = summary.unionByName(before.where(~F.col("run_date").eqNullSafe(F.lit(day).cast("date"))))
        tables.write("runs", summary.withColumn("bucket", F.lit(0)), [0])
        tables.commit()
    done = tables.read("runs")
    return spark.createDataFrame([], RUNS_SCHEMA) if done is None else done.select("run_date", "report", "row_count", "total")


def daily_report_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summaries of daily runs over the raw log, one after another."""
    root = storage.fresh_dir(spark, "daily-reports")
    return refresh_reports(spark, sources.log_lines(spark, base_dir), sources.log_files(spark, base_dir), root)
