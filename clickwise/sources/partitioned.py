"""The request log stored as Parquet partitioned by UTC date and hour.

Rows are range-partitioned on time before writing, so each task writes a
contiguous slice of the day into one or two hour folders instead of every task
writing a small file into every folder; a hash of the row position breaks
ties so that rows sharing a time, or lacking one, still spread over tasks.
Re-running overwrites only the hour folders present in the new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.fields import utc_date, utc_hour
from clickwise.operators.skew import row_salt

PARTITION_COLUMNS = ("event_date", "event_hour")


def with_hour_partitions(requests: DataFrame) -> DataFrame:
    return requests.withColumn("event_date", utc_date(F.col("timestamp"))).withColumn(
        "event_hour", utc_hour(F.col("timestamp"))
    )


def write_hourly(requests: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write ``requests`` under ``path``, replacing only the hours it holds."""
    rows = with_hour_partitions(requests)
    order = [F.col("timestamp").asc_nulls_first(), row_salt()]
    ranged = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)
    (
        ranged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.option("basePath", path).parquet(path)
    return df.withColumn("event_date", F.col("event_date").cast("date")).withColumn(
        "event_hour", F.col("event_hour").cast("int")
    )


def partition_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_hourly(spark, path).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
