"""Log-file delivery: lateness, completeness, delays and per-zone load.

``log_files`` holds delivery notices; a file may be announced several times.
Each report first reduces the notices to one row per file, and reduces the
request rows as far as the report allows before any join, so a file that
carries a large share of all rows is already one row per group by the time
it meets the notices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.fields import utc_floor
from clickwise.operators import skew
from clickwise.operators.dimensions import broadcast_if_small

PARTNER_ELB = "partner-api-lb"


def file_windows(log_files: DataFrame) -> DataFrame:
    """One row per announced file with the window it covers and its node."""
    return log_files.groupBy("log_file").agg(
        F.min("window_start").alias("window_start"), F.min("node_ip").alias("node_ip")
    )


def late_rows(requests: DataFrame, log_files: DataFrame, rows_per_task: int) -> DataFrame:
    """Files carrying requests older than the window they cover.

    Requests meet the per-file windows through a join that splits files with
    more than ``rows_per_task`` rows over several tasks.
    """
    timed = requests.where(F.col("timestamp").isNotNull()).select("log_file", "timestamp")
    per_file = timed.groupBy("log_file").agg(F.count(F.lit(1)).alias("rows"))
    windows = file_windows(log_files).select("log_file", "window_start").join(per_file, "log_file")
    joined = skew.join_split_hot_keys(
        timed, windows, ["log_file"], weight="rows", salt=skew.row_salt(), limit=rows_per_task
    )
    late = joined.where(F.col("timestamp") < F.col("window_start"))
    lateness = F.floor(
        (F.unix_micros(F.col("window_start")) - F.unix_micros(F.col("timestamp"))) / F.lit(1_000_000)
    ).cast("long")
    return late.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max(lateness).alias("max_lateness_s")
    )


def zone_load(requests: DataFrame, log_files: DataFrame, lb_nodes: DataFrame) -> DataFrame:
    """Requests per availability zone and UTC hour, via the node of each file.

    Requests are first counted per file and hour, so the join sees at most one
    row per file and hour.
    """
    per_file_hour = (
        requests.where(F.col("timestamp").isNotNull())
        .groupBy("log_file", utc_floor(F.col("timestamp"), 3600).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    nodes = broadcast_if_small(lb_nodes.select("node_ip", "zone"))
    file_zone = file_windows(log_files).join(nodes, "node_ip", "left").select("log_file", "zone")
    with_zone = per_file_hour.join(file_zone, "log_file", "left")
    return with_zone.groupBy("zone", "hour_start").agg(F.sum("requests").alias("requests"))


def delivery_delays(log_files: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Per balancer: landed files and their delay after the window closed."""
    landed = log_files.where(F.col("byte_count").isNotNull())
    per_file = landed.groupBy("elb", "log_file").agg(
        F.min("delivered_at").alias("delivered_at"), F.min("window_start").alias("window_start")
    )
    closes = F.unix_micros(F.col("window_start")) + F.lit(window_seconds * 1_000_000)
    delay = (F.unix_micros(F.col("delivered_at")) - closes) / F.lit(1_000_000.0)
    return per_file.groupBy("elb").agg(
        F.count(F.lit(1)).alias("files"), F.avg(delay).alias("avg_delay_s"), F.max(delay).alias("max_delay_s")
    )


def file_completeness(log_files: DataFrame, log_lines: DataFrame, elb: str = PARTNER_ELB) -> DataFrame:
    """Announced files of one balancer against the distinct lines that landed."""
    announced = (
        log_files.where(F.col("elb") == elb)
        .groupBy("log_file")
        .agg(F.max("line_count").alias("expected_lines"), F.count(F.lit(1)).alias("notices"))
    )
    found = log_lines.groupBy("log_file").agg(F.count_distinct("line_no").alias("found_lines"))
    known = log_files.select("log_file").distinct()
    listed = announced.join(found, "log_file", "left").select(
        "log_file", "expected_lines", F.coalesce("found_lines", F.lit(0)).alias("found_lines"), "notices"
    )
    status = (
        F.when(F.col("found_lines") == 0, "missing")
        .when(F.col("found_lines") < F.col("expected_lines"), "short")
        .when(F.col("found_lines") > F.col("expected_lines"), "extra")
        .otherwise("complete")
    )
    listed = listed.withColumn("status", status)
    unannounced = found.join(known, "log_file", "left_anti").select(
        "log_file",
        F.lit(0).cast("long").alias("expected_lines"),
        "found_lines",
        F.lit(0).cast("long").alias("notices"),
        F.lit("unannounced").alias("status"),
    )
    return listed.unionByName(unannounced)
