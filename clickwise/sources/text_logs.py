"""Raw balancer log files as a table of lines.

``read_log_text`` reads any number of text files, gzip-compressed or not, into
``log_file, line_no, line``.  Spark may split a large uncompressed file across
tasks; each split numbers its own lines and adds the line count of the splits
before it in the same file.  That per-split table has one row per input split,
and it is broadcast only when the number of files plus input partitions,
known before anything runs, bounds it below ``broadcast_rows``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000


def read_log_text(
    spark: SparkSession,
    paths: str | Sequence[str],
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Lines of the files at ``paths`` with their file and 1-based line number."""
    raw = spark.read.text(paths if isinstance(paths, str) else list(paths))
    tagged = raw.select(
        F.col("_metadata.file_path").alias("log_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    split_sizes = tagged.groupBy("log_file", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("log_file").orderBy("_block")
    splits = split_sizes.select(
        "log_file",
        "_block",
        "_first",
        (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"),
    )
    bound = len(raw.inputFiles()) + raw.rdd.getNumPartitions()
    if bound <= broadcast_rows:
        splits = F.broadcast(splits)
    return tagged.join(splits, ["log_file", "_block"]).select(
        "log_file",
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).alias("line_no"),
        "line",
    )
