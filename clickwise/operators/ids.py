"""Numbers for visitors and their session windows, computed across the cluster.

Visitors are spread over 2^20 buckets by a hash of their address and agent.
The bucket makes the high bits of a number; within a bucket, each visitor takes
as many numbers as it has windows, after those of the visitors before it.  So a
visitor's own number is that of its first window, and window ``k`` has the
number ``k`` higher.  Numbers depend on the data alone, not on partitions, and
no two visitors or windows share one.  One task sorts a bucket's visitors, not
their hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hexadecimal digits of the hash that name the bucket, and the bits below them.
BUCKET_DIGITS = 5
NUMBER_BITS = 63 - 4 * BUCKET_DIGITS


def number_visitors(spans: DataFrame, interval: int) -> DataFrame:
    """Add ``client_id`` to visitor spans of session windows of ``interval`` seconds.

    Visitors without an address, agent or time own no session.  They come last in
    their bucket, so the others get the same numbers with or without them.
    """
    digits = F.substring(F.md5(F.concat_ws("\t", "client_ip", "user_agent")), 1, BUCKET_DIGITS)
    windows = F.floor((F.col("timestamp_end") - F.col("timestamp_start")) / F.lit(interval)).cast("long") + 2
    no_session = F.col("client_ip").isNull() | F.col("user_agent").isNull() | F.col("timestamp_start").isNull()
    order = (no_session, F.asc_nulls_first("client_ip"), F.asc_nulls_first("user_agent"))
    before = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        spans.withColumns({"_bucket": F.conv(digits, 16, 10).cast("long"), "_windows": F.coalesce(windows, F.lit(1))})
        .withColumn("client_id", F.shiftleft("_bucket", NUMBER_BITS) + F.coalesce(F.sum("_windows").over(before), F.lit(0)))
        .drop("_bucket", "_windows")
    )
