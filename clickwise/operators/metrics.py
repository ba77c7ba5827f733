"""Reports over session summaries: engagement, averages, rankings, distributions.

All of them aggregate with map-side combining; rankings are a global
top-k (``orderBy(...).limit(k)``), which Spark runs as a per-partition top-k
followed by a merge of at most k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 in ``rank_col``.

    The limit is taken first, so the numbering window only sees ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)


def ip_engagement(summary: DataFrame) -> DataFrame:
    """Total session seconds per client address, over all its agents."""
    return summary.groupBy("client_ip").agg(F.sum("session_length").alias("length"))


def most_engaged(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the most session time, ties by address."""
    return top_k(ip_engagement(summary), [F.desc("length"), F.asc("client_ip")], k)


def average_length(summary: DataFrame) -> DataFrame:
    """Mean session length as one row; NULL when there are no sessions."""
    return summary.agg(F.avg("session_length").alias("avg_length"))


def length_histogram(summary: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    return summary.groupBy(
        F.floor(F.col("session_length") / F.lit(bucket_seconds)).cast("int").alias("bucket")
    ).agg(F.count(F.lit(1)).alias("sessions"))


def unique_hits_distribution(unique: DataFrame) -> DataFrame:
    return unique.groupBy("unique_hits").agg(F.count(F.lit(1)).alias("sessions"))


def sessions_per_visitor(summary: DataFrame) -> DataFrame:
    return summary.groupBy("client_ip", "user_agent").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("counts").alias("hits"),
        F.sum("session_length").alias("total_length"),
        F.max("session_length").alias("longest"),
    )


def avg_length_per_ip(summary: DataFrame) -> DataFrame:
    return summary.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("session_length").alias("avg_length")
    )


def top_sessions_by_hits(sessions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest sessions with their distinct URL counts.

    ``sessions`` are summaries carrying ``unique_hits``.
    """
    order = [F.desc("counts"), F.asc("client_ip"), F.asc("user_agent"), F.asc("window_start")]
    return top_k(
        sessions.select("client_ip", "user_agent", "window_start", "counts", "unique_hits"), order, k
    )


def hourly_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions, mean length and mean distinct URLs per UTC hour of first hit."""
    hour = F.timestamp_seconds(F.col("session_start") - F.pmod(F.col("session_start"), F.lit(3600)))
    return sessions.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("session_length").alias("avg_length"),
        F.avg("unique_hits").alias("avg_unique_hits"),
    )


def ip_session_features(sessions: DataFrame) -> DataFrame:
    """Per-address session features for the per-address predictions.

    ``sessions`` are summaries carrying ``unique_hits``.
    """
    return sessions.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("session_length").alias("avg_length"),
        F.max("session_length").alias("max_length"),
        F.sum("counts").alias("hits"),
        F.avg("unique_hits").alias("avg_unique_hits"),
        F.count_distinct("user_agent").alias("agents"),
        F.min("session_start").alias("first_start"),
    )


def bounce_rates(sessions: DataFrame) -> DataFrame:
    """Per UTC hour of first hit: sessions, single-hit sessions and their share."""
    hour = F.timestamp_seconds(F.col("session_start") - F.pmod(F.col("session_start"), F.lit(3600)))
    agg = sessions.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("counts") == 1, 1)).alias("bounces")
    )
    return agg.withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))


def entry_pages(first_hits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` URLs that most often open a session.

    A session's entry page is the URL of its earliest hit, the smallest URL
    when several share that second; sessions whose first hit has no URL have
    none.  The entry of each session is a ``min`` over ``(first_hit,
    request_url)``, an aggregation combined map-side.
    """
    with_url = F.when(F.col("request_url").isNotNull(), F.struct("first_hit", "request_url"))
    opened = (
        first_hits.groupBy("client_ip", "user_agent", "window_start")
        .agg(F.min(with_url).alias("entry"), F.min("first_hit").alias("first"))
        .where(F.col("entry.first_hit") == F.col("first"))
    )
    counts = opened.groupBy(F.col("entry.request_url").alias("request_url")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    return top_k(counts, [F.desc("sessions"), F.asc("request_url")], k).select(
        F.col("rank").cast("int"), "request_url", "sessions"
    )
