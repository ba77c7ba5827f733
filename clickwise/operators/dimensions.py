"""Joining facts to small lookup tables behind an explicit size check.

A lookup table (balancer nodes, backend instances, log-file notices) is
broadcast only after a bounded count shows it has at most ``max_rows`` rows;
the count reads no more than ``max_rows + 1`` rows.  Beyond that the join
stays a shuffle join, where adaptive execution may still split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
