"""Joining a large table to one row per key when a few keys are very large.

One visitor (a carrier NAT address, a crawler) can send a large share of all
requests.  A plain shuffle join sends all of that key's rows to one task.  Here
keys whose row count exceeds ``rows_per_task`` are split into several salted
sub-keys: the large side picks a salt per row and the per-key side is repeated
once per salt, so each task receives at most about ``rows_per_task`` rows of a
key.  Only the hot keys are broadcast, and there can be at most
``total rows / rows_per_task`` of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 2_000_000
ROWS_PER_TASK_CONF = "spark.clickwise.rowsPerTask"


def rows_per_task(spark: SparkSession, value: int | None = None) -> int:
    """Explicit value, else the session setting, else the default."""
    if value is not None:
        return int(value)
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def row_salt() -> Column:
    """A salt source that differs between rows, repeated rows included.

    It is derived from the row's position in its input partition, which is the
    same whenever a task is re-run over the same input split.
    """
    return F.xxhash64(F.monotonically_increasing_id())


def join_split_hot_keys(
    large: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    weight: str,
    salt: Column,
    limit: int,
) -> DataFrame:
    """Inner-join ``large`` to ``per_key`` (one row per key) on ``keys``.

    ``weight`` is a column of ``per_key`` giving (an upper bound of) the
    number of ``large`` rows of that key; ``salt`` is a long column over
    ``large`` that spreads a key's rows evenly.
    """
    keys = list(keys)
    parts = F.ceil(F.col(weight) / F.lit(limit)).cast("int")
    hot = per_key.where(F.col(weight) > limit).select(*keys, parts.alias("_splits"))
    splits = F.coalesce(F.col("_splits"), F.lit(1))
    large_salted = (
        large.join(F.broadcast(hot), keys, "left")
        .withColumn("_salt", F.pmod(salt, splits).cast("int"))
        .drop("_splits")
    )
    per_key_salted = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    return large_salted.join(per_key_salted, keys + ["_salt"]).drop("_salt")
