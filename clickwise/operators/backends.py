"""Backend health: requests matched to the instance serving an address at the time.

An instance serves ``backend_ip:backend_port`` from ``launched_at`` until
``retired_at`` (open while running), and a later instance may reuse the
address.  Requests are matched on the address plus that time range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions import fields as fx
from clickwise.operators.dimensions import broadcast_if_small


def _answered(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("backend").isNotNull() & (F.col("backend") != "-"))


def health_by_instance(requests: DataFrame, instances: DataFrame) -> DataFrame:
    """Requests, server errors and mean backend time per backend and instance."""
    rows = _answered(requests).select(
        "backend",
        "timestamp",
        "elb_status_code",
        "backend_processing_time",
        fx.endpoint_ip(F.col("backend")).alias("ip"),
        fx.endpoint_port(F.col("backend")).alias("port"),
    )
    inst = broadcast_if_small(
        instances.select(
            "instance_id",
            F.col("backend_ip").alias("i_ip"),
            F.col("backend_port").alias("i_port"),
            "launched_at",
            "retired_at",
        )
    )
    serving = (
        (F.col("ip") == F.col("i_ip"))
        & (F.col("port") == F.col("i_port"))
        & (F.col("launched_at") <= F.col("timestamp"))
        & (F.col("retired_at").isNull() | (F.col("timestamp") < F.col("retired_at")))
    )
    matched = rows.join(inst, serving, "left")
    bt = F.col("backend_processing_time")
    return matched.groupBy("backend", "instance_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("elb_status_code") >= 500, 1)).alias("errors"),
        F.avg(F.when(bt >= 0, bt)).alias("avg_backend_time"),
    )


def latency_percentiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile backend time per backend.

    ``percentile_approx`` keeps a mergeable quantile summary per group, built
    map-side; its answers are values of the group, with rank error at most
    ``1 / accuracy`` of the group size.
    """
    rows = _answered(requests).where(F.col("backend_processing_time") >= 0)
    agg = rows.groupBy("backend").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("backend_processing_time", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "backend",
        "requests",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
    )
