"""Declared schemas and readers of the access-log tables.

Every reader takes the folder that holds the tables as an argument and reads
Parquet with a declared schema, so Spark never infers types and column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Typed request log of the web shop balancers, one row per logged request.
REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("elb", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("backend", T.StringType()),
        T.StructField("request_processing_time", T.DoubleType()),
        T.StructField("backend_processing_time", T.DoubleType()),
        T.StructField("response_processing_time", T.DoubleType()),
        T.StructField("elb_status_code", T.IntegerType()),
        T.StructField("backend_status_code", T.IntegerType()),
        T.StructField("received_bytes", T.LongType()),
        T.StructField("sent_bytes", T.LongType()),
        T.StructField("request", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("ssl_cipher", T.StringType()),
        T.StructField("ssl_protocol", T.StringType()),
        T.StructField("log_file", T.StringType()),
    ]
)

# Raw text lines of the partner API balancer, still in the balancer's format.
LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# One row per delivery notice of a log file.
LOG_FILES_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("elb", T.StringType()),
        T.StructField("node_ip", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("byte_count", T.LongType()),
    ]
)

LB_NODES_SCHEMA = T.StructType(
    [
        T.StructField("node_ip", T.StringType()),
        T.StructField("elb", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("scheme", T.StringType()),
        T.StructField("idle_timeout_s", T.IntegerType()),
    ]
)

BACKEND_INSTANCES_SCHEMA = T.StructType(
    [
        T.StructField("instance_id", T.StringType()),
        T.StructField("backend_ip", T.StringType()),
        T.StructField("backend_port", T.IntegerType()),
        T.StructField("pool", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("launched_at", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "elb_requests": REQUESTS_SCHEMA,
    "elb_log_lines": LOG_LINES_SCHEMA,
    "log_files": LOG_FILES_SCHEMA,
    "lb_nodes": LB_NODES_SCHEMA,
    "backend_instances": BACKEND_INSTANCES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "elb_requests")


def log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "elb_log_lines")


def log_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_files")


def lb_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lb_nodes")


def backend_instances(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "backend_instances")
