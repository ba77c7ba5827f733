"""Paths, steps and the checkout within sessions: one busy session, hits at the same instant; and large text exports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from clickwise.operators.sessions import Sessions
from clickwise.sources import tsv

BASE = dt.datetime(2026, 5, 11, 6, 0, 0, tzinfo=dt.timezone.utc)
SCHEMA = "client_ip string, user_agent string, timestamp timestamp, request_url string"


def sessions(spark, hits):
    rows = [(ip, "agent", BASE + dt.timedelta(seconds=s), url) for ip, s, url in hits]
    return Sessions(spark.createDataFrame(rows, SCHEMA), ids=False)


@pytest.fixture(scope="module")
def busy(spark):
    """One visitor with 60,000 hits in a quarter of an hour, several at the same instant."""
    micros = F.unix_micros(F.lit(BASE)) + F.pmod(F.col("id") * 7919, F.lit(40_000)) * 20_000
    return spark.range(60_000).select(
        F.lit("10.0.0.1").alias("client_ip"),
        F.lit("agent").alias("user_agent"),
        F.timestamp_micros(micros).alias("timestamp"),
        F.concat(F.lit("/p"), F.pmod(F.hash("id"), F.lit(50))).alias("request_url"),
    )


def test_one_large_file_is_read_in_parts(spark, scratch):
    text = F.concat(F.lit("line\nbreak\r\n\\n "), F.col("id").cast("string"), F.lit("\\"))
    rows = spark.range(30_000).select("id", text.alias("text"))
    tsv.write_tsv(rows, f"{scratch}/out", files=1)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
        read = tsv.read_tsv(spark, f"{scratch}/out", rows.schema)
        assert read.select(F.spark_partition_id()).distinct().count() > 3
        assert read.exceptAll(rows).isEmpty() and read.count() == 30_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
