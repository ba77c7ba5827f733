"""Properties of the session tables and the shape of their plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickwise.plans import quality, reports, sessions
from compare import data_dir


@pytest.fixture(scope="module")
def odd_sessions(spark):
    return sessions.request_sessions(spark, data_dir("odd"))


def test_lengths_and_counts_are_bounded(odd_sessions):
    summary = odd_sessions.summary()
    assert summary.where((F.col("session_length") < 0) | (F.col("session_length") > 900)).count() == 0
    joined = summary.join(odd_sessions.unique_urls().select("session_id", "unique_hits"), "session_id")
    assert joined.where(F.col("unique_hits") > F.col("counts")).count() == 0
    assert joined.count() == summary.count()


def test_sessionized_rows_are_valid_plus_boundary_hits(spark, odd_sessions):
    audit = sessions.boundary_hit_audit(spark, data_dir("odd")).first()
    assert audit.sessionized_rows == audit.valid_hits + audit.boundary_hits
    sessionized = odd_sessions.sessionized(("timestamp", "client_ip", "user_agent"))
    assert sessionized.count() == audit.sessionized_rows
    assert odd_sessions.summary().agg(F.sum("counts")).first()[0] == audit.sessionized_rows


def test_results_do_not_depend_on_shuffle_partitions(spark):
    base = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    cols = ["session_id", "client_id", "window_start", "session_start", "counts"]
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        a = sorted(tuple(r) for r in sessions.session_summary(spark, base).select(*cols).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(tuple(r) for r in sessions.session_summary(spark, base).select(*cols).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_scans_read_only_needed_columns(spark):
    plan = sessions.session_summary(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<timestamp:timestamp,client:string,user_agent:string>" in plan
    assert "PushedFilters: [IsNotNull(client), IsNotNull(timestamp), IsNotNull(user_agent)]" in plan


def test_report_files_are_tab_separated_with_header(spark, scratch):
    from clickwise.sources import tables

    root = f"{scratch}/r"
    reports.run_report_batch(spark, tables.log_lines(spark, data_dir("sf0.001")), root)
    text = spark.read.text(f"{root}/unique_hits").collect()
    assert text[0].value == "session_id\tclient_ip\tuser_agent\tunique_hits"
