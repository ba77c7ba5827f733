"""Tab-separated folders read back without loss; hour partitions replaced alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickwise.plans import reports
from clickwise.sources import partitioned, tables, tsv
from compare import data_dir

UTC = dt.timezone.utc


def _odd_requests(spark):
    # Made-up rows with the awkward values a log can hold.
    t = dt.datetime(2026, 5, 11, 6, 0, 0, 123456, tzinfo=UTC)
    rows = [
        (t, "lb", "10.0.0.1:1", "-", -1.0, -1.0, -1.0, 504, None, 0, 3_000_000_000,
         'GET https://x/a?q="1" HTTP/1.1', '  "quoted"\tagent ', "-", "-", "f1"),
        (None, "lb", None, None, None, None, None, None, None, None, None, None, "", "", None, "f1"),
        (t, "lb", "2001:db8::1:443", "10.0.0.2:80", 2.2e-05, 0.1, 1e-07, 200, 200, 5, 7,
         "GET https://x/ü\nline HTTP/1.1", "Agent, with comma; ünïcode", "AES", "TLSv1.2", "f2"),
    ]
    return spark.createDataFrame(rows, tables.REQUESTS_SCHEMA)


def test_tsv_round_trip_is_exact(spark, scratch):
    df = _odd_requests(spark)
    path = f"{scratch}/requests_tsv"
    tsv.write_tsv(df, path, files=2)
    back = tsv.read_tsv(spark, path, tables.REQUESTS_SCHEMA)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    with pytest.raises(Exception):
        tsv.write_tsv(df, path, files=1)


def test_tsv_export_of_table_round_trips(spark):
    base = data_dir("odd")
    back = reports.tsv_export(spark, base)
    original = tables.requests(spark, base)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_hourly_write_replaces_only_touched_hours(spark, scratch):
    df = tables.requests(spark, data_dir("odd"))
    path = f"{scratch}/by_hour"
    partitioned.write_hourly(df, path)
    before = {(r.event_date, r.event_hour): r.rows for r in partitioned.partition_counts(spark, path).collect()}
    one_hour = df.where(F.hour("timestamp") == 7).limit(5)
    partitioned.write_hourly(one_hour, path)
    after = {(r.event_date, r.event_hour): r.rows for r in partitioned.partition_counts(spark, path).collect()}
    changed = {k for k in before if before[k] != after.get(k)}
    assert all(k[1] == 7 for k in changed)
    assert sum(v for k, v in after.items() if k[1] == 7) == 5
    assert (None, None) in before


def test_report_batch_totals_and_existing_folder(spark, scratch):
    lines = tables.log_lines(spark, data_dir("sf0.001"))
    root = f"{scratch}/reports"
    summary = {r.report: r for r in reports.run_report_batch(spark, lines, root).collect()}
    assert set(summary) == {"sessionized_log", "unique_hits", "engaged_user", "avg_session_length"}
    assert 0 < summary["engaged_user"].row_count <= 10
    top = [tuple(r) for r in reports.read_report(spark, root, "engaged_user").collect()]
    assert top == sorted(top, key=lambda r: (-r[1], r[0]))
    with pytest.raises(Exception):
        reports.run_report_batch(spark, lines, root)
