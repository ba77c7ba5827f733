"""Session state and daily reports: second deliveries, moved anchors, and jobs that die before they switch."""

from __future__ import annotations

import datetime as dt

import pytest

from clickwise.operators.parse import parsed_requests
from clickwise.operators.sessions import Sessions
from clickwise.plans import daily_reports, reports
from clickwise.sources import tables
from compare import data_dir

COLUMNS = ["client_ip", "user_agent", "window_start", "session_start", "session_end", "counts", "session_length"]


class Died(Exception):
    pass


def die(*_, **__):
    raise Died


def found(df):
    return sorted(df.select(*COLUMNS).collect())


def full(requests):
    return found(Sessions(parsed_requests(requests)).summary())


@pytest.fixture(scope="module")
def notices(spark):
    rows = [(f, dt.datetime(2026, 5, 11, h, tzinfo=dt.timezone.utc)) for f, h in (("a", 6), ("b", 7), ("c", 7), ("d", 9))]
    return spark.createDataFrame(rows, "log_file string, delivered_at timestamp")


def test_daily_reports_without_lines(spark, scratch):
    base = data_dir("odd")
    lines, files = tables.log_lines(spark, base).limit(0), tables.log_files(spark, base)
    assert daily_reports.refresh_reports(spark, lines, files, scratch).collect() == []
