"""Fixed-window session rules on twelve hand-checkable hits.

Times are seconds after a whole-second base; the interval is 900.  The cases
cover repeated URLs, hits on a window boundary, an empty window, a second
agent on one address, a query string, a single hit with agent '-' and a NULL
URL, a NULL agent, and two hits two seconds apart in different sessions.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickwise.operators import metrics
from clickwise.operators.sessions import Sessions

BASE = dt.datetime(2026, 5, 11, 6, 0, 0, tzinfo=dt.timezone.utc)

HITS = [
    ("192.0.2.1", "A", 0, "/a"),
    ("192.0.2.1", "A", 100, "/a"),
    ("192.0.2.1", "A", 900, "/b"),
    ("192.0.2.1", "A", 1000, "/c"),
    ("192.0.2.1", "A", 3600, "/a"),
    ("192.0.2.1", "B", 50, "/a"),
    ("192.0.2.1", "B", 350, "/a?x=1"),
    ("192.0.2.2", "-", 10, None),
    ("192.0.2.3", None, 20, "/a"),
    ("192.0.2.4", "A", 0, "/a"),
    ("192.0.2.4", "A", 899, "/b"),
    ("192.0.2.4", "A", 901, "/b"),
]

# (client_ip, user_agent, window index, first, last, counts, length, unique URLs)
EXPECTED = {
    ("192.0.2.1", "A", 0): (0, 900, 3, 900, 2),
    ("192.0.2.1", "A", 1): (900, 1000, 2, 100, 2),
    ("192.0.2.1", "A", 3): (3600, 3600, 1, 0, 1),
    ("192.0.2.1", "A", 4): (3600, 3600, 1, 0, 1),
    ("192.0.2.1", "B", 0): (50, 350, 2, 300, 2),
    ("192.0.2.2", "-", 0): (10, 10, 1, 0, 0),
    ("192.0.2.4", "A", 0): (0, 899, 2, 899, 2),
    ("192.0.2.4", "A", 1): (901, 901, 1, 0, 1),
}


@pytest.fixture()
def parsed(spark):
    rows = [(ip, ua, BASE + dt.timedelta(seconds=s), url) for ip, ua, s, url in HITS]
    return spark.createDataFrame(rows, "client_ip string, user_agent string, timestamp timestamp, request_url string")


def _rel(row, t0_of):
    base = int(BASE.timestamp())
    t0 = t0_of[(row.client_ip, row.user_agent)]
    return (row.client_ip, row.user_agent, (row.window_start - base - t0) // 900)


def test_summary_and_unique_urls(spark, parsed):
    s = Sessions(parsed, 900)
    base = int(BASE.timestamp())
    t0_of = {("192.0.2.1", "A"): 0, ("192.0.2.1", "B"): 50, ("192.0.2.2", "-"): 10, ("192.0.2.4", "A"): 0}
    summary = {_rel(r, t0_of): r for r in s.summary().collect()}
    unique = {_rel(r, t0_of): r.unique_hits for r in s.unique_urls().collect()}
    assert set(summary) == set(EXPECTED)
    for key, (first, last, counts, length, uniq) in EXPECTED.items():
        r = summary[key]
        assert (r.session_start - base, r.session_end - base, r.counts, r.session_length) == (
            first, last, counts, length
        )
        assert unique[key] == uniq
    avg = metrics.average_length(s.summary()).collect()[0].avg_length
    assert avg == pytest.approx(274.875)
    engagement = {r.client_ip: r.length for r in metrics.ip_engagement(s.summary()).collect()}
    assert engagement == {"192.0.2.1": 1300, "192.0.2.4": 899, "192.0.2.2": 0}


def test_grid_and_sessionized_counts(spark, parsed):
    s = Sessions(parsed, 900)
    assert s.grid().count() == 15
    sessionized = s.sessionized(("timestamp", "client_ip", "user_agent", "request_url"))
    assert sessionized.count() == 13
    ids = sessionized.groupBy("session_id").agg(F.countDistinct("client_id", "window_start").alias("n"))
    assert ids.where("n > 1").count() == 0


def test_half_open_windows_give_other_answer(spark, parsed):
    s = Sessions(parsed, 900)
    half = s.summary(closed=False)
    assert half.count() == 7
    assert metrics.average_length(half).collect()[0].avg_length == pytest.approx(1399 / 7)


def test_interval_must_be_positive(parsed):
    with pytest.raises(ValueError):
        Sessions(parsed, 0)
