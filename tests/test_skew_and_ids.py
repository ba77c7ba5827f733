"""Hot visitors split over salted tasks give the same sessions; ids are stable."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickwise.operators import ids, skew
from clickwise.operators.sessions import Sessions
from clickwise.plans import sessions as session_plans
from compare import data_dir

BASE = dt.datetime(2026, 5, 11, 6, 0, 0, tzinfo=dt.timezone.utc)


def _hits(spark):
    rows = []
    # One very active visitor with many repeated rows, and a few quiet ones.
    for i in range(400):
        rows.append(("100.64.12.7", "Bot/1.0", BASE + dt.timedelta(seconds=(i * 7) % 2000), f"/p{i % 5}"))
    for i in range(60):
        rows.append(("100.64.12.7", "Bot/1.0", BASE + dt.timedelta(seconds=900), "/same"))
    for ip in ("10.0.0.1", "10.0.0.2"):
        for s in (0, 450, 900, 1800, 2700):
            rows.append((ip, "Desk", BASE + dt.timedelta(seconds=s), None))
    return spark.createDataFrame(rows, "client_ip string, user_agent string, timestamp timestamp, request_url string")


def _sorted(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda r: tuple((v is not None, "" if v is None else str(v)) for v in r))


def test_salted_join_matches_unsplit(spark):
    parsed = _hits(spark)
    cols = ["session_id", "client_ip", "user_agent", "window_start", "session_start", "session_end", "counts"]
    plain = Sessions(parsed, 900, rows_per_task=10**9)
    split = Sessions(parsed, 900, rows_per_task=7)
    assert _sorted(split.summary(), cols) == _sorted(plain.summary(), cols)
    ucols = ["session_id", "unique_hits"]
    assert _sorted(split.unique_urls(), ucols) == _sorted(plain.unique_urls(), ucols)
    assert split.sessionized(("timestamp", "client_ip", "user_agent")).count() == plain.sessionized(
        ("timestamp", "client_ip", "user_agent")
    ).count()


def test_hot_keys_are_split(spark):
    large = spark.createDataFrame([("a", i) for i in range(100)] + [("b", 1)], "k string, v int")
    per_key = spark.createDataFrame([("a", 100, "A"), ("b", 1, "B")], "k string, w long, label string")
    joined = skew.join_split_hot_keys(large, per_key, ["k"], "w", skew.row_salt(), limit=10)
    assert joined.count() == 101
    assert joined.where(F.col("label") == "A").count() == 100


def test_ids_do_not_depend_on_partitioning(spark):
    base = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _sorted(session_plans.visitor_ids(spark, base), ["client_ip", "user_agent", "client_id"])
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _sorted(session_plans.visitor_ids(spark, base), ["client_ip", "user_agent", "client_id"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
    assert len({r[2] for r in a}) == len(a)


def test_long_spans_keep_session_ids_apart(spark, monkeypatch):
    monkeypatch.setattr(ids, "BUCKET_DIGITS", 1)  # several visitors share each bucket
    rows = [(f"10.0.0.{i}", "Desk", BASE + dt.timedelta(days=day), None) for i in range(40) for day in (0, 200 + i)]
    hits = spark.createDataFrame(rows, "client_ip string, user_agent string, timestamp timestamp, request_url string")
    found = Sessions(hits, 1).summary().select("client_id", "session_id").collect()
    # The first hit has one window; the last lies on a boundary and has two.
    assert len({r.session_id for r in found}) == len(found) == 120
    last = {}
    for r in found:
        last[r.client_id] = max(r.session_id, last.get(r.client_id, 0))
    starts = sorted(last)
    assert len(starts) == 40 and all(last[a] < b for a, b in zip(starts, starts[1:]))


def test_numbering_visitors_starts_no_job(spark):
    spark.sparkContext.setJobGroup("numbering", "building the query")
    try:
        session_plans.visitor_ids(spark, data_dir("odd"))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("numbering")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
