"""Approximate answers within their error bounds; predictions beat their baselines."""

from __future__ import annotations

import math

import pytest

from clickwise.functions.fields import endpoint_ip
from clickwise.plans import  sessions
from clickwise.sources import tables
from compare import data_dir

SCALES = ["sf0.01", "odd"]


def test_backend_latency_percentiles(spark):
    base = data_dir("sf0.01")
    got = {r.backend: r for r in gaps_backend(spark, base)}
    req = tables.requests(spark, base).where("backend IS NOT NULL AND backend <> '-' AND backend_processing_time >= 0")
    groups = {}
    for r in req.select("backend", "backend_processing_time").collect():
        groups.setdefault(r.backend, []).append(r.backend_processing_time)
    assert set(groups) == set(got)
    for b, values in groups.items():
        values.sort()
        n = len(values)
        assert got[b].requests == n
        for q, v in ((0.5, got[b].p50), (0.95, got[b].p95), (0.99, got[b].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)


def gaps_backend(spark, base):
    from clickwise.plans import quality

    return quality.backend_latency_percentiles(spark, base).collect()
