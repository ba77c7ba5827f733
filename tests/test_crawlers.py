"""Crawlers with browser agents stand out among people; visitors and hits are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clickwise.operators import crawlers
from clickwise.operators.sessions import Sessions

BASE = dt.datetime(2026, 5, 11, 6, 0, 0, tzinfo=dt.timezone.utc)
BROWSER = "Mozilla/5.0 (X11; Linux x86_64) Kestrel/62.0"
SCHEMA = "client_ip string, user_agent string, timestamp timestamp, request_url string"


def person(ip, rng, pages):
    """Visits in bursts, with page assets, and returns to favourite pages."""
    second, hits = rng.random() * 20_000, []
    for _ in range(pages):
        second += rng.expovariate(1 / 20) + (rng.expovariate(1 / 7000) if rng.random() < 0.1 else 0)
        page = int(rng.paretovariate(0.8))
        hits.append((ip, BROWSER, BASE + dt.timedelta(seconds=second), f"https://shop/product/{page}"))
        for i in range(rng.choice((0, 0, 1, 1, 2))):
            hits.append((ip, BROWSER, BASE + dt.timedelta(seconds=second + i / 5), f"https://shop/img/{page}-{i}.jpg?w=8"))
    return hits


def crawler(ip, agent, rng, pages, pause):
    """Every page once, no assets, at an almost even pace."""
    times = [BASE + dt.timedelta(seconds=i * pause + rng.random() * pause / 3) for i in range(pages)]
    return [(ip, agent, t, f"https://shop/product/{i}") for i, t in enumerate(times)]


@pytest.fixture(scope="module")
def log(spark):
    rng = random.Random(5)
    people = [h for i in range(150) for h in person(f"10.0.0.{i}", rng, rng.choice((1, 5, 20, 60, 300)))]
    disguised = crawler("10.1.0.1", BROWSER, rng, 2000, 3) + crawler("10.1.0.2", BROWSER, rng, 60, 1200)
    declared = crawler("10.1.0.3", "Mozilla/5.0 (compatible; PageBot/1.0; +https://bot.example)", rng, 500, 2)
    odd = [(None, BROWSER, BASE, "/"), ("10.2.0.1", None, BASE, "/"), ("10.2.0.2", BROWSER, None, "/")]
    odd += [("10.2.0.3", BROWSER, BASE, None)] * 50
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    return frame(people + disguised + declared + odd), frame(people + declared + odd)


def test_disguised_crawlers_are_found_and_people_left_alone(log):
    scored = crawlers.score_browser_agents(log[0])
    rows = {r.client_ip: r for r in scored.collect()}
    assert {ip for ip, r in rows.items() if r.crawler} == {"10.1.0.1", "10.1.0.2"}
    assert len(rows) == 150 + 2 + 1  # declared crawlers and hits without address, agent or time are left out
    assert rows["10.2.0.3"].requests == 50 and rows["10.2.0.3"].score is None


def test_session_reports_can_leave_them_out(log):
    everyone, without = log
    kept = crawlers.without_crawlers(everyone, crawlers.score_browser_agents(everyone))
    assert kept.columns == everyone.columns
    assert kept.exceptAll(without).isEmpty() and without.exceptAll(kept).isEmpty()
    assert Sessions(kept, ids=False).summary().where("client_ip like '10.1.0.1'").isEmpty()


def test_an_empty_log_has_no_crawlers(spark):
    assert crawlers.score_browser_agents(spark.createDataFrame([], SCHEMA)).isEmpty()
