"""Session queries over the typed request log of a table folder.

Each function takes a SparkSession and the folder holding the tables, and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import metrics
from clickwise.operators.parse import PARSED_COLUMNS, parsed_requests
from clickwise.operators.sessions import VISITOR, Sessions
from clickwise.sources import tables


def request_sessions(spark: SparkSession, base_dir: str, interval: int = 900, ids: bool = True) -> Sessions:
    return Sessions(parsed_requests(tables.requests(spark, base_dir)), interval, ids=ids)


def plain_sessions(spark: SparkSession, base_dir: str) -> Sessions:
    """Sessions for reports that show no ids, so visitors need no numbering."""
    return request_sessions(spark, base_dir, ids=False)


def plain_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return plain_sessions(spark, base_dir).summary()


def visitor_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last hit second of every (client_ip, user_agent) pair."""
    from clickwise.operators.sessions import visitor_spans as spans

    return spans(parsed_requests(tables.requests(spark, base_dir))).drop("hits")


def visitor_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """A unique, repeatable integer key per visitor."""
    return request_sessions(spark, base_dir).visitor_table.select(*VISITOR, "client_id")


def window_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start second of every candidate window of every visitor."""
    return plain_sessions(spark, base_dir).window_starts().select(*VISITOR, "window_start")


def session_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate session, empty ones included, with bounds and ids."""
    return request_sessions(spark, base_dir).grid()


def sessionize(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sessionized log: one row per valid hit and 900-second window holding it."""
    return request_sessions(spark, base_dir).sessionized(PARSED_COLUMNS)


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return request_sessions(spark, base_dir).summary()


def session_url_first_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return request_sessions(spark, base_dir).url_first_hits()


def unique_url_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return request_sessions(spark, base_dir).unique_urls()


def ip_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.ip_engagement(plain_summary(spark, base_dir))


def most_engaged_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.most_engaged(plain_summary(spark, base_dir)).select(
        F.col("rank").cast("int"), "client_ip", "length"
    )


def avg_session_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.average_length(plain_summary(spark, base_dir))



def half_open_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session summaries with half-open windows: each hit in exactly one session."""
    return plain_sessions(spark, base_dir).summary(closed=False).select(
        *VISITOR, "window_start", "session_start", "session_end", "counts", "session_length"
    )


def session_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.length_histogram(plain_summary(spark, base_dir))


def unique_hits_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.unique_hits_distribution(plain_sessions(spark, base_dir).unique_urls())


def sessions_per_visitor(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.sessions_per_visitor(plain_summary(spark, base_dir))


def avg_session_length_per_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.avg_length_per_ip(plain_summary(spark, base_dir))


def top_sessions_by_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.top_sessions_by_hits(plain_sessions(spark, base_dir).summary_with_urls()).select(
        F.col("rank").cast("int"), "client_ip", "user_agent", "window_start", "counts", "unique_hits"
    )


def hourly_session_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.hourly_sessions(plain_sessions(spark, base_dir).summary_with_urls())


def ip_session_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.ip_session_features(plain_sessions(spark, base_dir).summary_with_urls())


def session_interval_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions and mean length at windows of 5, 10, 15, 30 and 60 minutes."""
    from clickwise.operators.sessions import interval_sweep

    return interval_sweep(plain_sessions(spark, base_dir), (300, 600, 900, 1800, 3600))


def deduped_session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session summaries after dropping repeated deliveries and repeated lines."""
    distinct = tables.requests(spark, base_dir).distinct()
    return Sessions(parsed_requests(distinct), ids=False).summary().select(
        *VISITOR, "window_start", "session_start", "session_end", "counts", "session_length"
    )


def boundary_hit_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    from clickwise.operators.audits import boundary_hits

    return boundary_hits(plain_sessions(spark, base_dir))


def empty_window_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    from clickwise.operators.audits import empty_windows

    return empty_windows(plain_sessions(spark, base_dir))


def shared_ip_agents(spark: SparkSession, base_dir: str) -> DataFrame:
    from clickwise.operators.audits import shared_addresses

    return shared_addresses(plain_sessions(spark, base_dir))



def bounce_rate_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of single-hit sessions among the sessions starting in each UTC hour."""
    return metrics.bounce_rates(plain_summary(spark, base_dir))


def entry_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty URLs that most often open a fixed-window session."""
    return metrics.entry_pages(plain_sessions(spark, base_dir).url_first_hits())


# --- DuckDB statements of the same results, over views named after the tables.
# They build sessions the slow, literal way (a grid of candidate windows joined
# to hits on a time range), which checks the window arithmetic above.

_REQUESTS_PARSED_SQL = """
  SELECT "timestamp", elb,
         split_part(client, ':', 1) AS client_ip,
         try_cast(string_split(client, ':')[2] AS INTEGER) AS client_port,
         split_part(backend, ':', 1) AS backend_ip,
         try_cast(string_split(backend, ':')[2] AS INTEGER) AS backend_port,
         request_processing_time, backend_processing_time, response_processing_time,
         elb_status_code, backend_status_code, received_bytes, sent_bytes,
         string_split(request, ' ')[1] AS request_action,
         string_split(request, ' ')[2] AS request_url,
         string_split(request, ' ')[3] AS request_protocol,
         user_agent, ssl_cipher, ssl_protocol,
         epoch_us("timestamp") // 1000000 AS t
  FROM elb_requests
"""

# Visitors, candidate windows, sessionized hits, summaries and distinct URLs,
# over a CTE named parsed that has the parsed-log columns and t.
_SESSION_CTES_SQL = """
spans AS (
  SELECT client_ip, user_agent, min(t) AS ts, max(t) AS te, coalesce((max(t) - min(t)) // 900 + 2, 1) AS windows,
         CAST('0x' || left(md5(concat_ws(chr(9), client_ip, user_agent)), 5) AS BIGINT) AS bucket
  FROM parsed GROUP BY client_ip, user_agent
),
visitors AS (
  SELECT client_ip, user_agent, ts, te,
         CAST(bucket * 8796093022208 - windows + sum(windows) OVER (
           PARTITION BY bucket ORDER BY client_ip IS NULL OR user_agent IS NULL OR ts IS NULL,
           client_ip ASC NULLS FIRST, user_agent ASC NULLS FIRST ROWS UNBOUNDED PRECEDING) AS BIGINT) AS client_id
  FROM spans
),
grid AS (
  SELECT v.client_id, v.client_ip, v.user_agent, g.k,
         v.ts + g.k * 900 AS session_start, v.ts + g.k * 900 + 900 AS session_end,
         v.client_id + g.k AS session_id
  FROM visitors v, LATERAL (SELECT unnest(generate_series(0, (v.te - v.ts) // 900 + 1)) AS k) g
  WHERE v.ts IS NOT NULL
),
sessionized AS (
  SELECT g.session_id, g.client_id, g.client_ip, g.user_agent, g.session_start AS window_start,
         p.t, p.request_url
  FROM parsed p JOIN grid g
    ON p.client_ip = g.client_ip AND p.user_agent = g.user_agent
   AND p.t BETWEEN g.session_start AND g.session_end
),
summary AS (
  SELECT session_id, client_id, client_ip, user_agent, window_start,
         min(t) AS session_start, max(t) AS session_end, count(*) AS counts,
         max(t) - min(t) AS session_length
  FROM sessionized GROUP BY session_id, client_id, client_ip, user_agent, window_start
),
unique_hits AS (
  SELECT session_id, client_ip, user_agent, window_start, count(DISTINCT request_url) AS unique_hits
  FROM sessionized GROUP BY session_id, client_ip, user_agent, window_start
)
"""

_SESSION_BASE_SQL = "WITH parsed AS (" + _REQUESTS_PARSED_SQL + "),\n" + _SESSION_CTES_SQL


VISITOR_SPANS_SQL = _SESSION_BASE_SQL + """
SELECT client_ip, user_agent, ts AS timestamp_start, te AS timestamp_end FROM visitors
"""

VISITOR_IDS_SQL = _SESSION_BASE_SQL + """
SELECT client_ip, user_agent, client_id FROM visitors
"""

WINDOW_STARTS_SQL = _SESSION_BASE_SQL + """
SELECT client_ip, user_agent, session_start AS window_start FROM grid
"""

SESSION_GRID_SQL = _SESSION_BASE_SQL + """
SELECT client_id, client_ip, user_agent, session_start, session_end, session_id FROM grid
"""

SESSION_SUMMARY_SQL = _SESSION_BASE_SQL + """
SELECT * FROM summary
"""

SESSION_URL_FIRST_HITS_SQL = _SESSION_BASE_SQL + """
SELECT session_id, client_ip, user_agent, window_start, request_url, min(t) AS first_hit
FROM sessionized GROUP BY session_id, client_ip, user_agent, window_start, request_url
"""

UNIQUE_URL_HITS_SQL = _SESSION_BASE_SQL + """
SELECT * FROM unique_hits
"""

IP_ENGAGEMENT_SQL = _SESSION_BASE_SQL + """
SELECT client_ip, CAST(sum(session_length) AS BIGINT) AS length FROM summary GROUP BY client_ip
"""

MOST_ENGAGED_USERS_SQL = _SESSION_BASE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY length DESC, client_ip) AS INTEGER) AS rank, client_ip, length
FROM (SELECT client_ip, CAST(sum(session_length) AS BIGINT) AS length FROM summary GROUP BY client_ip)
ORDER BY length DESC, client_ip LIMIT 10
"""

AVG_SESSION_LENGTH_SQL = _SESSION_BASE_SQL + """
SELECT avg(session_length) AS avg_length FROM summary
"""

SESSIONIZE_SQL = _SESSION_BASE_SQL + """
SELECT g.session_id, g.client_id, g.session_start AS window_start, p.t AS "timestamp",
       p.elb, p.client_ip, p.client_port, p.backend_ip, p.backend_port,
       p.request_processing_time, p.backend_processing_time, p.response_processing_time,
       p.elb_status_code, p.backend_status_code, p.received_bytes, p.sent_bytes,
       p.request_action, p.request_url, p.request_protocol, p.user_agent, p.ssl_cipher, p.ssl_protocol
FROM parsed p JOIN grid g
  ON p.client_ip = g.client_ip AND p.user_agent = g.user_agent
 AND p.t BETWEEN g.session_start AND g.session_end
"""

HALF_OPEN_SESSIONS_SQL = _SESSION_BASE_SQL + """
SELECT h.client_ip, h.user_agent, v.ts + ((h.t - v.ts) // 900) * 900 AS window_start,
       min(h.t) AS session_start, max(h.t) AS session_end, count(*) AS counts, max(h.t) - min(h.t) AS session_length
FROM parsed h JOIN visitors v ON h.client_ip = v.client_ip AND h.user_agent = v.user_agent
WHERE h.t IS NOT NULL
GROUP BY ALL
"""

SESSION_LENGTH_HISTOGRAM_SQL = _SESSION_BASE_SQL + """
SELECT CAST(session_length // 60 AS INTEGER) AS bucket, count(*) AS sessions FROM summary GROUP BY ALL
"""

UNIQUE_HITS_DISTRIBUTION_SQL = _SESSION_BASE_SQL + """
SELECT unique_hits, count(*) AS sessions FROM unique_hits GROUP BY ALL
"""

SESSIONS_PER_VISITOR_SQL = _SESSION_BASE_SQL + """
SELECT client_ip, user_agent, count(*) AS sessions, CAST(sum(counts) AS BIGINT) AS hits,
       CAST(sum(session_length) AS BIGINT) AS total_length, max(session_length) AS longest
FROM summary GROUP BY ALL
"""

AVG_SESSION_LENGTH_PER_IP_SQL = _SESSION_BASE_SQL + """
SELECT client_ip, count(*) AS sessions, avg(session_length) AS avg_length FROM summary GROUP BY ALL
"""

TOP_SESSIONS_BY_HITS_SQL = _SESSION_BASE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY s.counts DESC, s.client_ip, s.user_agent, s.window_start) AS INTEGER) AS rank,
       s.client_ip, s.user_agent, s.window_start, s.counts, u.unique_hits
FROM summary s JOIN unique_hits u USING (session_id)
ORDER BY rank LIMIT 10
"""

HOURLY_SESSION_REPORT_SQL = _SESSION_BASE_SQL + """
SELECT date_trunc('hour', make_timestamp(s.session_start * 1000000)) AS hour_start, count(*) AS sessions,
       avg(s.session_length) AS avg_length, avg(u.unique_hits) AS avg_unique_hits
FROM summary s JOIN unique_hits u USING (session_id) GROUP BY ALL
"""

IP_SESSION_FEATURES_SQL = _SESSION_BASE_SQL + """
SELECT s.client_ip, count(*) AS sessions, avg(s.session_length) AS avg_length, max(s.session_length) AS max_length,
       CAST(sum(s.counts) AS BIGINT) AS hits, avg(u.unique_hits) AS avg_unique_hits,
       count(DISTINCT s.user_agent) AS agents, min(s.session_start) AS first_start
FROM summary s JOIN unique_hits u USING (session_id) GROUP BY ALL
"""

SESSION_INTERVAL_SWEEP_SQL = """
WITH parsed AS (
  SELECT split_part(client, ':', 1) AS client_ip, user_agent, epoch_us("timestamp") // 1000000 AS t
  FROM elb_requests WHERE "timestamp" IS NOT NULL AND client IS NOT NULL AND user_agent IS NOT NULL
),
anchored AS (
  SELECT *, min(t) OVER (PARTITION BY client_ip, user_agent) AS t0 FROM parsed
),
intervals AS (SELECT unnest([300, 600, 900, 1800, 3600]) AS i),
spans AS (
  SELECT i, client_ip, user_agent, t0, max(t) AS te FROM anchored, intervals GROUP BY ALL
),
grid AS (
  SELECT s.i, s.client_ip, s.user_agent, s.t0 + g.k * s.i AS ws
  FROM spans s, LATERAL (SELECT unnest(generate_series(0, (s.te - s.t0) // s.i + 1)) AS k) g
),
sess AS (
  SELECT g.i, g.client_ip, g.user_agent, g.ws, max(a.t) - min(a.t) AS len
  FROM grid g JOIN anchored a ON a.client_ip = g.client_ip AND a.user_agent = g.user_agent
   AND a.t BETWEEN g.ws AND g.ws + g.i
  GROUP BY ALL
)
SELECT CAST(i AS INTEGER) AS interval_s, count(*) AS sessions, avg(len) AS avg_length FROM sess GROUP BY i
"""

DEDUPED_SESSION_SUMMARY_SQL = _SESSION_BASE_SQL.replace(
    "FROM elb_requests", "FROM (SELECT DISTINCT * FROM elb_requests)"
) + """
SELECT client_ip, user_agent, window_start, session_start, session_end, counts, session_length FROM summary
"""

BOUNDARY_HIT_AUDIT_SQL = _SESSION_BASE_SQL + """
, valid AS (
  SELECT p.t, v.ts FROM parsed p JOIN visitors v USING (client_ip, user_agent)
  WHERE p.t IS NOT NULL AND p.client_ip IS NOT NULL AND p.user_agent IS NOT NULL
)
SELECT (SELECT count(*) FROM valid) AS valid_hits,
       (SELECT count(*) FROM valid WHERE t > ts AND (t - ts) % 900 = 0) AS boundary_hits,
       (SELECT count(*) FROM sessionized) AS sessionized_rows,
       (SELECT count(*) FROM summary) AS sessions,
       (SELECT count(*) FROM summary WHERE session_start = window_start + 900) AS boundary_only_sessions
"""

EMPTY_WINDOW_AUDIT_SQL = _SESSION_BASE_SQL + """
SELECT (SELECT count(*) FROM visitors) AS visitors,
       (SELECT count(*) FROM grid) AS grid_rows,
       (SELECT count(*) FROM summary) AS sessions,
       (SELECT count(*) FROM grid) - (SELECT count(*) FROM summary) AS empty_windows
"""

SHARED_IP_AGENTS_SQL = _SESSION_BASE_SQL + """
, hits AS (
  SELECT client_ip, count(DISTINCT user_agent) AS agents, count(*) AS hits FROM parsed
  WHERE t IS NOT NULL AND client_ip IS NOT NULL AND user_agent IS NOT NULL GROUP BY client_ip
)
SELECT h.client_ip, h.agents, h.hits, coalesce(s.sessions, 0) AS sessions
FROM hits h LEFT JOIN (SELECT client_ip, count(*) AS sessions FROM summary GROUP BY client_ip) s USING (client_ip)
WHERE h.agents >= 2
"""

BOUNCE_RATE_PER_HOUR_SQL = _SESSION_BASE_SQL + """
SELECT make_timestamp((session_start - session_start % 3600) * 1000000) AS hour_start, count(*) AS sessions,
       count(*) FILTER (WHERE counts = 1) AS bounces,
       (count(*) FILTER (WHERE counts = 1)) / count(*) AS bounce_rate
FROM summary GROUP BY ALL
"""

ENTRY_PAGES_SQL = _SESSION_BASE_SQL + """
, firsts AS (
  SELECT session_id, min(t) AS first FROM sessionized GROUP BY session_id
),
entries AS (
  SELECT s.session_id, min(s.request_url) AS request_url
  FROM sessionized s JOIN firsts f ON s.session_id = f.session_id AND s.t = f.first
  WHERE s.request_url IS NOT NULL GROUP BY s.session_id
),
counted AS (SELECT request_url, count(*) AS sessions FROM entries GROUP BY request_url)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, request_url) AS INTEGER) AS rank, request_url, sessions
FROM counted ORDER BY rank LIMIT 20
"""
