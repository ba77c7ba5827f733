"""Data-quality, delivery and backend queries over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import audits, backends, delivery, skew
from clickwise.sources import tables


def log_field_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.field_rule_violations(tables.requests(spark, base_dir))


def dropped_hits_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.dropped_hits(tables.requests(spark, base_dir))


def duplicate_delivery_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct request row over all 16 columns, NULLs equal.

    ``distinct`` is an aggregation on every column combined map-side, so a
    file delivered many times collapses before it is shuffled.
    """
    return tables.requests(spark, base_dir).distinct()


def late_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.late_rows(
        tables.requests(spark, base_dir), tables.log_files(spark, base_dir), skew.rows_per_task(spark)
    )


def zone_load_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.zone_load(
        tables.requests(spark, base_dir), tables.log_files(spark, base_dir), tables.lb_nodes(spark, base_dir)
    )


def delivery_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.delivery_delays(tables.log_files(spark, base_dir))


def log_file_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.file_completeness(tables.log_files(spark, base_dir), tables.log_lines(spark, base_dir))


def backend_health_by_instance(spark: SparkSession, base_dir: str) -> DataFrame:
    return backends.health_by_instance(
        tables.requests(spark, base_dir), tables.backend_instances(spark, base_dir)
    )


def backend_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return backends.latency_percentiles(tables.requests(spark, base_dir))


# --- DuckDB statements of the same results.

LOG_FIELD_VALIDATION_SQL = """
WITH r AS (
  SELECT *, string_split(request, ' ') AS parts FROM elb_requests
),
c AS (
  SELECT
    count(*) FILTER (WHERE "timestamp" IS NULL) AS timestamp_null,
    count(*) FILTER (WHERE client IS NULL) AS client_null,
    count(*) FILTER (WHERE user_agent IS NULL) AS agent_null,
    count(*) FILTER (WHERE request IS NULL OR len(parts) <> 3
                     OR NOT (lower(parts[2]) LIKE 'http://%' OR lower(parts[2]) LIKE 'https://%')) AS request_malformed,
    count(*) FILTER (WHERE backend = '-') AS no_backend,
    count(*) FILTER (WHERE request_processing_time < 0 OR backend_processing_time < 0
                     OR response_processing_time < 0) AS negative_time,
    count(*) FILTER (WHERE received_bytes > 2147483647 OR sent_bytes > 2147483647) AS bytes_over_int
  FROM r
)
SELECT * FROM (UNPIVOT c ON COLUMNS(*) INTO NAME rule VALUE rows)
"""

DROPPED_HITS_AUDIT_SQL = """
WITH c AS (
  SELECT
    count(*) FILTER (WHERE "timestamp" IS NULL) AS timestamp_null,
    count(*) FILTER (WHERE "timestamp" IS NOT NULL AND client IS NULL) AS client_null,
    count(*) FILTER (WHERE "timestamp" IS NOT NULL AND client IS NOT NULL AND user_agent IS NULL) AS agent_null,
    count(*) FILTER (WHERE "timestamp" IS NOT NULL AND client IS NOT NULL AND user_agent IS NOT NULL) AS kept
  FROM elb_requests
)
SELECT * FROM (UNPIVOT c ON COLUMNS(*) INTO NAME cause VALUE rows)
"""

DUPLICATE_DELIVERY_DEDUP_SQL = """
SELECT DISTINCT * FROM elb_requests
"""

LATE_ROW_AUDIT_SQL = """
WITH f AS (SELECT log_file, min(window_start) AS window_start FROM log_files GROUP BY log_file)
SELECT r.log_file, count(*) AS late_rows,
       max((epoch_us(f.window_start) - epoch_us(r."timestamp")) // 1000000) AS max_lateness_s
FROM elb_requests r JOIN f USING (log_file)
WHERE r."timestamp" IS NOT NULL AND r."timestamp" < f.window_start
GROUP BY r.log_file
"""

ZONE_LOAD_PER_HOUR_SQL = """
WITH f AS (SELECT log_file, min(node_ip) AS node_ip FROM log_files GROUP BY log_file)
SELECT n.zone, date_trunc('hour', r."timestamp") AS hour_start, count(*) AS requests
FROM elb_requests r LEFT JOIN f USING (log_file) LEFT JOIN lb_nodes n ON n.node_ip = f.node_ip
WHERE r."timestamp" IS NOT NULL
GROUP BY ALL
"""

DELIVERY_DELAY_REPORT_SQL = """
WITH f AS (
  SELECT elb, log_file, min(delivered_at) AS delivered_at, min(window_start) AS window_start
  FROM log_files WHERE byte_count IS NOT NULL GROUP BY ALL
),
d AS (
  SELECT elb, (epoch_us(delivered_at) - epoch_us(window_start) - 300000000) / 1000000.0 AS delay FROM f
)
SELECT elb, count(*) AS files, avg(delay) AS avg_delay_s, max(delay) AS max_delay_s FROM d GROUP BY elb
"""

LOG_FILE_COMPLETENESS_SQL = """
WITH a AS (
  SELECT log_file, max(line_count) AS expected_lines, count(*) AS notices
  FROM log_files WHERE elb = 'partner-api-lb' GROUP BY log_file
),
found AS (SELECT log_file, count(DISTINCT line_no) AS found_lines FROM elb_log_lines GROUP BY log_file),
listed AS (
  SELECT a.log_file, a.expected_lines, coalesce(found.found_lines, 0) AS found_lines, a.notices
  FROM a LEFT JOIN found USING (log_file)
)
SELECT log_file, expected_lines, found_lines, notices,
       CASE WHEN found_lines = 0 THEN 'missing' WHEN found_lines < expected_lines THEN 'short'
            WHEN found_lines > expected_lines THEN 'extra' ELSE 'complete' END AS status
FROM listed
UNION ALL
SELECT log_file, 0, found_lines, 0, 'unannounced' FROM found
WHERE log_file NOT IN (SELECT log_file FROM log_files)
"""

BACKEND_HEALTH_BY_INSTANCE_SQL = """
WITH r AS (
  SELECT backend, "timestamp", elb_status_code, backend_processing_time,
         split_part(backend, ':', 1) AS ip, try_cast(string_split(backend, ':')[2] AS INTEGER) AS port
  FROM elb_requests WHERE backend IS NOT NULL AND backend <> '-'
)
SELECT r.backend, i.instance_id, count(*) AS requests,
       count(*) FILTER (WHERE r.elb_status_code >= 500) AS errors,
       avg(r.backend_processing_time) FILTER (WHERE r.backend_processing_time >= 0) AS avg_backend_time
FROM r LEFT JOIN backend_instances i
  ON i.backend_ip = r.ip AND i.backend_port = r.port AND i.launched_at <= r."timestamp"
 AND (i.retired_at IS NULL OR r."timestamp" < i.retired_at)
GROUP BY ALL
"""
