"""Ingest queries: raw partner-API log text to typed and parsed tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise import storage
from clickwise.functions import fields as fx
from clickwise.operators import parse
from clickwise.sources import tables


def log_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-empty raw line as the 15 typed fields, malformed ones flagged."""
    return parse.scan_lines(tables.log_lines(spark, base_dir))


def log_scan_permissive_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines read as a permissive CSV reader would, partial rows kept."""
    return parse.scan_lines_permissive(tables.log_lines(spark, base_dir))


def split_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    req = tables.requests(spark, base_dir)
    return req.select(
        "log_file",
        fx.endpoint_ip(F.col("client")).alias("client_ip"),
        fx.endpoint_port(F.col("client")).alias("client_port"),
        fx.endpoint_ip(F.col("backend")).alias("backend_ip"),
        fx.endpoint_port(F.col("backend")).alias("backend_port"),
    )


def split_request(spark: SparkSession, base_dir: str) -> DataFrame:
    req = tables.requests(spark, base_dir)
    return req.select(
        "log_file",
        fx.request_part(F.col("request"), 0).alias("request_action"),
        fx.request_part(F.col("request"), 1).alias("request_url"),
        fx.request_part(F.col("request"), 2).alias("request_protocol"),
    )


def write_parsed(parsed: DataFrame, path: str) -> None:
    parsed.write.mode("errorifexists").parquet(path)


def parse_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the raw lines, store them as a Parquet table and return it."""
    out = storage.fresh_dir(spark, "parsed_log")
    write_parsed(parse.parse_lines(tables.log_lines(spark, base_dir)), out)
    return spark.read.parquet(out)


def log_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows ingested from the raw text: every non-empty line, repeats included."""
    lines = tables.log_lines(spark, base_dir)
    return lines.where(F.col("line") != "").agg(F.count(F.lit(1)).alias("row_count"))


def corrupt_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split raw lines into the parsed table and a quarantine; return the quarantine.

    Each line is tokenized and typed once; that result is persisted while the
    well-formed rows are written to the parsed table and the malformed lines,
    with their reason, to the quarantine.
    """
    lines = tables.log_lines(spark, base_dir)
    root = storage.fresh_dir(spark, "validated_log")
    validated = parse.validate_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parsed(parse.parsed_from_validated(validated).where(~F.col("corrupt")), f"{root}/parsed")
        parse.quarantine_from_validated(validated).write.mode("errorifexists").parquet(f"{root}/quarantine")
    finally:
        validated.unpersist()
    return spark.read.parquet(f"{root}/quarantine")


# --- DuckDB statements of the same results.

# A raw field for DuckDB's regular expressions: quoted, unquoted, or empty.
_SQL_FIELD = '("(?:[^"]|"")*"|[^ "][^ ]*|)'
_SQL_LINE = "^" + " ".join([_SQL_FIELD] * 15) + "$"
_SQL_NAMES = ", ".join(f"'{n}'" for n in fx.RAW_FIELDS)


def _dq(name: str) -> str:
    return (
        f"CASE WHEN starts_with(f.{name}, '\"') THEN nullif(replace(substr(f.{name}, 2, length(f.{name}) - 2), "
        f"'\"\"', '\"'), '') ELSE f.{name} END"
    )


_SCAN_BASE_SQL = f"""
WITH split AS (
  SELECT log_file, line_no, line,
         regexp_full_match(line, '{_SQL_LINE}') AS shaped,
         regexp_extract(line, '{_SQL_LINE}', [{_SQL_NAMES}]) AS f
  FROM elb_log_lines WHERE line <> ''
),
fields AS (
  SELECT log_file, line_no, line, shaped,
         {", ".join(f"{_dq(n)} AS {n}" for n in fx.RAW_FIELDS)}
  FROM split
),
typed AS (
  SELECT log_file, line_no, line, shaped,
         CASE WHEN regexp_full_match("timestamp", '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{6}}Z')
              THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%fZ') END AS ts,
         elb, client, backend,
         try_cast(nullif(request_processing_time, '-') AS DOUBLE) AS rpt,
         try_cast(nullif(backend_processing_time, '-') AS DOUBLE) AS bpt,
         try_cast(nullif(response_processing_time, '-') AS DOUBLE) AS spt,
         try_cast(nullif(elb_status_code, '-') AS INTEGER) AS esc,
         try_cast(nullif(backend_status_code, '-') AS INTEGER) AS bsc,
         try_cast(nullif(received_bytes, '-') AS BIGINT) AS rb,
         try_cast(nullif(sent_bytes, '-') AS BIGINT) AS sb,
         request, user_agent, ssl_cipher, ssl_protocol,
         (nullif(request_processing_time, '-') IS NULL OR try_cast(request_processing_time AS DOUBLE) IS NOT NULL)
         AND (nullif(backend_processing_time, '-') IS NULL OR try_cast(backend_processing_time AS DOUBLE) IS NOT NULL)
         AND (nullif(response_processing_time, '-') IS NULL OR try_cast(response_processing_time AS DOUBLE) IS NOT NULL)
         AND (nullif(elb_status_code, '-') IS NULL OR try_cast(elb_status_code AS INTEGER) IS NOT NULL)
         AND (nullif(backend_status_code, '-') IS NULL OR try_cast(backend_status_code AS INTEGER) IS NOT NULL)
         AND (nullif(received_bytes, '-') IS NULL OR try_cast(received_bytes AS BIGINT) IS NOT NULL)
         AND (nullif(sent_bytes, '-') IS NULL OR try_cast(sent_bytes AS BIGINT) IS NOT NULL) AS numbers_ok
  FROM fields
),
scanned AS (
  SELECT log_file, line_no, line, shaped, NOT (shaped AND ts IS NOT NULL AND numbers_ok) AS corrupt,
         ts, elb, client, backend, rpt, bpt, spt, esc, bsc, rb, sb, request, user_agent, ssl_cipher, ssl_protocol
  FROM typed
)
"""

LOG_SCAN_SQL = _SCAN_BASE_SQL + """
SELECT log_file, line_no,
       CASE WHEN NOT corrupt THEN ts END AS "timestamp",
       CASE WHEN NOT corrupt THEN elb END AS elb,
       CASE WHEN NOT corrupt THEN client END AS client,
       CASE WHEN NOT corrupt THEN backend END AS backend,
       CASE WHEN NOT corrupt THEN rpt END AS request_processing_time,
       CASE WHEN NOT corrupt THEN bpt END AS backend_processing_time,
       CASE WHEN NOT corrupt THEN spt END AS response_processing_time,
       CASE WHEN NOT corrupt THEN esc END AS elb_status_code,
       CASE WHEN NOT corrupt THEN bsc END AS backend_status_code,
       CASE WHEN NOT corrupt THEN rb END AS received_bytes,
       CASE WHEN NOT corrupt THEN sb END AS sent_bytes,
       CASE WHEN NOT corrupt THEN request END AS request,
       CASE WHEN NOT corrupt THEN user_agent END AS user_agent,
       CASE WHEN NOT corrupt THEN ssl_cipher END AS ssl_cipher,
       CASE WHEN NOT corrupt THEN ssl_protocol END AS ssl_protocol,
       corrupt
FROM scanned
"""

PARSE_LOG_SQL = _SCAN_BASE_SQL + """
SELECT CASE WHEN NOT corrupt THEN ts END AS "timestamp",
       CASE WHEN NOT corrupt THEN elb END AS elb,
       CASE WHEN NOT corrupt THEN split_part(client, ':', 1) END AS client_ip,
       CASE WHEN NOT corrupt THEN try_cast(string_split(client, ':')[2] AS INTEGER) END AS client_port,
       CASE WHEN NOT corrupt THEN split_part(backend, ':', 1) END AS backend_ip,
       CASE WHEN NOT corrupt THEN try_cast(string_split(backend, ':')[2] AS INTEGER) END AS backend_port,
       CASE WHEN NOT corrupt THEN rpt END AS request_processing_time,
       CASE WHEN NOT corrupt THEN bpt END AS backend_processing_time,
       CASE WHEN NOT corrupt THEN spt END AS response_processing_time,
       CASE WHEN NOT corrupt THEN esc END AS elb_status_code,
       CASE WHEN NOT corrupt THEN bsc END AS backend_status_code,
       CASE WHEN NOT corrupt THEN rb END AS received_bytes,
       CASE WHEN NOT corrupt THEN sb END AS sent_bytes,
       CASE WHEN NOT corrupt THEN string_split(request, ' ')[1] END AS request_action,
       CASE WHEN NOT corrupt THEN string_split(request, ' ')[2] END AS request_url,
       CASE WHEN NOT corrupt THEN string_split(request, ' ')[3] END AS request_protocol,
       CASE WHEN NOT corrupt THEN user_agent END AS user_agent,
       CASE WHEN NOT corrupt THEN ssl_cipher END AS ssl_cipher,
       CASE WHEN NOT corrupt THEN ssl_protocol END AS ssl_protocol,
       log_file, line_no, corrupt
FROM scanned
"""

LOG_ROW_COUNT_SQL = """
SELECT count(*) AS row_count FROM elb_log_lines WHERE line <> ''
"""

CORRUPT_LINE_QUARANTINE_SQL = _SCAN_BASE_SQL + """
SELECT log_file, line_no, line, CASE WHEN NOT shaped THEN 'fields' ELSE 'value' END AS reason
FROM scanned WHERE corrupt
"""

SPLIT_ENDPOINTS_SQL = """
SELECT log_file,
       split_part(client, ':', 1) AS client_ip,
       try_cast(string_split(client, ':')[2] AS INTEGER) AS client_port,
       split_part(backend, ':', 1) AS backend_ip,
       try_cast(string_split(backend, ':')[2] AS INTEGER) AS backend_port
FROM elb_requests
"""

SPLIT_REQUEST_SQL = """
SELECT log_file,
       string_split(request, ' ')[1] AS request_action,
       string_split(request, ' ')[2] AS request_url,
       string_split(request, ' ')[3] AS request_protocol
FROM elb_requests
"""
