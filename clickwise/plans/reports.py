"""The batch report job: one raw log in, four tab-separated reports out.

The raw text is parsed with the declared schema; only well-formed lines are
hits.  The log is sessionized once at a 900-second interval and that table
is persisted, so the sessionized log, the distinct URLs per session, the most
engaged addresses and the average session length all come from one
sessionization.  Each report is its own folder; an existing folder is an
error.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise import storage
from clickwise.operators import metrics, parse
from clickwise.operators.sessions import Sessions
from clickwise.sources import partitioned, tables, tsv

SESSIONIZED_LOG_COLUMNS = ("session_id", "client_id", "timestamp") + tuple(
    c for c in parse.PARSED_COLUMNS if c != "timestamp"
)

SESSIONIZED_LOG_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("elb", T.StringType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("client_port", T.IntegerType()),
        T.StructField("backend_ip", T.StringType()),
        T.StructField("backend_port", T.IntegerType()),
        T.StructField("request_processing_time", T.DoubleType()),
        T.StructField("backend_processing_time", T.DoubleType()),
        T.StructField("response_processing_time", T.DoubleType()),
        T.StructField("elb_status_code", T.IntegerType()),
        T.StructField("backend_status_code", T.IntegerType()),
        T.StructField("received_bytes", T.LongType()),
        T.StructField("sent_bytes", T.LongType()),
        T.StructField("request_action", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("request_protocol", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("ssl_cipher", T.StringType()),
        T.StructField("ssl_protocol", T.StringType()),
    ]
)

UNIQUE_HITS_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("unique_hits", T.LongType()),
    ]
)

ENGAGED_USER_SCHEMA = T.StructType(
    [T.StructField("client_ip", T.StringType()), T.StructField("length", T.LongType())]
)

AVG_SESSION_LENGTH_SCHEMA = T.StructType([T.StructField("avg_length", T.DoubleType())])

REPORT_SCHEMAS = {
    "sessionized_log": SESSIONIZED_LOG_SCHEMA,
    "unique_hits": UNIQUE_HITS_SCHEMA,
    "engaged_user": ENGAGED_USER_SCHEMA,
    "avg_session_length": AVG_SESSION_LENGTH_SCHEMA,
}


def well_formed_hits(lines: DataFrame, parsed_path: str | None = None) -> DataFrame:
    """Parsed lines that are well-formed; malformed lines contribute nothing.

    With ``parsed_path`` the parsed log is first stored there as a Parquet
    table, so the raw text is tokenized once however often the hits are read.
    """
    parsed = parse.parse_lines(lines)
    if parsed_path is not None:
        parsed.write.mode("errorifexists").parquet(parsed_path)
        parsed = lines.sparkSession.read.parquet(parsed_path)
    return parsed.where(~F.col("corrupt"))


class ReportSet:
    """The four reports derived from one sessionization of a parsed log."""

    def __init__(self, parsed: DataFrame, interval: int = 900) -> None:
        self.sessions = Sessions(parsed, interval)
        self._sessionized: DataFrame | None = None

    @property
    def sessionized(self) -> DataFrame:
        if self._sessionized is None:
            self._sessionized = self.sessions.sessionized(parse.PARSED_COLUMNS)
        return self._sessionized

    def persist(self) -> None:
        self._sessionized = self.sessionized.persist(StorageLevel.MEMORY_AND_DISK)

    def unpersist(self) -> None:
        if self._sessionized is not None:
            self._sessionized.unpersist()

    def sessionized_log(self) -> DataFrame:
        return self.sessionized.select(*SESSIONIZED_LOG_COLUMNS)

    def summary(self) -> DataFrame:
        return self.sessionized.groupBy("session_id", "client_ip", "user_agent").agg(
            (F.max("timestamp") - F.min("timestamp")).alias("session_length"),
        )

    def unique_hits(self) -> DataFrame:
        per_url = self.sessionized.select("session_id", "client_ip", "user_agent", "request_url").distinct()
        return per_url.groupBy("session_id", "client_ip", "user_agent").agg(
            F.count("request_url").alias("unique_hits")
        )

    def engaged_user(self, k: int = 10) -> DataFrame:
        return metrics.most_engaged(self.summary(), k).select("client_ip", "length")

    def avg_session_length(self) -> DataFrame:
        return metrics.average_length(self.summary())

    def frame(self, name: str) -> DataFrame:
        return getattr(self, name)()


def write_report(reports: ReportSet, name: str, root: str, files: int | None = None) -> str:
    path = f"{root.rstrip('/')}/{name}"
    if name == "engaged_user":
        # A ten-row ranking, written as one file in rank order.
        tsv.write_tsv(reports.engaged_user(), path, files=1, ordered=True)
    elif name == "avg_session_length":
        tsv.write_tsv(reports.avg_session_length(), path, files=1)
    else:
        tsv.write_tsv(reports.frame(name), path, files=files)
    return path


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tsv.read_tsv(spark, f"{root.rstrip('/')}/{name}", REPORT_SCHEMAS[name])


def run_report_batch(spark: SparkSession, lines: DataFrame, root: str, interval: int = 900) -> DataFrame:
    """Write all four reports of a raw log under ``root`` and summarize what was written."""
    return write_reports(well_formed_hits(lines, storage.fresh_dir(spark, "parsed-log")), root, interval)


def write_reports(hits: DataFrame, root: str, interval: int = 900) -> DataFrame:
    """Write all four reports of parsed, well-formed ``hits`` under ``root``.

    Returns one row per report with its data row count and a total read back
    from the files: the sum of ``timestamp``, of ``unique_hits``, of
    ``length``, and the ``avg_length`` value.
    """
    spark, reports = hits.sparkSession, ReportSet(hits, interval)
    reports.persist()
    try:
        for name in REPORT_SCHEMAS:
            write_report(reports, name, root)
    finally:
        reports.unpersist()
    measures = {
        "sessionized_log": F.sum("timestamp"),
        "unique_hits": F.sum("unique_hits"),
        "engaged_user": F.sum("length"),
        "avg_session_length": F.max("avg_length"),
    }
    parts = [
        read_report(spark, root, name).agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("row_count"),
            measure.cast("double").alias("total"),
        )
        for name, measure in measures.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_report_batch(spark, tables.log_lines(spark, base_dir), storage.fresh_dir(spark, "reports"))


def _single_report(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    root = storage.fresh_dir(spark, "reports")
    reports = ReportSet(well_formed_hits(tables.log_lines(spark, base_dir), storage.fresh_dir(spark, "parsed-log")))
    write_report(reports, name, root)
    return read_report(spark, root, name)


def sessionized_log_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _single_report(spark, base_dir, "sessionized_log")


def unique_hits_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _single_report(spark, base_dir, "unique_hits")


def engaged_user_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _single_report(spark, base_dir, "engaged_user")


def avg_session_length_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _single_report(spark, base_dir, "avg_session_length")


def tsv_export(spark: SparkSession, base_dir: str, files: int | None = None) -> DataFrame:
    """Write the request log as tab-separated text and read it back."""
    path = storage.fresh_dir(spark, "tsv_export")
    tsv.write_tsv(tables.requests(spark, base_dir), path, files=files)
    return tsv.read_tsv(spark, path, tables.REQUESTS_SCHEMA)


def hourly_partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the request log by UTC date and hour; return rows per partition."""
    path = storage.fresh_dir(spark, "requests_by_hour")
    partitioned.write_hourly(tables.requests(spark, base_dir), path)
    return partitioned.partition_counts(spark, path)


# --- DuckDB statements of the same results.

def _report_base_sql() -> str:
    from clickwise.plans.ingest import _SCAN_BASE_SQL
    from clickwise.plans.sessions import _SESSION_CTES_SQL

    parsed = """, parsed AS (
  SELECT ts AS "timestamp", elb,
         split_part(client, ':', 1) AS client_ip,
         try_cast(string_split(client, ':')[2] AS INTEGER) AS client_port,
         split_part(backend, ':', 1) AS backend_ip,
         try_cast(string_split(backend, ':')[2] AS INTEGER) AS backend_port,
         rpt AS request_processing_time, bpt AS backend_processing_time, spt AS response_processing_time,
         esc AS elb_status_code, bsc AS backend_status_code, rb AS received_bytes, sb AS sent_bytes,
         string_split(request, ' ')[1] AS request_action,
         string_split(request, ' ')[2] AS request_url,
         string_split(request, ' ')[3] AS request_protocol,
         user_agent, ssl_cipher, ssl_protocol,
         epoch_us(ts) // 1000000 AS t
  FROM scanned WHERE NOT corrupt
),
"""
    return _SCAN_BASE_SQL.rstrip() + parsed + _SESSION_CTES_SQL


_REPORT_BASE_SQL = _report_base_sql()

SESSIONIZED_LOG_REPORT_SQL = _REPORT_BASE_SQL + """
SELECT g.session_id, g.client_id, p.t AS "timestamp",
       p.elb, p.client_ip, p.client_port, p.backend_ip, p.backend_port,
       p.request_processing_time, p.backend_processing_time, p.response_processing_time,
       p.elb_status_code, p.backend_status_code, p.received_bytes, p.sent_bytes,
       p.request_action, p.request_url, p.request_protocol, p.user_agent, p.ssl_cipher, p.ssl_protocol
FROM parsed p JOIN grid g
  ON p.client_ip = g.client_ip AND p.user_agent = g.user_agent
 AND p.t BETWEEN g.session_start AND g.session_end
"""

UNIQUE_HITS_REPORT_SQL = _REPORT_BASE_SQL + """
SELECT session_id, client_ip, user_agent, unique_hits FROM unique_hits
"""

ENGAGED_USER_REPORT_SQL = _REPORT_BASE_SQL + """
SELECT client_ip, CAST(sum(session_length) AS BIGINT) AS length FROM summary
GROUP BY client_ip ORDER BY length DESC, client_ip LIMIT 10
"""

AVG_SESSION_LENGTH_REPORT_SQL = _REPORT_BASE_SQL + """
SELECT avg(session_length) AS avg_length FROM summary
"""

REPORT_BATCH_SQL = _REPORT_BASE_SQL + """
, engaged AS (
  SELECT client_ip, sum(session_length) AS length FROM summary
  GROUP BY client_ip ORDER BY length DESC, client_ip LIMIT 10
)
SELECT 'sessionized_log' AS report, count(*) AS row_count, CAST(sum(t) AS DOUBLE) AS total FROM sessionized
UNION ALL SELECT 'unique_hits', count(*), CAST(sum(unique_hits) AS DOUBLE) FROM unique_hits
UNION ALL SELECT 'engaged_user', count(*), CAST(sum(length) AS DOUBLE) FROM engaged
UNION ALL SELECT 'avg_session_length', 1, avg(session_length) FROM summary
"""

TSV_EXPORT_SQL = """
SELECT * FROM elb_requests
"""

HOURLY_PARTITIONED_WRITE_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS event_hour, count(*) AS rows
FROM elb_requests GROUP BY ALL
"""
