"""Raw balancer log text to typed tables.

A raw line holds 15 space-separated fields; the request line and the agent are
double-quoted, with ``""`` standing for a quote inside.  ``scan_lines`` checks
every line against that grammar and types its fields, ``parse_lines`` splits
the compound fields into the 19-column parsed log, and ``parsed_requests``
gives already-typed request rows the same layout.  All of it is built from
Spark's regular-expression and cast functions, so no line passes through
Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.functions import fields as fx

# Columns of the parsed log, in order.
PARSED_COLUMNS = (
    "timestamp",
    "elb",
    "client_ip",
    "client_port",
    "backend_ip",
    "backend_port",
    "request_processing_time",
    "backend_processing_time",
    "response_processing_time",
    "elb_status_code",
    "backend_status_code",
    "received_bytes",
    "sent_bytes",
    "request_action",
    "request_url",
    "request_protocol",
    "user_agent",
    "ssl_cipher",
    "ssl_protocol",
)

_DOUBLE_FIELDS = (4, 5, 6)
_INT_FIELDS = (7, 8)
_LONG_FIELDS = (9, 10)


def _text_fields(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Tokenize each non-empty line once and decode its fields to text.

    ``_fields`` holds the decoded field texts; ``_shaped`` tells whether the
    line follows the grammar of 15 fields with closed quotes.
    """
    return lines.where(F.col("line") != "").select(
        *keep,
        F.col("line").rlike(fx.LINE_PATTERN).alias("_shaped"),
        F.transform(
            F.regexp_extract_all("line", F.lit(fx.TOKEN_PATTERN), 1), fx.dequote
        ).alias("_fields"),
    )


def _typed(text: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Typed values of the text fields and ``_values_ok``, true when all parse.

    A numeric field parses when its typed value is not NULL or its text is
    ``-``; the time must parse.
    """
    fields = F.col("_fields")
    values = []
    for i, name in enumerate(fx.RAW_FIELDS):
        raw = F.get(fields, i)
        if i == 0:
            value = fx.parse_timestamp(raw)
        elif i in _DOUBLE_FIELDS:
            value = fx.dash_is_null(raw).try_cast("double")
        elif i in _INT_FIELDS:
            value = fx.dash_is_null(raw).try_cast("int")
        elif i in _LONG_FIELDS:
            value = fx.dash_is_null(raw).try_cast("bigint")
        else:
            value = raw
        values.append(value.alias(name))
    typed = text.select(*keep, "_shaped", "_fields", *values)
    ok = F.col("timestamp").isNotNull()
    for i in _DOUBLE_FIELDS + _INT_FIELDS + _LONG_FIELDS:
        raw = F.get(fields, i)
        ok = ok & (F.col(fx.RAW_FIELDS[i]).isNotNull() | raw.isNull() | (raw == "-"))
    return typed.select(*keep, *fx.RAW_FIELDS, "_shaped", ok.alias("_values_ok"))


def scan_lines(lines: DataFrame) -> DataFrame:
    """Read raw log lines into the 15 declared fields, flagging malformed lines.

    ``lines`` has ``log_file``, ``line_no`` and ``line``.  Every non-empty line
    gives one row.  A line is well-formed when it splits into exactly 15 fields
    with every quote closed, its time is an ISO-8601 UTC time with
    microseconds, and its numeric fields parse (``-`` meaning NULL).  Malformed
    lines get ``corrupt`` true and NULL fields.
    """
    keep = ("log_file", "line_no")
    typed = _typed(_text_fields(lines, keep), keep)
    flagged = typed.select(
        *keep, *fx.RAW_FIELDS, (~(F.col("_shaped") & F.col("_values_ok"))).alias("corrupt")
    )
    return flagged.select(
        *keep,
        *[F.when(~F.col("corrupt"), F.col(n)).alias(n) for n in fx.RAW_FIELDS],
        "corrupt",
    )


def split_compound(scanned: DataFrame) -> list[Column]:
    """Columns of the parsed layout, from a frame holding the raw 15 fields."""
    client, backend, request = F.col("client"), F.col("backend"), F.col("request")
    derived = {
        "client_ip": fx.endpoint_ip(client),
        "client_port": fx.endpoint_port(client),
        "backend_ip": fx.endpoint_ip(backend),
        "backend_port": fx.endpoint_port(backend),
        "request_action": fx.request_part(request, 0),
        "request_url": fx.request_part(request, 1),
        "request_protocol": fx.request_part(request, 2),
    }
    return [derived[c].alias(c) if c in derived else F.col(c) for c in PARSED_COLUMNS]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Raw lines to the parsed log: 19 fields, then log_file, line_no, corrupt."""
    scanned = scan_lines(lines)
    return scanned.select(*split_compound(scanned), "log_file", "line_no", "corrupt")


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Typed request rows to the parsed layout, with ``log_file`` kept last."""
    return requests.select(*split_compound(requests), "log_file")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty line with its typed fields, ``corrupt`` and ``reason``.

    One tokenization serves both the parsed table and the quarantine: the
    parsed columns come from ``parsed_from_validated`` and the quarantine
    from ``quarantine_from_validated``.
    """
    keep = ("log_file", "line_no", "line")
    typed = _typed(_text_fields(lines, keep), keep)
    corrupt = ~(F.col("_shaped") & F.col("_values_ok"))
    return typed.select(
        *keep,
        *[F.when(~corrupt, F.col(n)).alias(n) for n in fx.RAW_FIELDS],
        corrupt.alias("corrupt"),
        F.when(~F.col("_shaped"), F.lit("fields"))
        .when(~F.col("_values_ok"), F.lit("value"))
        .alias("reason"),
    )


def parsed_from_validated(validated: DataFrame) -> DataFrame:
    return validated.select(*split_compound(validated), "log_file", "line_no", "corrupt")


def quarantine_from_validated(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("corrupt")).select("log_file", "line_no", "line", "reason")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Malformed non-empty lines with the reason they failed.

    ``fields`` when the line does not split into 15 fields with closed quotes,
    else ``value`` when its time or a numeric field does not parse.
    """
    return quarantine_from_validated(validate_lines(lines))


# Field types of the original space-delimited reader of these logs, plus its
# corrupt-record column: processing times as float and the status codes and
# byte counts as int, so values outside those types null the field and flag
# the line just as that reader did.
PERMISSIVE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("elb", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("backend", T.StringType()),
        T.StructField("request_processing_time", T.FloatType()),
        T.StructField("backend_processing_time", T.FloatType()),
        T.StructField("response_processing_time", T.FloatType()),
        T.StructField("elb_status_code", T.IntegerType()),
        T.StructField("backend_status_code", T.IntegerType()),
        T.StructField("received_bytes", T.IntegerType()),
        T.StructField("sent_bytes", T.IntegerType()),
        T.StructField("request", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("ssl_cipher", T.StringType()),
        T.StructField("ssl_protocol", T.StringType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

# Options of a space-delimited CSV reader in which a quote is doubled to escape it.
PERMISSIVE_OPTIONS = {
    "sep": " ",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def scan_lines_permissive(lines: DataFrame) -> DataFrame:
    """Read lines the way a permissive CSV reader does, keeping partial rows.

    Lines of nothing but spaces and control characters are skipped, as that
    reader does.  Every other line is parsed by Spark's CSV parser in PERMISSIVE mode: a
    field that does not fit its type becomes NULL while the others are kept,
    missing trailing fields are NULL and extra ones ignored.  ``corrupt`` says
    whether the parser flagged the line.
    """
    parsed = lines.where(F.col("line").rlike(r"[^\x00-\x20]")).select(
        "log_file",
        "line_no",
        F.from_csv(F.col("line"), PERMISSIVE_SCHEMA.simpleString(), PERMISSIVE_OPTIONS).alias("r"),
    )
    return parsed.select(
        "log_file",
        "line_no",
        *[F.col("r")[n].alias(n) for n in fx.RAW_FIELDS],
        F.col("r._corrupt_record").isNotNull().alias("corrupt"),
    )
