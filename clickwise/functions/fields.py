"""Column expressions for the fields of a load-balancer access log.

Everything here is a plain ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation and never runs
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field of a raw log line: a double-quoted field, in which "" stands for one
# quote, or a run of characters that starts with something other than a quote,
# or nothing at all (two spaces in a row).
_FIELD = r'(?:"(?:[^"]|"")*+"|[^ "][^ ]*+|)'

# A raw line that splits into exactly 15 fields, every quote closing properly.
LINE_PATTERN = "^" + _FIELD + "(?: " + _FIELD + r"){14}\z"

# One field at a time: it starts at the line start or after a space; a quoted
# field ends with a quote that is followed by a space or the line end.
TOKEN_PATTERN = r'(?<=^| )("(?:[^"]|"")*+"(?= |\z)|[^ ]*+)'

# The balancer writes times as ISO-8601 UTC with exactly six fraction digits.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"

# Field names of a raw log line, in the order the balancer writes them.
RAW_FIELDS = (
    "timestamp",
    "elb",
    "client",
    "backend",
    "request_processing_time",
    "backend_processing_time",
    "response_processing_time",
    "elb_status_code",
    "backend_status_code",
    "received_bytes",
    "sent_bytes",
    "request",
    "user_agent",
    "ssl_cipher",
    "ssl_protocol",
)


def endpoint_ip(endpoint: Column) -> Column:
    """The text before the first ':' of an ``ip:port`` field, or all of it."""
    return F.substring_index(endpoint, ":", 1)


def endpoint_port(endpoint: Column) -> Column:
    """The text between the first and second ':' as an int, else NULL.

    An IPv6 caller such as ``2001:db8::1:443`` therefore keeps only its first
    group as address and gets a NULL port; ``-`` gives a NULL port.
    """
    return F.get(F.split(endpoint, ":", 3), 1).try_cast("int")


def request_part(request: Column, index: int) -> Column:
    """Part ``index`` (0-based) of the request line split at single spaces."""
    return F.get(F.split(request, " "), index)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, the fraction dropped."""
    return F.unix_seconds(ts)


def dequote(token: Column) -> Column:
    """Turn one raw field into its value.

    A quoted field loses its outer quotes and has ``""`` folded to ``"``; an
    empty quoted field is NULL.  Other fields are their text unchanged.
    """
    inner = F.replace(token.substr(F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"'))
    return F.when(token.startswith('"'), F.nullif(inner, F.lit(""))).otherwise(token)


def dash_is_null(value: Column) -> Column:
    """``-`` stands for a missing number in the numeric fields."""
    return F.when(value == "-", F.lit(None)).otherwise(value)


def parses_as(text: Column, type_name: str) -> Column:
    """True when the text is NULL or ``-`` or parses as ``type_name``."""
    value = dash_is_null(text)
    return value.isNull() | value.try_cast(type_name).isNotNull()


def parse_timestamp(text: Column) -> Column:
    """The balancer's ISO time as a timestamp, NULL when it is not one."""
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)),
    )


# UTC calendar fields computed from epoch seconds, so they do not depend on the
# session time zone.

def utc_floor(ts: Column, seconds: int) -> Column:
    """The timestamp cut down to a whole multiple of ``seconds`` since the epoch (UTC)."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / F.lit(3600)).cast("int")


def utc_minute_of_day(ts: Column) -> Column:
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / F.lit(60)).cast("int")
