"""Web pages written to WARC archives and read back.

Each page is a ``response`` record whose HTTP body has chunked framing.  Pages
with equal contents are stored once: the one with the smallest id is the
response, the others are ``revisit`` records that refer to it.  A record longer
than ``SEGMENT`` is split into a first segment and ``continuation`` records.
Reading groups the segments by the id of their first one, orders them by number,
checks their total length and decodes the chunks.

Archives are text files to Spark, one record after another, so they are written
and split like any other file, on any file system.  Records are told apart by the
version line that opens them.  The writer ends a chunk in the middle of that line
wherever a page contains it, so it never stands inside a record.

A NULL page is an empty one.  Pages without an id are never revisits, nor
referred to.  Repeated rows are written and read as often as they occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.dimensions import broadcast_if_small

VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
CHUNK = 8192
SEGMENT = 32_768
PAGES_PER_FILE = 20_000
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

#: Hexadecimal digits stand for five bits each after conversion to base 32.
_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in base 32, five hexadecimal digits becoming four characters."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked framing; no chunk contains ``VERSION``, nor do two chunks with their framing."""
    pieces = []
    for part in re.split(b"(?<=WARC/1)(?=[.]1\r\n)", payload):
        pieces += [part[i : i + CHUNK] for i in range(0, len(part), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in pieces) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing; chunk extensions and trailers are skipped."""
    pieces, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(pieces)
        pieces.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2


def _record(kind: str, record_id: str, block: bytes, **headers: object) -> bytes:
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, "Content-Length": len(block)}
    named |= {k.replace("_", "-"): v for k, v in headers.items() if v is not None}
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in named.items()).encode() + b"\r\n" + block


#: Names revisits whose payload is that of the record they refer to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _page_id(page: object, digest: str) -> str:
    return f"<urn:page:{'' if pd.isna(page) else int(page)}:{digest}>"


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for page, first, url, payload, digest in batch.itertuples(index=False):
            own = _page_id(page, digest)
            common = {
                "WARC_Target_URI": re.sub(r"[\s\x00-\x1f]", lambda m: "%%%02X" % ord(m[0]), url or "about:blank"),
                "WARC_Date": "1970-01-01T00:00:00Z",
                "WARC_Payload_Digest": f"sha1:{digest}",
            }
            if not pd.isna(first) and first != page:
                found.append(_record("revisit", own, b"", **common, WARC_Profile=SAME_PAYLOAD, WARC_Refers_To=_page_id(first, digest)))
                continue
            block = HTTP + chunked(payload)
            parts = [block[i : i + SEGMENT] for i in range(0, len(block), SEGMENT)]
            if len(parts) == 1:
                found.append(_record("response", own, block, **common))
                continue
            found.append(_record("response", own, parts[0], **common, WARC_Segment_Number=1))
            for n, part in enumerate(parts[1:], 2):
                total = len(block) if n == len(parts) else None
                more = {"WARC_Segment_Origin_ID": own, "WARC_Segment_Number": n, "WARC_Segment_Total_Length": total}
                found.append(_record("continuation", f"{own[:-1]}:{n}>", part, **more))
        yield pd.DataFrame({"record": found})


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) below ``path``; equal pages of ``least_bytes`` or more once."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    known = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", payload_digest(F.col("payload")))
    copied = (
        known.where((F.octet_length("payload") >= least_bytes) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("_last"))
        .where(F.col("first") != F.col("_last"))
        .drop("_last")
    )
    (
        known.join(broadcast_if_small(copied), "digest", "left")
        .select("page_id", F.when(F.col("page_id").isNotNull(), F.col("first")).alias("first"), "url", "payload", "digest")
        .mapInPandas(_records, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", END.decode())
        .option("compression", "gzip")
        .option("maxRecordsPerFile", PAGES_PER_FILE)
        .text(path)
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of archives in ``path`` with their headers and ``block``; a record cut short is an error."""
    raw = spark.read.option("lineSep", VERSION.decode()).text(path).where("value != ''")
    head = F.substring_index("value", END.decode(), 1)

    def header(name: str) -> Column:
        return F.nullif(F.regexp_extract("_head", rf"(?im)^{name}:[ \t]*(.*?)\r?$", 1), F.lit(""))

    block = F.substring(F.col("value").cast("binary"), F.octet_length("_head") + len(END) + 1, F.col("_length"))
    return (
        raw.withColumn("_head", head)
        .withColumn("_length", header("Content-Length").cast("int"))
        .select(
            header("WARC-Type").alias("record_type"),
            header("WARC-Record-ID").alias("record_id"),
            header("WARC-Refers-To").alias("refers_to"),
            header("WARC-Segment-Origin-ID").alias("origin_id"),
            header("WARC-Segment-Number").cast("int").alias("segment"),
            header("WARC-Segment-Total-Length").cast("long").alias("total_length"),
            F.when(F.octet_length(block) == F.col("_length"), block)
            .otherwise(F.raise_error(F.concat(F.lit("record is cut short: "), F.col("_head"))).cast("binary"))
            .alias("block"),
        )
    )


def reassemble(records: DataFrame) -> DataFrame:
    """``records`` with each segmented record as one, its ``block`` whole; missing segments are an error."""
    whole = records.where("segment is null").select("record_type", "record_id", "refers_to", "block")
    segments = (
        records.where("segment is not null")
        .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"), "segment")
        .agg(
            F.first("record_type").alias("record_type"),
            F.max("total_length").alias("total_length"),
            F.first("block").alias("block"),
            F.count(F.lit(1)).alias("copies"),
        )
        .groupBy("record_id")
        .agg(
            F.max(F.when(F.col("segment") == 1, F.col("record_type"))).alias("record_type"),
            F.max("total_length").alias("total_length"),
            F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
            F.min("copies").alias("copies"),
        )
    )
    joined = F.aggregate("parts.block", F.lit(b""), lambda done, part: F.concat(done, part))
    complete = (F.octet_length("block") == F.col("total_length")) & F.col("record_type").isNotNull()
    missing = F.raise_error(F.concat(F.lit("segments are missing of "), F.col("record_id"))).cast("binary")
    rebuilt = segments.withColumn("block", joined).select(
        "record_type",
        "record_id",
        F.lit(None).cast("string").alias("refers_to"),
        F.when(complete, F.col("block")).otherwise(missing).alias("block"),
        F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_copy"),
    )
    return whole.unionByName(rebuilt.drop("_copy"))


def http_payload(block: bytes | None) -> bytes | None:
    """The decoded body of an HTTP response; None stays."""
    if block is None:
        return None
    head, _, body = bytes(block).partition(END)
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, record_type, refers_to, payload)`` of every page archived in ``path``.

    The payload of a revisit is in the page it refers to.
    """

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"^<urn:page:(-?\d*):", 1).try_cast("long")

    @F.pandas_udf("binary")
    def payloads(blocks: pd.Series) -> pd.Series:
        return blocks.map(http_payload)

    is_response = F.col("record_type") == "response"
    return reassemble(read_records(spark, path)).select(
        page("record_id").alias("page_id"),
        "record_type",
        page("refers_to").alias("refers_to"),
        payloads(F.when(is_response, F.col("block"))).alias("payload"),
    )
