"""Raw log lines: the grammar, malformed lines, and text files of any count.

The lines are made up for the test in the balancer's format.
"""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from clickwise.operators import parse
from clickwise.sources.text_logs import read_log_text

GOOD = (
    '2026-05-11T06:09:13.673353Z partner-api-lb 10.100.0.34:63114 10.255.3.13:8080 0.000050 0.033326 '
    '0.000050 200 200 0 6668 "GET http://shop.example.com:80/a?x=1 HTTP/2.0" "Agent/1.0 (X11)" - -'
)


def _variant(**change):
    fields = {
        "agent": '"Agent/1.0 (X11)"',
        "status": "200 200",
        "sent": "6668",
        "tail": " - -",
    }
    fields.update(change)
    return (
        '2026-05-11T06:09:13.673353Z partner-api-lb 10.100.0.34:63114 10.255.3.13:8080 0.000050 0.033326 '
        f'0.000050 {fields["status"]} 0 {fields["sent"]} "GET http://shop.example.com:80/a?x=1 HTTP/2.0" '
        f'{fields["agent"]}{fields["tail"]}'
    )


CASES = {
    "good": (GOOD, False, "Agent/1.0 (X11)"),
    "empty_agent": (_variant(agent='""'), False, None),
    "doubled_quotes": (_variant(agent='"A ""q"" b"'), False, 'A "q" b'),
    "backslash_quotes": (_variant(agent='"A \\"q\\" b"'), True, None),
    "dash_status": (_variant(status="- -"), False, "Agent/1.0 (X11)"),
    "big_bytes": (_variant(sent="3000000000"), False, "Agent/1.0 (X11)"),
    "bad_number": (_variant(sent="12x"), True, None),
    "truncated": (_variant(tail=""), True, None),
    "extra_field": (_variant(tail=" - - extra"), True, None),
    "garbage": ("garbage", True, None),
    "spaces": ("   ", True, None),
}


def _lines(spark):
    rows = [("f", i + 1, line) for i, (line, _, _) in enumerate(CASES.values())] + [("f", 99, "")]
    return spark.createDataFrame(rows, "log_file string, line_no long, line string")


def test_grammar_and_types(spark):
    got = {r.line_no: r for r in parse.scan_lines(_lines(spark)).collect()}
    assert 99 not in got
    for i, (name, (_, corrupt, agent)) in enumerate(CASES.items()):
        row = got[i + 1]
        assert row.corrupt == corrupt, name
        if not corrupt:
            assert row.user_agent == agent, name
    dash = got[list(CASES).index("dash_status") + 1]
    assert dash.elb_status_code is None and dash.backend_status_code is None
    assert got[list(CASES).index("big_bytes") + 1].sent_bytes == 3_000_000_000


def test_quarantine_reasons_cover_every_bad_line(spark):
    lines = _lines(spark)
    reasons = {r.line_no: r.reason for r in parse.quarantine_lines(lines).collect()}
    assert reasons[list(CASES).index("bad_number") + 1] == "value"
    assert reasons[list(CASES).index("truncated") + 1] == "fields"
    good = parse.parse_lines(lines).where(~F.col("corrupt")).count()
    assert good + len(reasons) == len(CASES)


def test_parsed_columns_split_compound_fields(spark):
    row = parse.parse_lines(_lines(spark)).where("line_no = 1").first()
    assert (row.client_ip, row.client_port, row.backend_ip, row.backend_port) == (
        "10.100.0.34", 63114, "10.255.3.13", 8080
    )
    assert (row.request_action, row.request_url, row.request_protocol) == (
        "GET", "http://shop.example.com:80/a?x=1", "HTTP/2.0"
    )


def test_permissive_reader_keeps_partial_rows(spark):
    got = {r.line_no: r for r in parse.scan_lines_permissive(_lines(spark)).collect()}
    dash = got[list(CASES).index("dash_status") + 1]
    assert dash.corrupt and dash.elb == "partner-api-lb" and dash.elb_status_code is None
    big = got[list(CASES).index("big_bytes") + 1]
    assert big.corrupt and big.sent_bytes is None and big.user_agent == "Agent/1.0 (X11)"
    assert not got[list(CASES).index("good") + 1].corrupt


def test_text_files_compressed_split_and_numbered(spark, scratch):
    lines = [GOOD.replace("63114", str(1000 + i)) for i in range(3000)]
    plain = os.path.join(scratch, "a.log")
    with open(plain, "w") as f:
        f.write("\n".join(lines) + "\n")
    packed = os.path.join(scratch, "b.log.gz")
    with gzip.open(packed, "wt") as f:
        f.write("\n".join(lines[:10]) + "\n\n" + "garbage\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        table = read_log_text(spark, [plain, packed])
        assert table.rdd.getNumPartitions() > 2
        rows = table.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.log_file), {})[r.line_no] = r.line
    assert sorted(by_file["a.log"]) == list(range(1, 3001))
    assert all(by_file["a.log"][i + 1] == line for i, line in enumerate(lines))
    assert by_file["b.log.gz"][11] == "" and by_file["b.log.gz"][12] == "garbage"
    scanned = parse.scan_lines(table)
    assert scanned.where(~F.col("corrupt")).count() == 3010


def test_gzip_text_round_trip_of_the_lines_table(spark, scratch):
    from clickwise.sources import tables
    from compare import data_dir

    lines = tables.log_lines(spark, data_dir("odd"))
    folder = f"{scratch}/gz"
    lines.select("line").repartition(5).write.option("compression", "gzip").text(folder)
    back = read_log_text(spark, f"{folder}/*.gz")
    assert back.where("line <> ''").count() == lines.where("line <> ''").count()
    cols = [c for c in parse.PARSED_COLUMNS] + ["corrupt"]
    from_text = parse.parse_lines(back).select(*cols)
    from_table = parse.parse_lines(lines).select(*cols)
    assert from_text.exceptAll(from_table).count() == 0
    assert from_table.exceptAll(from_text).count() == 0
    per_file = back.groupBy("log_file").agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi"),
                                            F.count(F.lit(1)).alias("n"))
    assert per_file.where("lo <> 1 OR hi <> n").count() == 0
