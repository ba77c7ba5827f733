"""Files that land after a first run, the exact idle limit, and texts that look like markers.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from clickwise.operators.parse import parse_lines, scan_lines_permissive
from clickwise.sources import tables, tsv
from compare import data_dir

BASE = dt.datetime(2026, 5, 11, 6, 0, 0, tzinfo=dt.timezone.utc)


def _request(seconds, log_file, ip="10.0.0.1"):
    return (BASE + dt.timedelta(seconds=seconds), "lb", f"{ip}:1000", "10.255.0.1:80", 0.1, 0.1, 0.1, 200, 200, 0, 10,
            "GET https://x/a HTTP/1.1", "agent", "-", "-", log_file)


#: The last file moves the first hit of a visitor and is never announced.
REQUESTS = [_request(1000, "a"), _request(1300, "b"), _request(2500, "c"), _request(9000, "d"), _request(10, "e")]


def _line(r):
    time = r[0].strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return f'{time} lb {r[2]} {r[3]} 0.1 0.1 0.1 200 200 0 10 "{r[11]}" "agent" - -'


@pytest.fixture(scope="module")
def notices(spark):
    rows = [(f, BASE + dt.timedelta(hours=h)) for f, h in (("a", 0), ("b", 1), ("c", 1), ("d", 3), ("lost", 2))]
    return spark.createDataFrame(rows, "log_file string, delivered_at timestamp")


def test_backslashes_empty_texts_and_nulls_survive_tab_separated_files(spark, scratch):
    texts = ["\\N", "\\", "\\\\N", "", None, "a\\", '"', "tab\tline\n", " x "]
    df = spark.createDataFrame(list(enumerate(texts)), "i long, t string")
    tsv.write_tsv(df, f"{scratch}/out")
    assert sorted(tsv.read_tsv(spark, f"{scratch}/out", df.schema).collect()) == list(enumerate(texts))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_permissive_scan_keeps_the_rows_of_the_csv_reader(spark, scratch, scale):
    lines = tables.log_lines(spark, f"{data_dir(scale)}").where(~F.col("line").rlike("[\r\n]"))
    lines.select("line").write.text(f"{scratch}/lines")
    read = spark.read.schema("a string, b string, c string").options(sep=" ", quote='"', escape='"').csv(f"{scratch}/lines")
    assert scan_lines_permissive(lines).count() == len(read.collect())
