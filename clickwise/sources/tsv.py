r"""Tab-separated text folders with a header line, readable back without loss.

Values are quoted only when needed and quotes inside are doubled.  NULL is
written as ``\N`` and an empty string as ``""``, so the two stay apart on the
way back.  In texts, line breaks are written as ``\n`` and ``\r`` and a backslash as two.
So every row is one line, and several tasks can read one large file.  Leading and
trailing spaces are kept.  Times are written in UTC with microseconds.  An existing
folder is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

TSV_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    **TSV_OPTIONS,
    "mode": "FAILFAST",
    "emptyValue": "",
}


def _texts(schema: T.StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, T.StringType)]


def _replaced(text: Column, changes: dict[str, str]) -> Column:
    for old, new in changes.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _escaped(text: Column) -> Column:
    return _replaced(text, {"\\": "\\\\", "\n": "\\n", "\r": "\\r"})


def _unescaped(text: Column) -> Column:
    parts = F.transform(F.split(text, r"\\\\"), lambda part: _replaced(part, {"\\n": "\n", "\\r": "\r"}))
    return F.when(text.contains("\\"), F.array_join(parts, "\\")).otherwise(text)


def write_tsv(df: DataFrame, path: str, files: int | None = None, ordered: bool = False) -> None:
    """Write ``df`` to a new folder ``path``.

    ``files`` sets the number of part files (by repartitioning, or by
    coalescing when ``ordered`` so that a sorted frame keeps its order);
    ``None`` keeps the frame's own partitioning.
    """
    out = df.withColumns({c: _escaped(F.col(c)) for c in _texts(df.schema)})
    if files is not None:
        out = out.coalesce(files) if ordered else out.repartition(files)
    out.write.mode("errorifexists").options(**TSV_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_tsv`` with a declared schema."""
    stored = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return stored.withColumns({c: _unescaped(F.col(c)) for c in _texts(schema)})
