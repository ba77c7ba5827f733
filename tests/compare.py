"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("elb_requests", "elb_log_lines", "log_files", "lb_nodes", "backend_instances")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(map(_norm, v))
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v).value // 1000 if v.tzinfo is None else pd.Timestamp(v).tz_convert("UTC").value // 1000
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).value // 1000
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> tuple[bool, str]:
    got = spark_df.toPandas()
    if list(got.columns) != list(expected.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(expected.columns)}"
    a = sorted(rows_of(got), key=_key)
    b = sorted(rows_of(expected), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{ra} vs {rb}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False, f"{ra} vs {rb}"
            elif x != y:
                return False, f"{ra} vs {rb}"
    return True, f"{len(a)} rows equal"
