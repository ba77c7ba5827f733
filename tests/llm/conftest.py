"""Made-up documents and the tables of the smallest folder, for the corpus operators."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from plain import SCHEMA, odd_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tables(spark):
    """Documents and benchmark items of the smallest folder."""
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    return {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark", "labels", "pages")}
