"""Shared fixtures: one local Spark session and the folders holding the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "crawl_catalog", "known_entity_types", "wat_paths", "wat_records", "register_files",
    "register_entities", "crawl_companies",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("reglink-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return tables_dir("odd")


def duck(tables: str):
    """A DuckDB connection with every input table registered as a view."""
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con


def canonical(rows):
    """Rows as a sorted list of tuples, floats rounded, lists made hashable."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 9)
            elif isinstance(v, list):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same_rows(df, expected_rows):
    from collections import Counter

    got = Counter(canonical(df.collect()))
    want = Counter(canonical(expected_rows))
    missing = list((want - got).items())[:5]
    extra = list((got - want).items())[:5]
    assert got == want, f"missing={missing} extra={extra}"
