"""Shared fixtures: one local Spark session, data folders and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from registrar.runtime import build_session

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])
TABLES = ("rooms", "departments", "people", "staff", "teachers", "sessions", "session_bookings",
          "room_signups", "grades", "session_ratings", "teacher_ratings", "source_lines")


def data_folder(name: str) -> str:
    """A data folder under TEST_DATA_DIR (``sf0.001``, ``sf0.01``, ``sf0.1``) or beside it (``odd``)."""
    for path in (DATA_ROOT / name, DATA_ROOT.parent / name):
        if path.exists():
            return str(path)
    pytest.skip(f"data folder {name} is not available under {DATA_ROOT}")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="registrar-tests")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, sql: str, folder: str, check_columns: bool = True) -> None:
    con = duck(folder)
    result = con.execute(sql)
    expected_cols = [d[0] for d in result.description]
    expected = normalized(result.fetchall())
    if check_columns:
        assert spark_df.columns == expected_cols
    got = normalized([tuple(r) for r in spark_df.collect()])
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    assert got == expected
