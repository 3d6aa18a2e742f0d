"""Every job with SQL beside it returns exactly the rows DuckDB computes from that SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from registrar.plans import analytics, consistent, integrity, loading, streams, warehouse
from tests.conftest import assert_same_rows, data_folder

SQL = Path(__file__).resolve().parent.parent / "registrar" / "plans" / "sql"
MODULES = (analytics, integrity, loading, warehouse, consistent, streams)


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(p.stem for p in SQL.glob("*.sql")))
def test_matches_sql(spark, name, folder):
    path = data_folder(folder)
    assert_same_rows(job(name)(spark, path), (SQL / f"{name}.sql").read_text(), path)
