"""Shared test fixtures: one local Spark session, the test-data folder, DuckDB comparison."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from tessera.session import local_session
from tessera.sources.tables import TABLE_SCHEMAS, table_path

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A folder of the test data: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    return local_session(cores="4", shuffle_partitions=4)


def duck(folder: str, sql: str):
    """Run DuckDB SQL with every table of ``folder`` registered under its name."""
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex().upper()
    if hasattr(v, "__float__") and type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def assert_same_rows(df, folder: str, sql: str, rel_tol: float = 1e-9):
    """The Spark result equals the DuckDB result as a multiset, columns in order."""
    cols, expected = duck(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    exp = sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
