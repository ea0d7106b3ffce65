"""Shared fixtures: one local Spark session, the test-data folder and a result comparer."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest

from dimforge.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dimforge-test-")
    session = local_session(
        cores=4,
        shuffle_partitions=4,
        app="dimforge-tests",
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
               "spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral_value() else str(v.normalize()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", str(decimal.Decimal(v).normalize()))
    if v is None:
        return ("n",)
    return ("s", str(v))


def normalized_rows(rows) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def duck_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, data_dir: str, sql: str) -> None:
    """The DataFrame holds exactly the rows of ``sql`` run by DuckDB over the same tables."""
    got = normalized_rows(tuple(r) for r in df.collect())
    want = normalized_rows(duck_rows(data_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
