"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from quarry.session import build_session

TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events",
          "documents", "embeddings", "departments", "exchange_rates", "staff", "attendance",
          "expense_claims", "member_snapshots", "member_changes", "audit_log", "query_history"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="quarry-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_sf01(sf01):
    return duck_for(sf01)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_for(odd)
