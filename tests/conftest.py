"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pytest

from spendscope.session import build_session

RAW = [
    "apps", "app_genres", "app_developers", "app_publishers", "achievement_percentages",
    "owned_games", "player_summaries", "group_members", "friends", "dump_lines",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "spendscope-tests", master="local[8]", shuffle_partitions=8,
        conf={"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    """A function returning a DuckDB connection with views over one test folder."""
    cache = {}

    def connect(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for name in RAW:
                con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir(folder)}/{name}.parquet'")
            cache[folder] = con
        return cache[folder]

    return connect


def _plain(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(row):
    """Rows sort by a coarse form of each cell, so tiny float noise cannot reorder them."""
    def coarse(x):
        if isinstance(x, float):
            return (1, "nan") if math.isnan(x) else (1, f"{x:.5g}")
        return (x is None, repr(x))
    return tuple(coarse(x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(actual, expected) -> bool:
    """Equal as bags of rows, numbers compared to a relative tolerance of 1e-9."""
    a = sorted((_plain(tuple(r)) for r in actual), key=_sort_key)
    b = sorted((_plain(tuple(r)) for r in expected), key=_sort_key)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def rows_of(df):
    return [tuple(r) for r in df.collect()]
