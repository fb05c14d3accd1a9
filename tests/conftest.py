"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os

import pytest

from sonara.session import local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]

TABLES = [
    "tracks", "processed_tracks", "audio_features", "media_files", "clips", "fetch_attempts",
    "failure_log", "search_log", "outside_requests", "triplet_checks",
]


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="sonara-tests")
    yield session
    session.stop()


def _plain(value):
    """Row values as plain Python: structs and lists become tuples."""
    if hasattr(value, "asDict"):
        return tuple(_plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(_plain(v) for _, v in sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    return value


def _sort_key(value, places: int = 3):
    """A coarse, total ordering key: floats rounded, None and NaN placed first."""
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (1, 0.0) if math.isnan(value) else (2, round(value, places))
    if isinstance(value, tuple):
        return (3, tuple(_sort_key(v, places) for v in value))
    if isinstance(value, bool):
        return (4, int(value))
    if isinstance(value, (int,)):
        return (5, value)
    return (6, str(value))


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _exact_part(row):
    return tuple(v for v in row if not isinstance(v, (float, tuple)))


def compare_rows(got, want, tol: float = 1e-6):
    """Rows (tuples) equal as multisets, floats within ``tol``. Returns a problem text or None."""
    if len(got) != len(want):
        return f"{len(got)} rows, expected {len(want)}"

    def key(r):
        return (_sort_key(_exact_part(r)), _sort_key(r))

    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        if not _close(g, w, tol):
            return f"row {g!r:.300} differs from {w!r:.300}"
    return None


def duckdb_records(sql: str, folder: str, columns):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [tuple(_plain(dict(zip(names, row))[c]) for c in columns) for row in cur.fetchall()]


def assert_same_rows(df, sql: str, folder: str, tol: float = 1e-6) -> None:
    columns = df.columns
    got = [tuple(_plain(r[c]) for c in columns) for r in df.collect()]
    problem = compare_rows(got, duckdb_records(sql, folder, columns), tol)
    assert problem is None, problem
