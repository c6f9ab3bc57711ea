"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

UTC = dt.timezone.utc

TABLES = ("trades", "tick_lines", "feed_messages", "watchlist")


def ts(day: int, h: int = 0, m: int = 0, s: int = 0, ms: int = 0) -> dt.datetime:
    """A UTC instant in January 2024."""
    return dt.datetime(2024, 1, day, h, m, s, ms * 1000, tzinfo=UTC)


def naive(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    return naive(value)


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in rows]


def sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def same_value(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, want, ordered: bool = False):
    got, want = norm_rows(got), norm_rows(want)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    for i, (a, b) in enumerate(zip(got, want)):
        assert len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b)), f"row {i}: {a} != {b}"


def duckdb_rows(tables_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
