"""Comparing a Spark result with DuckDB's answer to reference SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

EXPORTS = ["issue_dump", "issue_changes", "issue_event_feed", "assignees", "stages", "product_parts", "issue_archive"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in EXPORTS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 6))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    if value is None:
        return ("null",)
    return ("val", str(value))


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall()]


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got, want = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i} differs:\n got  {g}\n want {w}"
