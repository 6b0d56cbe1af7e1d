"""Order-insensitive comparison of Spark results with DuckDB reference rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["race_results", "result_lines", "result_feed", "result_withdrawals", "user_records", "people"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, con, sql: str, check_names: bool = True):
    rel = con.sql(sql)
    expected_cols = rel.columns
    expected = normalized(rel.fetchall())
    got = normalized([tuple(r) for r in spark_df.collect()])
    if check_names:
        assert list(spark_df.columns) == list(expected_cols), (spark_df.columns, expected_cols)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if got != expected:
        diffs = [(a, b) for a, b in zip(got, expected) if a != b][:5]
        raise AssertionError(f"{sum(a != b for a, b in zip(got, expected))} rows differ, e.g. {diffs}")
