"""Helpers for comparing Spark results with independent DuckDB queries."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from portfolio_metrics.sources.tables import ddl_columns

TABLES = (
    "account_snapshots", "term_loan_features", "incoming_txn_monthly", "incoming_txn_wide",
    "activity_metrics", "product_catalog", "customer_rollup", "exchange_rates",
)


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, tuple):
            out.append((2, repr(v)))
        else:
            out.append((3, repr(v) if not isinstance(v, (int, str, dt.date)) else v))
    return tuple((k, x) if not isinstance(x, (dt.date,)) else (k, x.isoformat()) for k, x in out)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def normalize_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(actual, expected, columns=None) -> None:
    a = normalize_rows(actual)
    e = normalize_rows(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"width differs at row {i}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            name = columns[j] if columns else j
            assert _same(x, y), f"row {i} column {name}: {x!r} != {y!r}\nspark={ra}\nduck={re_}"


def compare_with_sql(df, data_dir: str, sql: str) -> None:
    con = duck_views(data_dir)
    expected = con.execute(sql).fetchall()
    expected_cols = [c[0] for c in con.description]
    assert list(df.columns) == expected_cols, f"columns {df.columns} != {expected_cols}"
    assert_same_rows(df.collect(), expected, df.columns)


def feed_rows(spark, ddl: str, rows: list[dict]):
    """A feed table of rows made up for a test; columns that a row does not name are NULL."""
    columns = ddl_columns(ddl)
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], ddl)
