"""Helpers that tests share: test tables, DuckDB views over them and row comparison."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["airports", "aircrafts", "flights", "ticket_flights", "films", "renters", "rentals", "payments",
          "salary_changes", "landed_lines", "user_attributes", "activity_log"]


def data_dir(sf: str = "0.01") -> str:
    return os.path.join(DATA_ROOT, f"sf{sf}")


def odd_dir() -> str:
    return os.path.join(DATA_ROOT, "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, round(v, 6))
    if isinstance(v, (int, Decimal)):
        return (3, Decimal(v).normalize() if isinstance(v, Decimal) else Decimal(v))
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (5, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return (5, tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    return (6, str(v))


def canon(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    out.sort(key=repr)
    return out


def assert_same_rows(spark_df, sql_rows, columns=None):
    got = spark_df.collect()
    if columns is not None:
        assert spark_df.columns == columns
    a, b = canon(got), canon(sql_rows)
    if a != b:
        missing = [r for r in b if r not in a][:5]
        extra = [r for r in a if r not in b][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; missing {missing}; unexpected {extra}")
