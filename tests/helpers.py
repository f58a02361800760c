"""Comparison helpers: Spark results against DuckDB SQL or expected rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from cartlens.sources.tables import SCHEMAS


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for table in (*SCHEMAS, "order_times", "product_drafts"):
        path = os.path.join(data_dir, f"{table}.parquet")
        if table not in SCHEMAS and not os.path.exists(path):
            continue  # not every dataset has the optional tables
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value, digits: int):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if math.isinf(value):
            return value
        return round(value, digits)
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def rows_of(frame: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x) if x is not None
                                           else (True, "", 0) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    a, b = rows_of(got, columns, digits), rows_of(expected, columns, digits)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"


def assert_matches_sql(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    assert_same_rows(spark_df, duck_frame(data_dir, sql), digits)
