"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import numbers
from collections.abc import Sequence

import duckdb
import pandas as pd

RAW_TABLES = ("survey_individuals", "survey_trips", "gps_points")


class Rows:
    """Column names and Python-native rows (NULL stays None, NaN stays NaN)."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def run_reference(sql: str, folder: str) -> Rows:
    """Run DuckDB ``sql`` with the raw tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return Rows(list(rel.columns), rel.fetchall())


def spark_rows(df) -> Rows:
    return Rows(list(df.columns), [tuple(r) for r in df.collect()])


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, digits))
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return (3, v.to_pydatetime().replace(tzinfo=None).isoformat())
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (bool, __import__("numpy").bool_)):
        return (4, int(v))
    if isinstance(v, numbers.Number):
        f = float(v)
        return (1, "nan") if math.isnan(f) else (2, round(f, digits))
    return (5, str(v))


def _rows(data: Rows, digits: int) -> list[tuple]:
    return sorted(tuple(_norm(v, digits) for v in rec) for rec in data.rows)


def assert_same_rows(spark_df, expected: Rows, digits: int = 6,
                     ordered_by: Sequence[str] | None = None):
    """Assert equal column names and equal row multisets (floats rounded)."""
    got = spark_rows(spark_df)
    assert got.columns == expected.columns, (got.columns, expected.columns)
    got_rows = _rows(got, digits)
    exp_rows = _rows(expected, digits)
    assert len(got_rows) == len(exp_rows), f"row count {len(got_rows)} != {len(exp_rows)}"
    mismatches = [(g, e) for g, e in zip(got_rows, exp_rows) if g != e]
    if mismatches:
        # Rounding at a boundary can differ by one unit; re-check with tolerance.
        for g, e in mismatches[:50]:
            for a, b in zip(g, e):
                if a != b:
                    assert a[0] == b[0] == 2 and math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=10 ** -digits * 2), (g, e)
    if ordered_by:
        idx = [got.columns.index(c) for c in ordered_by]
        keys = [tuple(_norm(r[i], digits) for i in idx) for r in got.rows]
        assert keys == sorted(keys), "rows are not in the required order"
