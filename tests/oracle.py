"""Compare a Spark result with the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

INPUT_TABLES = (
    "companies",
    "facts",
    "filings",
    "ticker_map",
    "basket",
    "display_names",
    "fact_docs",
    "submission_docs",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table of `folder` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _plain(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def rows_equal(spark_rows: list, duck_rows: list, rel: float = 1e-9) -> tuple[bool, str]:
    """Order-insensitive comparison with a relative float tolerance."""
    if len(spark_rows) != len(duck_rows):
        return False, f"row counts differ: spark {len(spark_rows)} vs sql {len(duck_rows)}"
    a = sorted(spark_rows, key=lambda r: _key(tuple(_norm(x) for x in r)))
    b = sorted(duck_rows, key=lambda r: _key(tuple(_norm(x) for x in r)))
    for ra, rb in zip(a, b):
        ra = tuple(_plain(x) for x in ra)
        rb = tuple(_plain(x) for x in rb)
        if len(ra) != len(rb):
            return False, f"column counts differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False, f"value differs: {ra} vs {rb}"
            elif x != y:
                return False, f"value differs: {ra} vs {rb}"
    return True, ""


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """Run both sides and compare; columns must agree by name and order."""
    got = df.collect()
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = res.fetchall()
    if list(df.columns) != names:
        return False, f"columns differ: spark {df.columns} vs sql {names}"
    return rows_equal([tuple(r) for r in got], want)
