"""Comparing a Spark job with its plain-SQL statement on DuckDB.

Used by the tests: the tables of a data folder are registered in DuckDB as
views under their names, the statement runs there, and both results are
compared as multisets of normalized rows.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

TABLES = (
    "retail_export",
    "customers",
    "products",
    "invoices",
    "invoice_items",
    "key_changes",
    "delete_requests",
)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("float", round(v, 9))
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, _dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, _dt.date):
        return ("date", v.isoformat())
    return v


def normalize_rows(rows) -> list[tuple]:
    return sorted(
        (tuple(normalize_value(v) for v in r) for r in rows),
        key=lambda r: tuple((x is not None, repr(x)) for x in r),
    )


def compare(spark_rows, spark_cols, sql_rows, sql_cols) -> str | None:
    """None if equal, else a short description of the first difference."""
    if list(spark_cols) != list(sql_cols):
        return f"columns differ: {spark_cols} vs {sql_cols}"
    a, b = normalize_rows(spark_rows), normalize_rows(sql_rows)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return f"first difference: {x} vs {y}"
    return None
