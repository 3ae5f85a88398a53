"""Compare a DataFrame with a SQL statement run in DuckDB over the same Parquet tables.

Used by the test suite: the statement sees each raw table as a view under its own
name. Rows are compared as multisets after normalising doubles to a fixed number of
decimals, and the column names and their order must agree.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame

TABLES = ("products", "customers", "shop_orders", "order_items", "product_returns", "reviews",
          "order_status_log")


def duckdb_rows(sql: str, root: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root.rstrip('/')}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, Decimal):
        return _norm(float(v), places)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def compare(df: DataFrame, sql: str, root: str, places: int = 6) -> tuple[bool, str]:
    """True when ``df`` and the SQL result hold the same columns and rows."""
    cols, expected = duckdb_rows(sql, root)
    got_cols = df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: {got_cols} vs {cols}"
    got = normalise([tuple(r) for r in df.collect()], places)
    exp = normalise(expected, places)
    if got == exp:
        return True, f"{sum(got.values())} rows"
    missing = list((exp - got).elements())[:5]
    extra = list((got - exp).elements())[:5]
    return False, (
        f"rows differ: spark {sum(got.values())} vs sql {sum(exp.values())}; "
        f"missing {missing}; extra {extra}"
    )
