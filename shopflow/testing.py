"""Compare a Spark result with a DuckDB reference query over the same Parquet tables.

Used by the test-suite: both sides are normalised to plain Python values
(decimals to floats rounded to 6 places, dates and timestamps to ISO text
in UTC) and compared as multisets of rows, since most results carry no
row order.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter

TABLES = ["shoppers", "products", "purchase_orders", "order_lines", "ledger_lines", "ledger_files"]


def duckdb_connection(base_dir: str, tables=TABLES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalise_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duckdb_rows(con, sql: str):
    return con.execute(sql).fetchall()


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    a = normalise_rows(spark_rows(spark_df))
    b = normalise_rows(duckdb_rows(con, sql))
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark rows {sum(a.values())}, reference rows {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")
