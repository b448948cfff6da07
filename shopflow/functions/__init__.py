"""Column-level helpers shared by the operators."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values the orders table accepts, exactly as written (case and
# spaces matter).
ORDER_STATUSES = ["Pending", "Shipped", "Delivered", "Cancelled"]


def clean_status(status: Column) -> Column:
    """The allowed status that a text equals but for outer white space and the case of A-Z, else the text itself."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.translate(F.regexp_replace(status, r"^[ \t\r\n]+|[ \t\r\n]+$", ""), upper, lower)
    return F.coalesce(*[F.when(plain == s.lower(), s) for s in ORDER_STATUSES], status)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def year_range(column: str, year: int) -> Column:
    """``column`` falls in calendar ``year``, as a half-open range.

    A range (unlike ``year(column) = Y``) reaches the Parquet scan as two
    pushed filters, so row groups outside the year are skipped.
    """
    lo = _dt.date(year, 1, 1)
    hi = _dt.date(year + 1, 1, 1)
    return (F.col(column) >= F.lit(lo)) & (F.col(column) < F.lit(hi))


def as_date(value) -> _dt.date:
    """Accept a ``date`` or ISO text."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def join_null_safe(left, right, keys: list[str], how: str = "inner"):
    """Equi-join on ``keys`` where a null key matches a null key.

    Groups keyed by text such as a state or category treat null as one
    group; a plain equi-join would drop it. Spark plans ``<=>`` as an
    ordinary join key, so this is still a hash or sort-merge join. The
    result keeps the left side's key columns.
    """
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])
