"""Cleaning of a consolidated ledger: deduplicate, rename, impute, derive.

The steps run in a fixed order, because each depends on the one before:
exact repeats are removed first (so fill values come from distinct rows),
names are lowercased, numeric gaps are filled with the column's exact
median and text gaps with its most frequent value, and finally
``total_amount = price * quantity`` is derived. Rows that become equal
through filling are kept: nothing deduplicates again.

All statistics for all columns are computed together: one aggregate for
null counts, one distributed exact-median job over the numeric columns
stacked into (column, value) rows, and one most-frequent job over the text
columns. Only one small row per column returns to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.stats import exact_median, most_frequent

ORDER_COLS = ["_file", "_line"]
NUMERIC = ("bigint", "double")
FALLBACK_TEXT = "Unspecified"


def dedupe_keep_first(df: DataFrame, data_cols: list[str], order_cols=ORDER_COLS) -> DataFrame:
    """Drop exact repeats over ``data_cols`` (nulls equal), keeping each row's earliest position."""
    first = F.min(F.struct(*[F.col(c) for c in order_cols])).alias("_first")
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in data_cols]).agg(first)
    return grouped.select(*[F.col(f"_first.{c}").alias(c) for c in order_cols],
                          *[F.col(f"`{c}`") for c in data_cols])


def columns_by_type(df: DataFrame, numeric: bool = True, skip=ORDER_COLS) -> list[str]:
    """Names of the numeric columns, or of all the others (schema only, no job)."""
    from pyspark.sql.types import NumericType

    return [f.name for f in df.schema.fields
            if f.name not in skip and isinstance(f.dataType, NumericType) == numeric]


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates and padding absent columns with nulls.

    Columns that disagree in type are reconciled first: all-numeric
    disagreements become double, any other disagreement becomes string.
    Column order is first appearance across the frames.
    """
    from pyspark.sql.types import NumericType

    order: list[str] = []
    kinds: dict[str, set] = {}
    for df in frames:
        for f in df.schema.fields:
            if f.name not in kinds:
                order.append(f.name)
                kinds[f.name] = set()
            kinds[f.name].add(f.dataType)
    target = {}
    for c, ts in kinds.items():
        if len(ts) == 1:
            target[c] = next(iter(ts))
        elif all(isinstance(t, NumericType) for t in ts):
            target[c] = "double"
        else:
            target[c] = "string"
    out = None
    for df in frames:
        aligned = df.select(*[F.col(f"`{c}`").cast(target[c]).alias(c) for c in df.columns])
        out = aligned if out is None else out.unionByName(aligned, allowMissingColumns=True)
    return out.select(*[F.col(f"`{c}`") for c in order])


def lowercase_columns(df: DataFrame, keep=ORDER_COLS) -> DataFrame:
    """Rename every column to lower case; values are untouched."""
    return df.toDF(*[c if c in keep else c.lower() for c in df.columns])


@dataclass
class FillPlan:
    """Per column with gaps: method ('median' or 'mode'), fill value (None if none) and gap count."""

    method: dict[str, str]
    value: dict[str, object]
    gaps: dict[str, int]


def plan_fills(df: DataFrame, types: dict[str, str]) -> FillPlan:
    """Exact medians of numeric columns and modes of text columns, for columns with gaps."""
    cols = list(types)
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"g{i}") for i, c in enumerate(cols)]).first()
    gaps = {c: counts[f"g{i}"] for i, c in enumerate(cols) if counts[f"g{i}"] > 0}
    method = {c: ("median" if types[c] in NUMERIC else "mode") for c in gaps}
    value: dict[str, object] = {}
    num = [c for c in gaps if method[c] == "median"]
    txt = [c for c in gaps if method[c] == "mode"]
    if num:
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("v")) for c in num]))
            .alias("_s")).select("_s.*")
        for r in exact_median(stacked, ["column_name"], "v", out="m").collect():
            value[r["column_name"]] = r["m"]
    if txt:
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v")) for c in txt]))
            .alias("_s")).select("_s.*")
        for r in most_frequent(stacked, ["column_name"], "v", out="m").collect():
            value[r["column_name"]] = r["m"]
        for c in txt:
            value.setdefault(c, FALLBACK_TEXT)
    for c in num:
        value.setdefault(c, None)
    return FillPlan(method=method, value=value, gaps=gaps)


def fill_gaps(df: DataFrame, types: dict[str, str], plan: FillPlan, widen: set[str]) -> tuple[DataFrame, dict]:
    """Fill gaps by ``plan``; integer columns in ``widen`` become double first.

    Returns the filled frame and the resulting column types.
    """
    out_types = dict(types)
    cols = []
    for c in df.columns:
        ref = F.col(f"`{c}`")
        if c not in types:
            cols.append(ref)
            continue
        t = types[c]
        if t == "bigint" and c in widen:
            ref, t = ref.cast("double"), "double"
        if c in plan.gaps and plan.value.get(c) is not None:
            ref = F.coalesce(ref, F.lit(plan.value[c]).cast(t))
        out_types[c] = t
        cols.append(ref.alias(c))
    return df.select(*cols), out_types


def find_price_quantity(columns: list[str]) -> tuple[str | None, str | None]:
    """First column containing 'price', and first containing 'quant' or 'qty' (lowercased names)."""
    price = next((c for c in columns if "price" in c), None)
    qty = next((c for c in columns if "quant" in c or "qty" in c), None)
    if price is not None and price == qty:
        raise ValueError(f"column {price!r} matches both price and quantity; name them explicitly")
    return price, qty


def derive_total(df: DataFrame, price: str | None, qty: str | None) -> DataFrame:
    """Cast price to double and quantity to a truncated integer; total_amount = price * quantity.

    Without a quantity column the total is the price. With neither a price
    nor an existing total_amount column there is nothing to derive.
    """
    if price is None:
        if "total_amount" in df.columns:
            return df
        raise ValueError("no column whose name contains 'price'")
    cols = {c: F.col(f"`{c}`") for c in df.columns}
    cols[price] = cols[price].cast("double")
    if qty is not None:
        cols[qty] = cols[qty].cast("double").cast("bigint")
        total = cols[price] * cols[qty].cast("double")
    else:
        total = cols[price]
    names = list(df.columns)
    if "total_amount" not in names:
        names.append("total_amount")
    cols["total_amount"] = total
    return df.select(*[cols[c].alias(c) for c in names])


def fill_value_text(value, method: str):
    """A fill value as text: numbers without exponent, trailing zeros trimmed (one decimal kept)."""
    if value is None:
        return None
    if method == "median":
        text = format(float(value), ".10f").rstrip("0")
        return text + "0" if text.endswith(".") else text
    return str(value)
