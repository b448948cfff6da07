"""Declared table rules, checked as set-based Spark jobs.

A relational database checks primary keys, NOT NULL, CHECK, UNIQUE and
FOREIGN KEY constraints one row at a time as rows are inserted. Parquet
tables have no such enforcement, so each rule here is a query: a grouping
on the key for uniqueness, one pass of ``when`` expressions for row-level
rules, and an anti join for references. All row-level rules of a table are
evaluated in a single scan, however many rules there are.

Violations share one shape: ``(table_name, rule, row_key, n_rows)``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import ORDER_STATUSES


@dataclass(frozen=True)
class Reference:
    rule: str
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    """Rules of one table: key, required columns, value checks, uniqueness, references, defaults."""

    name: str
    key: str
    version: str | None = None
    not_null: tuple[str, ...] = ()
    checks: tuple[tuple[str, str], ...] = ()  # (rule name, SQL predicate that must hold)
    unique: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    defaults: dict = field(default_factory=dict)

    def check_columns(self) -> list[tuple[str, Column]]:
        return [(rule, F.expr(pred)) for rule, pred in self.checks]


_STATUS_LIST = ", ".join(f"'{s}'" for s in ORDER_STATUSES)

SHOPPERS_SPEC = TableSpec(
    name="shoppers", key="customer_id", version="updated_at",
    not_null=("first_name", "last_name", "email", "city", "state", "join_date"),
    unique=("email",),
    defaults={"is_premium": False},
)
PRODUCTS_SPEC = TableSpec(
    name="products", key="product_id",
    not_null=("product_name", "category", "brand", "unit_price", "stock_qty"),
    checks=(("unit_price_positive", "unit_price > 0"), ("stock_non_negative", "stock_qty >= 0")),
    defaults={"stock_qty": 0},
)
ORDERS_SPEC = TableSpec(
    name="purchase_orders", key="order_id", version="loaded_at",
    not_null=("customer_id", "order_date", "status", "total_amount"),
    checks=(("status_allowed", f"status IN ({_STATUS_LIST})"),
            ("total_non_negative", "total_amount >= 0")),
    references=(Reference("customer_ref", "customer_id", "shoppers", "customer_id"),),
    defaults={"status": "Pending"},
)
LINES_SPEC = TableSpec(
    name="order_lines", key="item_id", version="loaded_at",
    not_null=("order_id", "product_id", "quantity", "unit_price"),
    checks=(("quantity_positive", "quantity > 0"), ("unit_price_positive", "unit_price > 0"),
            ("discount_range", "discount_pct BETWEEN 0 AND 100")),
    references=(Reference("order_ref", "order_id", "purchase_orders", "order_id"),
                Reference("product_ref", "product_id", "products", "product_id")),
    defaults={"discount_pct": 0},
)
SHOP_SPECS = {s.name: s for s in (SHOPPERS_SPEC, PRODUCTS_SPEC, ORDERS_SPEC, LINES_SPEC)}

VIOLATION_COLUMNS = ["table_name", "rule", "row_key", "n_rows"]


def _failing(df: DataFrame, spec: TableSpec, labelled: list[tuple[str, Column]], name_col: str) -> DataFrame:
    """One row per (label, key) with the number of raw rows failing that label."""
    if not labelled:
        return df.sparkSession.createDataFrame([], f"{name_col} string, row_key bigint, n_rows bigint")
    tags = F.array_compact(F.array(*[F.when(failed, F.lit(label)) for label, failed in labelled]))
    exploded = df.select(F.col(spec.key).cast("bigint").alias("row_key"), F.explode(tags).alias(name_col))
    return exploded.groupBy(name_col, "row_key").agg(F.count(F.lit(1)).alias("n_rows"))


def primary_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values on two or more rows, plus one row counting null keys."""
    counts = df.groupBy(F.col(spec.key).cast("bigint").alias("row_key")).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = counts.where(F.col("row_key").isNull() | (F.col("n_rows") > 1))
    return bad.select(F.lit(spec.name).alias("table_name"), F.lit("primary_key").alias("rule"),
                      "row_key", "n_rows")


def not_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per (column, key): raw rows leaving a required column null. An empty string is a value."""
    labelled = [(c, F.col(c).isNull()) for c in spec.not_null]
    res = _failing(df, spec, labelled, "column_name")
    return res.select(F.lit(spec.name).alias("table_name"), "column_name", "row_key", "n_rows")


def domain_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per (rule, key): raw rows whose value breaks a check; a null value passes, as in SQL."""
    labelled = [(rule, F.coalesce(~pred, F.lit(False))) for rule, pred in spec.check_columns()]
    res = _failing(df, spec, labelled, "rule")
    return res.select(F.lit(spec.name).alias("table_name"), "rule", "row_key", "n_rows")


def reference_violations(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Per (rule, child key): rows whose non-null reference has no parent row."""
    out = None
    for ref in spec.references:
        parent_keys = parents[ref.parent].select(F.col(ref.parent_key).alias("_pk")).distinct()
        child = df.where(F.col(ref.column).isNotNull()).select(spec.key, ref.column)
        orphans = child.join(parent_keys, F.col(ref.column) == F.col("_pk"), "left_anti")
        part = orphans.groupBy(F.col(spec.key).cast("bigint").alias("row_key")) \
            .agg(F.count(F.lit(1)).alias("n_rows")) \
            .select(F.lit(spec.name).alias("table_name"), F.lit(ref.rule).alias("rule"), "row_key", "n_rows")
        out = part if out is None else out.unionByName(part)
    if out is None:
        return df.sparkSession.createDataFrame([], "table_name string, rule string, row_key bigint, n_rows bigint")
    return out


def unique_violations(current_rows: DataFrame, column: str, count_name: str = "n_customers") -> DataFrame:
    """Non-null values of ``column`` held by two or more rows (exact text)."""
    return current_rows.where(F.col(column).isNotNull()).groupBy(column) \
        .agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def failed_rule_names(df: DataFrame, spec: TableSpec) -> Column:
    """Array of every row-level rule a row breaks (not-null and checks), empty when clean."""
    tags = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.not_null]
    tags += [F.when(F.coalesce(~pred, F.lit(False)), F.lit(rule)) for rule, pred in spec.check_columns()]
    if not tags:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*tags))


def apply_defaults(df: DataFrame, spec: TableSpec, schema) -> DataFrame:
    """Add declared defaults for columns the input omits; present columns, nulls included, stay.

    ``schema`` fixes the output column order and types.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in spec.defaults:
            cols.append(F.lit(spec.defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def column_profile(df: DataFrame, table_name: str | None = None, half_even: bool = True) -> DataFrame:
    """Type, populated count, null count and null percentage of every column, in one aggregate.

    The single aggregate row is turned into one row per column with
    ``inline``, so the number of scans does not grow with the column count.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f"`{c}`")).alias(f"_p{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                        F.col(f"_p{i}").alias("populated"), F.lit(i).alias("position"))
               for i, c in enumerate(cols)]
    rows = one.select("_rows", F.inline(F.array(*structs)))
    nulls = F.col("_rows") - F.col("populated")
    ratio = F.try_divide(nulls.cast("double") * F.lit(100.0), F.col("_rows").cast("double"))
    rounded = F.bround(ratio, 2) if half_even else F.round(ratio, 2)
    out = rows.select(
        *([F.lit(table_name).alias("table_name")] if table_name else []),
        "column_name", "data_type", F.col("populated").cast("bigint").alias("populated"),
        nulls.cast("bigint").alias("nulls"), F.coalesce(rounded, F.lit(0.0)).alias("null_pct"), "position")
    return out


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Raw rows, distinct rows (all columns, nulls equal) and exact repeats."""
    distinct = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_c"))
    return distinct.agg(F.sum("_c").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated"))
