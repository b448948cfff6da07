"""Ledger jobs: consolidate a folder of CSV parts, profile it, clean it and report.

Every job takes the SparkSession and the folder of parts. The consolidated
ledger (before cleaning) comes from ``shopflow.sources.ledger.scan_ledger``;
the cleaned ledger is deduplicated, lowercased, imputed and carries a
derived ``total_amount``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators import cleaning as C
from shopflow.operators.quality import column_profile
from shopflow.operators.stats import exact_median
from shopflow.operators.merge import committed_tags, snapshot_path, write_snapshot
from shopflow.session import checkpoint_dir, work_dir
from shopflow.sources.ledger import LedgerScan, list_csv_parts, listing_fingerprint, scan_ledger


@dataclass
class CleanLedger:
    """The cleaned ledger and what cleaning did."""

    rows: DataFrame          # _file, _line, lowercased data columns, total_amount
    types: dict[str, str]    # lowercased column -> bigint/double/string after filling
    fills: C.FillPlan        # gaps after deduplication and the values written into them


def clean_ledger(scan: LedgerScan, materialise: bool = True) -> CleanLedger:
    """Deduplicate, lowercase, impute and derive ``total_amount``, in that order.

    With ``materialise`` the deduplicated rows are checkpointed to the
    session's checkpoint folder once, so the statistics and every later
    use read them back instead of repeating the shuffle.
    """
    data_cols = scan.columns
    deduped = C.dedupe_keep_first(scan.rows, data_cols)
    lowered = C.lowercase_columns(deduped)
    if materialise:
        checkpoint_dir(lowered.sparkSession)
        lowered = lowered.checkpoint(eager=True)
    types = {c.lower(): t for c, t in scan.types.items()}
    plan = C.plan_fills(lowered.drop(*C.ORDER_COLS), types)
    # An integer column that some part lacks has gaps by construction; as
    # a concatenation of frames would, it is widened to double.
    widen = {c.lower() for c in data_cols if c not in scan.in_every_file}
    filled, out_types = C.fill_gaps(lowered, types, plan, widen)
    price, qty = C.find_price_quantity([c for c in filled.columns if c not in C.ORDER_COLS])
    derived = C.derive_total(filled, price, qty)
    if price is not None:
        out_types[price] = "double"
        out_types["total_amount"] = "double"
    if qty is not None:
        out_types[qty] = "bigint"
    return CleanLedger(rows=derived, types=out_types, fills=plan)


def _data(df: DataFrame) -> DataFrame:
    return df.drop(*C.ORDER_COLS)


def _store(spark: SparkSession) -> str:
    return work_dir(spark, "ledger")


def consolidated(spark: SparkSession, folder: str) -> LedgerScan:
    """The consolidated ledger of ``folder``, materialised once per state of the folder."""
    return scan_ledger(spark, folder, store=f"{_store(spark)}/scans")


_FILL_META = ("pos int, column_name string, data_type string, method string, value_num double, "
              "value_text string, gaps bigint")


def cleaned(spark: SparkSession, folder: str) -> CleanLedger:
    """The cleaned ledger of ``folder`` and its fill plan, materialised once per state of the folder.

    Later jobs on an unchanged folder (same parts, sizes and modification
    times) read the stored tables instead of cleaning again.
    """
    root = f"{_store(spark)}/cleaned/{listing_fingerprint(list_csv_parts(spark, folder))}"
    if not committed_tags(spark, f"{root}/meta"):
        c = clean_ledger(consolidated(spark, folder))
        write_snapshot(c.rows, f"{root}/rows", 0)
        meta = []
        for i, col in enumerate(c.types):
            value = c.fills.value.get(col)
            meta.append((i, col, c.types[col], c.fills.method.get(col),
                         float(value) if isinstance(value, (int, float)) else None,
                         value if isinstance(value, str) else None, c.fills.gaps.get(col, 0)))
        write_snapshot(spark.createDataFrame(meta, _FILL_META).coalesce(1), f"{root}/meta", 0)
    meta = sorted(spark.read.parquet(snapshot_path(spark, f"{root}/meta", 0)).collect(), key=lambda r: r["pos"])
    plan = C.FillPlan(
        method={r["column_name"]: r["method"] for r in meta if r["method"]},
        value={r["column_name"]: (r["value_num"] if r["value_num"] is not None else r["value_text"])
               for r in meta if r["method"]},
        gaps={r["column_name"]: r["gaps"] for r in meta if r["method"]})
    rows = spark.read.parquet(snapshot_path(spark, f"{root}/rows", 0))
    return CleanLedger(rows=rows, types={r["column_name"]: r["data_type"] for r in meta}, fills=plan)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV parts with a header row; quotes are doubled, spaces kept.

    The folder must not exist yet: nothing at ``path`` is replaced.
    """
    (df.write
     .option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def ledger_clean_export(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Consolidate and clean the folder; write it as CSV when ``out_path`` is given.

    Returns the cleaned ledger (data columns and total_amount).
    """
    result = _data(cleaned(spark, folder).rows)
    if out_path:
        export_csv(result, out_path)
    return result


def ledger_file_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV part: read or rejected whole, the reason, and its data row count."""
    scan = consolidated(spark, folder)
    return scan.files.select("file_path", "status", "reason", "data_rows")


def ledger_audit_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Type, populated count, null count and null percentage of every column before cleaning."""
    scan = consolidated(spark, folder)
    prof = column_profile(_data(scan.rows))
    return prof.select("column_name", "data_type", "populated", "nulls", "null_pct")


def ledger_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the consolidated ledger before cleaning."""
    scan = consolidated(spark, folder)
    return scan.rows.agg(F.count(F.lit(1)).alias("row_count")) \
        .select("row_count", F.lit(len(scan.columns)).cast("int").alias("column_count"))


def _column_like(columns: list[str], lower_name: str) -> str | None:
    return next((c for c in columns if c.lower() == lower_name), None)


def ledger_head_tail(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """First and last ``n`` rows in file (path) and line order, before cleaning.

    Each edge is a distributed top-k (``orderBy().limit()``); when the
    ledger has fewer than ``2n`` rows the tail leaves out rows already in
    the head.
    """
    scan = consolidated(spark, folder)
    txn = _column_like(scan.columns, "txn_id")
    txn_col = F.col(f"`{txn}`").try_cast("bigint") if txn else F.lit(None).cast("bigint")
    rows = scan.rows.select("_file", "_line", txn_col.alias("txn_id"))
    head = rows.orderBy("_file", "_line").limit(n)
    tail = rows.orderBy(F.col("_file").desc(), F.col("_line").desc()).limit(n) \
        .join(head.select("_file", "_line"), ["_file", "_line"], "left_anti")
    w = Window.orderBy("_file", "_line")
    edges = head.withColumn("edge", F.lit("head")).withColumn("n", F.row_number().over(w)) \
        .unionByName(tail.withColumn("edge", F.lit("tail")).withColumn("n", F.row_number().over(w)))
    return edges.select("edge", F.col("n").cast("int").alias("n"), F.col("_file").alias("file_path"),
                        F.col("_line").alias("line_no"), "txn_id")


def ledger_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows: rows before, distinct rows after, and the difference."""
    scan = consolidated(spark, folder)
    grouped = _data(scan.rows).groupBy(*[F.col(f"`{c}`") for c in scan.columns]).agg(F.count(F.lit(1)).alias("_c"))
    return grouped.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows_before"),
                       F.count(F.lit(1)).alias("rows_after")) \
        .withColumn("removed", F.col("rows_before") - F.col("rows_after"))


def ledger_imputation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per column with gaps after deduplication: fill method, value (as text) and cells filled."""
    clean = cleaned(spark, folder)
    plan = clean.fills
    rows = []
    for c, method in plan.method.items():
        value = plan.value.get(c)
        rows.append((c, method, C.fill_value_text(value, method), plan.gaps[c] if value is not None else 0))
    return spark.createDataFrame(rows, "column_name string, method string, fill_value string, nulls_filled bigint")


def ledger_remaining_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Null cells left after cleaning, per column and in total (column '*')."""
    clean = cleaned(spark, folder)
    data = _data(clean.rows)
    cols = data.columns
    one = data.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    per = one.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                                        for i, c in enumerate(cols)])))
    total = per.agg(F.sum("nulls").alias("nulls")).select(F.lit("*").alias("column_name"), "nulls")
    return per.unionByName(total).select("column_name", F.col("nulls").cast("bigint").alias("nulls"))


def ledger_high_value_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows whose total_amount is strictly above the exact median total_amount."""
    clean = cleaned(spark, folder)
    data = _data(clean.rows)
    med = exact_median(data, [], "total_amount", out="threshold").first()
    wanted = ["txn_id", "category", "unit_price", "quantity", "total_amount"]
    cols = [F.col(c) if c in data.columns else F.lit(None).alias(c) for c in wanted]
    if med is None:
        return data.where(F.lit(False)).select(*cols, F.lit(None).cast("double").alias("threshold"))
    threshold = F.lit(med["threshold"]).cast("double")
    return data.where(F.col("total_amount") > threshold).select(*cols, threshold.alias("threshold"))


def ledger_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, units and total amount per category of the cleaned ledger (exact text)."""
    clean = cleaned(spark, folder)
    data = _data(clean.rows)
    return data.groupBy("category").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").alias("total_amount"))


def approx_ledger_distinct_values(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per column before cleaning (HyperLogLog++ sketches).

    One aggregate holds one fixed-size sketch per column, however many rows
    and values there are.
    """
    scan = consolidated(spark, folder)
    cols = scan.columns
    # One (column, value) row per cell, values as the canonical text of their
    # parsed type; one sketch per column key keeps each aggregation buffer small.
    cells = scan.rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v")) for c in cols]))
        .alias("_c")).select("_c.*")
    est = cells.groupBy("column_name").agg(F.approx_count_distinct("v", rsd).cast("double").alias("distinct_est"))
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(est, "column_name", "left") \
        .select("column_name", F.coalesce("distinct_est", F.lit(0.0)).alias("distinct_est"))


def ledger_category_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category spellings of the cleaned ledger that collapse to one value after trimming and case-folding.

    One row per spelling of a folded value that has two or more spellings,
    with the folded value and the row count: the input for a category
    cleaning map.
    """
    data = _data(cleaned(spark, folder).rows)
    per = data.groupBy("category").agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("folded", F.lower(F.trim(F.col("category"))))
    spellings = per.groupBy("folded").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return per.join(spellings, "folded").select("folded", "category", "rows")
