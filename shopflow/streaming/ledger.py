"""Exactly-once ingest of CSV ledger parts as they arrive in a folder.

Spark's file stream source skips file names that start with ``_`` or
``.``, which back-office exports do produce, so arrivals are tracked here
with the same listing the batch reader uses: each run lists the folder,
takes the parts not yet ingested in ``modified_at`` order, and commits them
up to a total size at a time. A commit ``k`` writes its rows, its rejected files
and the list of its files into one attempt folder of its own
(``commits/v=k/attempt=<id>/``) and marks it finished last; only finished
commits count. A restart therefore re-runs an unfinished commit into a new
attempt folder, and never repeats a finished one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.merge import committed_tags, fresh_snapshot_path, mark_committed, snapshot_path
from shopflow.sources.ledger import ParsedParts, list_csv_parts, parse_parts

# The ten standard ledger fields, in order; header names match ignoring case.
LEDGER_FIELDS = ["txn_id", "order_ref", "customer_ref", "category", "product_name", "unit_price",
                 "quantity", "txn_date", "payment_method", "note"]
# Header spellings that stand for a standard field.
FIELD_ALIASES = {"qty": "quantity"}

#: Bytes of parts that one commit takes, so that many small parts don't make many commits.
COMMIT_BYTES = 1 << 30

RAW_SCHEMA = "file_path string, line_no int, " + ", ".join(f"{c} string" for c in LEDGER_FIELDS)


def _commits(spark: SparkSession, state_dir: str) -> list[str]:
    """Folders of the finished commits, in commit order."""
    table = f"{state_dir.rstrip('/')}/commits"
    return [snapshot_path(spark, table, k) for k in committed_tags(spark, table)]


def ingested_files(spark: SparkSession, state_dir: str) -> set[str]:
    paths = [f"{c}/progress" for c in _commits(spark, state_dir)]
    return {r[0] for r in spark.read.parquet(*paths).collect()} if paths else set()


def commit_groups(parts: list[Row], files_per_commit: int | None = None) -> list[list[Row]]:
    """The listed parts in order, in groups of so many files, or else of ``COMMIT_BYTES``."""
    groups, size = [], 0
    for part in parts:
        full = len(groups[-1]) >= files_per_commit if files_per_commit and groups else size + part["size"] > COMMIT_BYTES
        if not groups or full:
            groups.append([])
            size = 0
        groups[-1].append(part)
        size += part["size"]
    return groups


def standard_rows(spark: SparkSession, parsed: ParsedParts) -> DataFrame:
    """``file_path, line_no`` and the ten standard fields of each data row, as text; null where a part lacks a field."""
    if parsed.strings is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    # A column is spelled as in the first part that has it, which may be an alias.
    lower = {FIELD_ALIASES.get(c.lower(), c.lower()): c for c in parsed.columns} | {c.lower(): c for c in parsed.columns}
    fields = [F.col(f"`{lower[f]}`").alias(f) if f in lower else F.lit(None).cast("string").alias(f) for f in LEDGER_FIELDS]
    return parsed.strings.select(F.col("_file").alias("file_path"), F.col("_line").alias("line_no"), *fields)


def ingest_new_parts(spark: SparkSession, folder: str, state_dir: str, files_per_commit: int | None = None,
                     max_commits: int | None = None) -> int:
    """Ingest parts of ``folder`` not yet ingested, oldest first; returns the number of commits made.

    A commit takes ``files_per_commit`` parts, or by default as many as make up ``COMMIT_BYTES``.
    """
    parts = list_csv_parts(spark, folder)
    listing = parts.orderBy("modified_at", "file_path").collect()
    done = ingested_files(spark, state_dir)
    pending = [r for r in listing if r["file_path"] not in done]
    table = f"{state_dir.rstrip('/')}/commits"
    tags = committed_tags(spark, table)
    k = (tags[-1] + 1) if tags else 0
    groups = commit_groups(pending, files_per_commit)[:max_commits]
    for group in groups:
        parsed = parse_parts(spark, spark.createDataFrame(group, parts.schema), FIELD_ALIASES)
        rows = standard_rows(spark, parsed)
        # One attempt folder holds the commit's rows, rejections and file
        # list; it counts only once marked, so its parts always belong together.
        attempt = fresh_snapshot_path(table, k)
        rows.write.parquet(f"{attempt}/raw")
        parsed.files.where(F.col("status") == "rejected").select("file_path", "reason") \
            .write.parquet(f"{attempt}/rejected")
        spark.createDataFrame([(r["file_path"],) for r in group], "file_path string") \
            .write.parquet(f"{attempt}/progress")
        mark_committed(spark, attempt)
        k += 1
    return len(groups)


def ingested_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """All rows of finished commits."""
    paths = [f"{c}/raw" for c in _commits(spark, state_dir)]
    if not paths:
        return spark.createDataFrame([], RAW_SCHEMA)
    return spark.read.schema(RAW_SCHEMA).parquet(*paths)


def rejected_parts(spark: SparkSession, state_dir: str) -> DataFrame:
    paths = [f"{c}/rejected" for c in _commits(spark, state_dir)]
    if not paths:
        return spark.createDataFrame([], "file_path string, reason string")
    return spark.read.schema("file_path string, reason string").parquet(*paths)
