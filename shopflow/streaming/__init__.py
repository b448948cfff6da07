"""Incremental jobs that keep results current as data arrives.

Sinks are written as epoch-versioned snapshots (``{table}/v=<epoch>/``, one
attempt folder per write, valid once ``_SUCCESS`` exists). A micro-batch
computes its snapshot from the newest committed snapshot *older* than its
epoch, so when Structured Streaming replays an epoch after a failure the
replay writes the same content again: results are exactly-once without a
transactional table format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators.merge import committed_tags, snapshot_path
from shopflow.operators.merge import write_snapshot as _write


def previous_snapshot(spark: SparkSession, table: str, epoch: int, schema) -> DataFrame:
    """Newest committed snapshot of ``table`` older than ``epoch`` (empty if none)."""
    tags = [t for t in committed_tags(spark, table) if t < epoch]
    if not tags:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshot_path(spark, table, tags[-1]))


def latest_snapshot(spark: SparkSession, table: str, schema) -> DataFrame:
    tags = committed_tags(spark, table)
    if not tags:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshot_path(spark, table, tags[-1]))


def write_snapshot(df: DataFrame, table: str, epoch: int) -> None:
    _write(df, table, epoch)
