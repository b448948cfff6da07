"""Per-load-batch arrival monitoring, one batch at a time as batches arrive.

For each new batch the job counts its order rows, the orders never seen in
earlier batches, the re-sent rows, its order lines and the lines whose
order is not known yet. Each commit writes the order ids new in it and
its metrics rows into one attempt folder (``commits/v=<last batch>/``),
marked finished last, so a restart continues from the first batch
without a finished commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.merge import committed_tags, fresh_snapshot_path, mark_committed, snapshot_path

METRICS = ("batch_id bigint, order_rows bigint, new_orders bigint, resent_rows bigint, "
           "line_rows bigint, orphan_lines bigint")


def _commits(spark: SparkSession, state_dir: str, below: int | None = None) -> list[str]:
    table = f"{state_dir}/commits"
    return [snapshot_path(spark, table, t) for t in committed_tags(spark, table) if below is None or t < below]


def _seen(spark: SparkSession, state_dir: str, below: int) -> DataFrame:
    """Order ids seen in commits that end before batch ``below``."""
    folders = _commits(spark, state_dir, below)
    if not folders:
        return spark.createDataFrame([], "order_id bigint")
    return spark.read.parquet(*[f"{c}/seen" for c in folders]).select("order_id")


def monitor_batches(spark: SparkSession, orders: DataFrame, lines: DataFrame, state_dir: str,
                    batches_per_commit: int | None = None) -> list[int]:
    """Process every batch id above the last committed one, in ascending order.

    Pending batches are processed together, up to ``batches_per_commit`` at
    a time (all by default), in one set-based pass: an order is new in the
    first batch that carries it, unless an earlier commit has seen it, and
    a line is an orphan when its order is first seen after the line's
    batch or never. The commit's new order ids and then its metrics rows
    are written under the tag of its last batch. Returns the batch ids
    processed.
    """
    done = committed_tags(spark, f"{state_dir}/commits")
    last = done[-1] if done else None
    ids = orders.select("batch_id").union(lines.select("batch_id")).distinct()
    if last is not None:
        ids = ids.where(F.col("batch_id") > F.lit(last))
    pending = sorted(r[0] for r in ids.collect())
    size = batches_per_commit or max(len(pending), 1)
    processed = []
    for i in range(0, len(pending), size):
        group = pending[i:i + size]
        lo, hi = group[0], group[-1]
        in_group = F.col("batch_id").between(lo, hi)
        ob = orders.where(in_group).select("batch_id", "order_id")
        lb = lines.where(in_group).select("batch_id", "order_id")
        seen = _seen(spark, state_dir, lo)
        first = ob.groupBy("order_id").agg(F.min("batch_id").alias("first_batch")) \
            .join(seen, "order_id", "left_anti")
        # One attempt folder holds the commit's new order ids and metrics; it
        # counts only once marked, so the two always belong together.
        attempt = fresh_snapshot_path(f"{state_dir}/commits", hi)
        first.write.parquet(f"{attempt}/seen")
        first = spark.read.parquet(f"{attempt}/seen")
        order_rows = ob.groupBy("batch_id").agg(F.count(F.lit(1)).alias("order_rows"))
        new_orders = first.groupBy(F.col("first_batch").alias("batch_id")).agg(F.count(F.lit(1)).alias("new_orders"))
        seen_ids = seen.select("order_id").withColumn("_seen", F.lit(True))
        orphan = lb.join(first, "order_id", "left").join(seen_ids, "order_id", "left") \
            .where(F.col("_seen").isNull() & (F.col("first_batch").isNull() | (F.col("first_batch") > F.col("batch_id"))))
        line_rows = lb.groupBy("batch_id").agg(F.count(F.lit(1)).alias("line_rows"))
        orphans = orphan.groupBy("batch_id").agg(F.count(F.lit(1)).alias("orphan_lines"))
        batches = spark.createDataFrame([(b,) for b in group], "batch_id bigint")
        metrics = batches.join(order_rows, "batch_id", "left").join(new_orders, "batch_id", "left") \
            .join(line_rows, "batch_id", "left").join(orphans, "batch_id", "left").fillna(0)
        metrics = metrics.select("batch_id", "order_rows", "new_orders",
                                 (F.col("order_rows") - F.col("new_orders")).alias("resent_rows"),
                                 "line_rows", "orphan_lines")
        metrics.coalesce(1).write.parquet(f"{attempt}/metrics")
        mark_committed(spark, attempt)
        processed += group
    return processed


def batch_metrics(spark: SparkSession, state_dir: str) -> DataFrame:
    """Metrics rows of every finished commit."""
    folders = _commits(spark, state_dir)
    if not folders:
        return spark.createDataFrame([], METRICS)
    return spark.read.schema(METRICS).parquet(*[f"{c}/metrics" for c in folders])
