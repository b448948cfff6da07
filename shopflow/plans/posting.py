"""Stock posting jobs over the current shop tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.batch_posting import post_new_batches, posting_record
from shopflow.operators.merge import committed_tags, fresh_snapshot_path, mark_committed, snapshot_path
from shopflow.operators.posting import PostingInput, post_orders, write_posting
from shopflow.plans.lookups import current_lines, current_orders, feed_fingerprint
from shopflow.session import work_dir
from shopflow.sources.feeds import read_feed

POSTED_FEEDS = ["purchase_orders", "order_lines", "shoppers", "products"]


def posting_input(spark: SparkSession, base_dir: str) -> PostingInput:
    return PostingInput(
        orders=current_orders(spark, base_dir, "batch_id", "customer_id", "order_date", "status", "total_amount"),
        lines=current_lines(spark, base_dir, "order_id", "product_id", "quantity", "unit_price", "discount_pct"),
        customers=read_feed(spark, base_dir, "shoppers").select("customer_id"),
        products=read_feed(spark, base_dir, "products").select("product_id", "stock_qty"),
    )


def run_posting(spark: SparkSession, base_dir: str) -> str:
    """Post the feeds of ``base_dir`` once per state of their files; returns the folder holding the results.

    Results go to a fresh attempt folder that is marked committed only after
    every table is written. A finished posting is reused and an interrupted one
    resumes from its last finished round, as long as no feed has changed.
    """
    feeds = [feed_fingerprint(spark, f"{base_dir.rstrip('/')}/{name}.parquet") for name in POSTED_FEEDS]
    tag = hashlib.sha1("".join(feeds).encode()).hexdigest()[:16]
    root = work_dir(spark, "posting", tag)
    if committed_tags(spark, f"{root}/result"):
        return snapshot_path(spark, f"{root}/result", 0)
    inp = posting_input(spark, base_dir)
    result = post_orders(inp, rounds_dir=f"{root}/rounds")
    out = fresh_snapshot_path(f"{root}/result", 0)
    write_posting(spark, inp, result, out)
    mark_committed(spark, out)
    return out


def order_stock_posting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post every current order all-or-nothing; one row per order with posted true or false."""
    out = run_posting(spark, base_dir)
    return spark.read.parquet(f"{out}/decisions").select("order_id", "batch_id", "posted")


def product_stock_after_posting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock of every product before and after all-or-nothing posting."""
    out = run_posting(spark, base_dir)
    return spark.read.parquet(f"{out}/product_stock")


def order_posting_by_batch(spark: SparkSession, base_dir: str, record: str | None = None) -> DataFrame:
    """When each order first arrived and which batch posted it, with what was known by then.

    Each run posts the batches that have arrived since the last one. The record at
    ``record``, by default in the work folder, keeps decisions, stock after each batch,
    refusals with the rules broken, and lines that came after their order was posted.
    """
    record = record or work_dir(spark, "posting-by-batch", hashlib.sha1(base_dir.encode()).hexdigest()[:12])
    post_new_batches(spark, *[read_feed(spark, base_dir, feed) for feed in POSTED_FEEDS], record)
    posted = F.col("posted")
    return posting_record(spark, record, "tries").groupBy("order_id").agg(
        F.min("batch_id").alias("first_batch"), F.max(F.when(posted, F.col("batch_id"))).alias("posted_batch"),
        F.max(F.when(posted, F.col("units"))).alias("units"))
