"""Posting of orders load batch by load batch, with a lasting record of what was decided.

When a batch arrives, its orders are tried with the headers and lines known by
then, against the stock that earlier postings left. A posting is final. A refused
order is tried again only when a later batch sends it again.

All batches that wait are decided together: an order's header and lines as of each
of its batches make one try, and ``post_orders`` settles all tries at once in the
order of batches. The record is a series of commits, each a folder that counts
only once marked; it holds ``tries``, ``posted_orders``, ``posted_lines``, ``stock``
(of the products that a batch sold) and ``late_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators.current import as_known_by_batch
from shopflow.operators.merge import committed_tags, fresh_snapshot_path, mark_committed, snapshot_path
from shopflow.operators.posting import PostingInput, post_orders

HEADER = ["customer_id", "order_date", "status", "total_amount"]
LINE = ["order_id", "product_id", "quantity", "unit_price", "discount_pct"]
TABLES = {
    "tries": "order_id bigint, batch_id bigint, posted boolean, units bigint, rules array<string>",
    "posted_orders": "order_id bigint, batch_id bigint, customer_id bigint, order_date date, status string, "
                     "total_amount decimal(12,2)",
    "posted_lines": "item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), "
                    "discount_pct decimal(5,2), batch_id bigint",
    "stock": "batch_id bigint, product_id bigint, units bigint, stock_after bigint",
    "late_lines": "item_id bigint, order_id bigint, batch_id bigint, posted_batch bigint",
}


def posting_record(spark: SparkSession, record: str, table: str) -> DataFrame:
    """One of the record's ``TABLES`` over all finished commits."""
    folders = [snapshot_path(spark, record, tag) for tag in committed_tags(spark, record)]
    if not folders:
        return spark.createDataFrame([], TABLES[table])
    return spark.read.schema(TABLES[table]).parquet(*[f"{folder}/{table}" for folder in folders])


def lines_of_tries(lines: DataFrame, tries: DataFrame) -> DataFrame:
    """All lines that carry a tried order's id as of the batch of the try."""
    items = lines.join(tries, "order_id", "left_semi").select("item_id").distinct()
    versions = as_known_by_batch(lines.join(items, "item_id", "left_semi"), "item_id", "loaded_at", LINE) \
        .withColumnRenamed("batch_id", "since")
    known = (F.col("since") <= F.col("batch_id")) & (F.col("until").isNull() | (F.col("batch_id") < F.col("until")))
    return versions.join(tries.select("order_id", "batch_id"), "order_id").where(known).drop("since", "until")


def _stock_by_batch(products: DataFrame, sold: DataFrame) -> DataFrame:
    """Per batch and product sold in it, the stock afterwards; ``products`` has the stock before all of them."""
    so_far = F.sum("units").over(Window.partitionBy("product_id").orderBy("batch_id"))
    return sold.join(products, "product_id").select("batch_id", "product_id", "units",
                                                    (F.col("stock_qty") - so_far).alias("stock_after"))


def post_new_batches(spark: SparkSession, orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame,
                     record: str, batches_per_commit: int | None = None) -> list[int]:
    """Posts the batches above the last one in ``record``, in ascending order; returns their ids.

    ``orders`` and ``lines`` are all rows received, with ``batch_id`` and ``loaded_at``.
    By default one commit takes all new batches. A stopped run leaves its commit
    unmarked, and the next one does it again from the same state.
    """
    done = committed_tags(spark, record)
    ids = orders.select("batch_id").union(lines.select("batch_id")).distinct()
    pending = sorted(r.batch_id for r in ids.collect() if not done or r.batch_id > done[-1])
    size = batches_per_commit or max(len(pending), 1)
    for i in range(0, len(pending), size):
        _post(spark, orders, lines, customers, products, record, pending[i], pending[min(i + size, len(pending)) - 1])
    return pending


def _post(spark: SparkSession, orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame,
          record: str, first: int, last: int) -> None:
    out, new = fresh_snapshot_path(record, last), F.col("batch_id").between(first, last)
    orders, lines = (rows.where(F.col("batch_id") <= last) for rows in (orders, lines))
    posted = posting_record(spark, record, "tries").where("posted").select("order_id", F.col("batch_id").alias("posted_batch"))
    resent = orders.where(new).select("order_id").distinct().join(posted, "order_id", "left_anti")
    tries = as_known_by_batch(orders.join(resent, "order_id", "left_semi"), "order_id", "loaded_at", HEADER).where(new).drop("until") \
        .checkpoint(eager=True)
    items = lines_of_tries(lines, tries).checkpoint(eager=True)
    sold = posting_record(spark, record, "stock").groupBy("product_id").agg(F.sum("units").alias("_sold"))
    left = (F.coalesce("stock_qty", F.lit(0)) - F.coalesce("_sold", F.lit(0))).alias("stock_qty")
    stock = products.join(sold, "product_id", "left").select("product_id", left)
    result = post_orders(PostingInput(tries, items, customers, stock))

    units = items.groupBy("order_id", "batch_id").agg(F.sum("quantity").alias("_units"))
    result.decisions.join(units, ["order_id", "batch_id"], "left").select(
        "order_id", "batch_id", "posted", F.when(F.col("posted"), F.coalesce("_units", F.lit(0))).alias("units"), "rules") \
        .write.parquet(f"{out}/tries")
    decided = spark.read.schema(TABLES["tries"]).parquet(f"{out}/tries").where("posted").select("order_id", "batch_id")
    tries.join(decided, ["order_id", "batch_id"], "left_semi").write.parquet(f"{out}/posted_orders")
    items = items.join(decided, ["order_id", "batch_id"], "left_semi")
    items.write.parquet(f"{out}/posted_lines")
    per_batch = items.groupBy("batch_id", "product_id").agg(F.sum("quantity").alias("units"))
    _stock_by_batch(stock, per_batch).write.parquet(f"{out}/stock")
    posted = posted.union(decided)
    lines.where(new).select("item_id", "order_id", "batch_id").join(posted, "order_id") \
        .where(F.col("batch_id") > F.col("posted_batch")).select("item_id", "order_id", "batch_id", "posted_batch") \
        .write.parquet(f"{out}/late_lines")
    mark_committed(spark, out)
