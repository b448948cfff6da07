"""Jobs that maintain persistent tables: current-version merges, the year layout, defaults."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import as_date
from shopflow.operators.merge import committed_tags, read_table, snapshot_path, upsert_latest, write_snapshot
from shopflow.operators.quality import ORDERS_SPEC, apply_defaults
from shopflow.plans.lookups import (CURRENT_LINES_CTE, CURRENT_ORDERS_CTE, CURRENT_SHOPPERS_CTE, current_orders,
                                    feed_fingerprint)
from shopflow.session import work_dir
from shopflow.sources.feeds import ORDER_LINES, PURCHASE_ORDERS, SHOPPERS, read_feed


def _table_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    tag = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
    return work_dir(spark, "tables", tag, name)


def merge_shoppers(spark: SparkSession, feed: DataFrame, table: str) -> DataFrame:
    """Upsert a shopper feed into the current customer table at ``table`` and return the table."""
    upsert_latest(spark, table, feed, "customer_id", "updated_at", schema=SHOPPERS)
    return read_table(spark, table, "customer_id", "updated_at", SHOPPERS)


def merge_order_batches(spark: SparkSession, feed: DataFrame, table: str) -> DataFrame:
    """Merge order-header load batches into the current orders table and return it."""
    upsert_latest(spark, table, feed, "order_id", "loaded_at", schema=PURCHASE_ORDERS)
    return read_table(spark, table, "order_id", "loaded_at", PURCHASE_ORDERS)


def merge_line_batches(spark: SparkSession, feed: DataFrame, table: str) -> DataFrame:
    """Merge order-line load batches into the current order-items table and return it."""
    upsert_latest(spark, table, feed, "item_id", "loaded_at", schema=ORDER_LINES)
    return read_table(spark, table, "item_id", "loaded_at", ORDER_LINES)


SHOPPER_CURRENT_MERGE_SQL = f"WITH {CURRENT_SHOPPERS_CTE} SELECT * FROM cur_shoppers"
ORDER_CURRENT_MERGE_SQL = f"WITH {CURRENT_ORDERS_CTE} SELECT * FROM cur_orders"
LINE_CURRENT_MERGE_SQL = f"WITH {CURRENT_LINES_CTE} SELECT * FROM cur_lines"


def shopper_current_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current customer table after merging the shopper feed (kept in the work folder)."""
    feed = read_feed(spark, base_dir, "shoppers")
    return merge_shoppers(spark, feed, _table_dir(spark, "customers", base_dir))


def order_current_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders table after merging every order-header batch."""
    feed = read_feed(spark, base_dir, "purchase_orders")
    return merge_order_batches(spark, feed, _table_dir(spark, "orders", base_dir))


def line_current_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current order-items table after merging every order-line batch."""
    feed = read_feed(spark, base_dir, "order_lines")
    return merge_line_batches(spark, feed, _table_dir(spark, "order_items", base_dir))


# ---------------------------------------------------------------- year layout

def write_orders_by_year(orders: DataFrame, path: str) -> None:
    """Store orders in one folder per order year, sorted by order date within each file.

    Rows are range-partitioned on the date (not hashed on the year, which
    would put a whole year into one task), so every task writes a sorted
    slice of one or two years. Orders without a date go to the year
    folder for null. ``path`` must not exist yet.
    """
    spark = orders.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)
    (orders.withColumn("order_year", F.year("order_date"))
     .repartitionByRange(n, "order_date")
     .sortWithinPartitions("order_date")
     .write.partitionBy("order_year").parquet(path))


def orders_on_day_from_layout(spark: SparkSession, path: str, day) -> DataFrame:
    """Orders of one day read from the year layout: only that year's folder is scanned.

    The year predicate prunes folders; the date predicate is pushed into
    the Parquet reader, where the sorted files let row-group statistics
    skip most of the year.
    """
    d = as_date(day)
    stored = spark.read.parquet(path)
    picked = stored.where((F.col("order_year") == F.lit(d.year)) & (F.col("order_date") == F.lit(d)))
    return picked.select(*[f.name for f in PURCHASE_ORDERS.fields])


ORDERS_YEAR_LAYOUT_SQL = (
    f"WITH {CURRENT_ORDERS_CTE} SELECT * FROM cur_orders WHERE order_date = DATE '2023-06-15'")


YEARS = "order_year int, digest string, folder string, feed string"


def stored_years(spark: SparkSession, table: str) -> DataFrame:
    """Where each year's orders lie, with a digest of them and the state of the feed that they come from."""
    tags = committed_tags(spark, table)
    return spark.read.schema(YEARS).parquet(snapshot_path(spark, table, tags[-1])) if tags else spark.createDataFrame([], YEARS)


def refresh_years(spark: SparkSession, orders: DataFrame, table: str, feed: str) -> None:
    """Writes the years whose orders differ from the stored ones, and a new list of all years.

    Years are compared by a digest over their rows, so a late order or a corrected
    date rewrites only the years it touches. ``feed`` names the state of the orders;
    if the list has it already, nothing is read or written.
    """
    old = {r.order_year: r for r in stored_years(spark, table).collect()}
    if any(r.feed == feed for r in old.values()):
        return
    digest = F.concat_ws("-", F.count(F.lit(1)), F.sum(F.xxhash64(*orders.columns).cast("decimal(38,0)")))
    years = dict(orders.groupBy(F.year("order_date")).agg(digest).collect())
    changed = [year for year, now in years.items() if year not in old or old[year].digest != now]
    folder = f"{table}-rows/{uuid.uuid4().hex}"
    if changed:
        dated = F.year("order_date").isin([year for year in changed if year is not None])
        write_orders_by_year(orders.where(dated | F.col("order_date").isNull() if None in changed else dated), folder)
    listed = [(year, now, folder if year in changed else old[year].folder, feed) for year, now in years.items()]
    tags = committed_tags(spark, table)
    write_snapshot(spark.createDataFrame(listed, YEARS).coalesce(1), table, tags[-1] + 1 if tags else 0)


def orders_year_layout(spark: SparkSession, base_dir: str, day="2023-06-15", table: str | None = None) -> DataFrame:
    """One day's orders, read from current orders stored by year; only years that changed are stored anew."""
    table = table or _table_dir(spark, "orders_by_year", base_dir)
    refresh_years(spark, current_orders(spark, base_dir), table, feed_fingerprint(spark, f"{base_dir}/purchase_orders.parquet"))
    year = stored_years(spark, table).where(F.col("order_year") == as_date(day).year).first()
    return orders_on_day_from_layout(spark, year.folder, day) if year else spark.createDataFrame([], PURCHASE_ORDERS)


# ---------------------------------------------------------------- defaults

def orders_with_default_status(feed: DataFrame) -> DataFrame:
    """Order headers in the declared column order; an omitted status column becomes 'Pending'.

    A status column that is present keeps its values, nulls included: a
    default fills only a column the feed does not send.
    """
    return apply_defaults(feed, ORDERS_SPEC, PURCHASE_ORDERS)

