"""The raw shop feeds, as the jobs receive them.

Each feed is one Parquet table: ``shoppers`` (customer records, re-sent when
they change), ``products`` (product master), ``purchase_orders`` (order
headers in load batches), ``order_lines`` (order items in load batches) and
``category_changes`` (products moved to another category, in load batches).
Reading selects and casts the declared columns, so a wider file or a
narrower integer type upstream does not change what the jobs see, and the
projection is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHOPPERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("join_date", T.DateType()),
    T.StructField("is_premium", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("stock_qty", T.IntegerType()),
])

PURCHASE_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", T.DecimalType(12, 2)),
    T.StructField("batch_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ORDER_LINES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("discount_pct", T.DecimalType(5, 2)),
    T.StructField("batch_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CATEGORY_CHANGES = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

FEEDS = {
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "purchase_orders": PURCHASE_ORDERS,
    "order_lines": ORDER_LINES,
    "category_changes": CATEGORY_CHANGES,
}

# Key column and version column of each feed: the latest version of a key
# is the row with the greatest version value.
FEED_KEYS = {
    "shoppers": ("customer_id", "updated_at"),
    "products": ("product_id", None),
    "purchase_orders": ("order_id", "loaded_at"),
    "order_lines": ("item_id", "loaded_at"),
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns, in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``{base_dir}/{name}.parquet`` with its declared schema."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return conform(df, FEEDS[name])
