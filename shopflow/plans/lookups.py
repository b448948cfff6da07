"""Lookups and filters over the current shop tables.

Each job takes the SparkSession and the folder holding the raw feeds,
reduces the feeds to their current rows where they carry versions, and
applies one selection. Current rows are materialised once per state of a
feed (``current_table``), and predicates are written so Catalyst pushes
them into that Parquet scan; a year test, for example, is a date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import as_date, year_range
from shopflow.operators.current import current
from shopflow.sources.feeds import FEED_KEYS, read_feed

CURRENT_SHOPPERS_CTE = """cur_shoppers AS (
  SELECT * FROM shoppers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)"""
CURRENT_ORDERS_CTE = """cur_orders AS (
  SELECT * FROM purchase_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)"""
CURRENT_LINES_CTE = """cur_lines AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1)"""


def feed_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path`` (full paths, sizes, modification times)."""
    import hashlib

    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    files = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        st = it.next()
        files.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return hashlib.sha1(repr(sorted(files)).encode()).hexdigest()[:16]


def current_table(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """Current rows of a feed, materialised once per state of the feed's files.

    The first job on a feed chooses the latest version of every key and
    writes the result (write-once, under the work folder); later jobs read
    that table, so their filters and column choices reach its Parquet scan.
    A changed feed has a new fingerprint and gets a new table.
    """
    from shopflow.operators.merge import committed_tags, snapshot_path, write_snapshot
    from shopflow.session import work_dir

    path = f"{base_dir.rstrip('/')}/{feed}.parquet"
    root = work_dir(spark, "current", feed, feed_fingerprint(spark, path))
    if not committed_tags(spark, root):
        write_snapshot(current(read_feed(spark, base_dir, feed), feed), root, 0)
    return spark.read.parquet(snapshot_path(spark, root, 0))


def _current(spark: SparkSession, base_dir: str, feed: str, columns) -> DataFrame:
    table = current_table(spark, base_dir, feed)
    if not columns:
        return table
    key = FEED_KEYS[feed][0]
    return table.select(key, *[c for c in columns if c != key])


def current_shoppers(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Current rows of the shoppers feed; with ``columns``, only those (plus the key)."""
    return _current(spark, base_dir, "shoppers", columns)


def current_orders(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Current rows of the purchase_orders feed; with ``columns``, only those (plus the key)."""
    return _current(spark, base_dir, "purchase_orders", columns)


def current_lines(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Current rows of the order_lines feed; with ``columns``, only those (plus the key)."""
    return _current(spark, base_dir, "order_lines", columns)


SHOPPER_LIST_SQL = f"WITH {CURRENT_SHOPPERS_CTE} SELECT * FROM cur_shoppers"


def shopper_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current customer with all columns."""
    return current_shoppers(spark, base_dir)


SHOPPER_NAMES_CITIES_SQL = (
    f"WITH {CURRENT_SHOPPERS_CTE} SELECT first_name, last_name, city FROM cur_shoppers")


def shopper_names_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """First name, last name and city of every current customer, unchanged."""
    return current_shoppers(spark, base_dir, "first_name", "last_name", "city") \
        .select("first_name", "last_name", "city")


PRODUCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM products"


def product_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct category values, compared as exact text (null is one value)."""
    return read_feed(spark, base_dir, "products").select("category").distinct()


ORDERS_WITH_STATUS_SQL = (
    f"WITH {CURRENT_ORDERS_CTE} SELECT * FROM cur_orders WHERE status = 'Delivered'")


def orders_with_status(spark: SparkSession, base_dir: str, status: str = "Delivered") -> DataFrame:
    """Current orders whose status equals ``status`` exactly."""
    return current_orders(spark, base_dir).where(F.col("status") == F.lit(status))


CATEGORY_PRODUCTS_OVER_PRICE_SQL = (
    "SELECT * FROM products WHERE category = 'Electronics' AND unit_price > 2000.00")


def category_products_over_price(spark: SparkSession, base_dir: str, category: str = "Electronics",
                                 min_price: str = "2000.00") -> DataFrame:
    """Products of one category priced strictly above ``min_price``."""
    products = read_feed(spark, base_dir, "products")
    return products.where((F.col("category") == F.lit(category))
                          & (F.col("unit_price") > F.lit(min_price).cast("decimal(10,2)")))


SHOPPERS_JOINED_IN_YEAR_SQL = f"""WITH {CURRENT_SHOPPERS_CTE}
SELECT * FROM cur_shoppers WHERE join_date >= DATE '2022-01-01' AND join_date < DATE '2023-01-01'"""


def shoppers_joined_in_year(spark: SparkSession, base_dir: str, year: int = 2022) -> DataFrame:
    """Current customers whose join date falls in calendar ``year``.

    The test is a half-open date range, applied after the latest version of
    each customer is chosen (an older version's join date must not match).
    """
    return current_shoppers(spark, base_dir).where(year_range("join_date", year))


SHOPPERS_JOINED_YEAR_IN_STATE_SQL = f"""WITH {CURRENT_SHOPPERS_CTE}
SELECT * FROM cur_shoppers
WHERE join_date >= DATE '2022-01-01' AND join_date < DATE '2023-01-01' AND state = 'Varanor'"""


def shoppers_joined_year_in_state(spark: SparkSession, base_dir: str, year: int = 2022,
                                  state: str = "Varanor") -> DataFrame:
    """Current customers who joined in ``year`` and live in ``state`` (exact text)."""
    return current_shoppers(spark, base_dir).where(
        year_range("join_date", year) & (F.col("state") == F.lit(state)))


ORDERS_IN_WINDOW_NOT_CANCELLED_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT * FROM cur_orders
WHERE order_date BETWEEN DATE '2023-08-10' AND DATE '2023-08-25' AND status <> 'Cancelled'"""


def orders_in_window_not_cancelled(spark: SparkSession, base_dir: str, lo="2023-08-10",
                                   hi="2023-08-25", status: str = "Cancelled") -> DataFrame:
    """Current orders dated within [lo, hi] whose status is not ``status``.

    Null dates and null statuses are excluded, as SQL comparison does.
    """
    return current_orders(spark, base_dir).where(
        F.col("order_date").between(F.lit(as_date(lo)), F.lit(as_date(hi)))
        & (F.col("status") != F.lit(status)))


ORDERS_ON_DAY_SQL = (
    f"WITH {CURRENT_ORDERS_CTE} SELECT * FROM cur_orders WHERE order_date = DATE '2023-06-15'")


def orders_on_day(spark: SparkSession, base_dir: str, day="2023-06-15") -> DataFrame:
    """Current orders placed on ``day``, however late they were loaded."""
    return current_orders(spark, base_dir).where(F.col("order_date") == F.lit(as_date(day)))


ORDER_COUNT_SQL = "SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders FROM purchase_orders"


def order_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of current orders: one per distinct order id.

    Choosing versions cannot change the count, so this is a distinct count
    of the key column alone (a one-column scan and a partial aggregate).
    """
    orders = read_feed(spark, base_dir, "purchase_orders")
    return orders.agg(F.count_distinct("order_id").alias("total_orders"))


def register_current_views(spark: SparkSession, base_dir: str) -> list[str]:
    """Register the current tables as temporary views for ad-hoc ``spark.sql``.

    Views: ``current_shoppers``, ``products``, ``current_orders`` and
    ``current_lines``. Returns their names.
    """
    views = {
        "current_shoppers": current_shoppers(spark, base_dir),
        "products": read_feed(spark, base_dir, "products"),
        "current_orders": current_orders(spark, base_dir),
        "current_lines": current_lines(spark, base_dir),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
