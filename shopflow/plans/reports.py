"""Reports over several dimensions or over time: cohorts, bundles, the sales cube, histories and status cleaning."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions import clean_status, utc_date
from shopflow.operators.category_totals import take_new_batches, totals_by_batch
from shopflow.operators.merge import committed_tags, snapshot_path, write_snapshot
from shopflow.plans.lookups import (CURRENT_LINES_CTE, CURRENT_ORDERS_CTE, CURRENT_SHOPPERS_CTE, current_lines,
                                    current_orders, current_shoppers)
from shopflow.session import work_dir
from shopflow.sources.feeds import SHOPPERS, read_feed

MONEY, WIDE_MONEY = "decimal(22,2)", "decimal(38,2)"

COHORT_LIFECYCLE_VALUE_SQL = f"""WITH {CURRENT_ORDERS_CTE},
o AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m, total_amount FROM cur_orders
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS cohort FROM o),
g AS (SELECT cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS month_no,
        count(DISTINCT customer_id) AS active, coalesce(sum(total_amount), 0) AS v FROM c GROUP BY ALL)
SELECT cohort AS cohort_month, month_no, max(active) FILTER (WHERE month_no = 0) OVER (PARTITION BY cohort) AS cohort_size,
  active AS active_customers, CAST(v AS DECIMAL(22,2)) AS value,
  CAST(sum(v) OVER (PARTITION BY cohort ORDER BY month_no) AS DECIMAL(22,2)) AS value_to_date FROM g"""


def cohort_lifecycle_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of first order and later month: customers who order again, and what they bring so far.

    Orders are summed per customer and month first, so a customer with very
    many orders is a few rows in everything that follows.
    """
    monthly = current_orders(spark, base_dir, "customer_id", "order_date", "total_amount") \
        .where("customer_id IS NOT NULL AND order_date IS NOT NULL") \
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("total_amount").alias("value"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohort = Window.partitionBy("cohort_month")
    grouped = monthly.withColumn("cohort_month", first).groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_no")) \
        .agg(F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("value"))
    size = F.max(F.when(F.col("month_no") == 0, F.col("active_customers"))).over(cohort)
    return grouped.select("cohort_month", "month_no", size.alias("cohort_size"), "active_customers", "value",
                          F.sum("value").over(cohort.orderBy("month_no")).cast(MONEY).alias("value_to_date"))


PRODUCT_BUNDLE_PAIRS_SQL = f"""WITH {CURRENT_LINES_CTE},
b AS (SELECT DISTINCT l.order_id, l.product_id FROM cur_lines l JOIN products p ON l.product_id = p.product_id),
n AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY product_id),
t AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n FROM b x JOIN b y
      ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL HAVING count(*) >= 5)
SELECT t.a AS product_a, t.b AS product_b, pa.category AS category_a, pb.category AS category_b,
  na.baskets AS baskets_a, nb.baskets AS baskets_b, t.n AS baskets_both,
  CAST(t.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(na.baskets AS DOUBLE) * nb.baskets) AS lift
FROM t JOIN n na ON t.a = na.product_id JOIN n nb ON t.b = nb.product_id
JOIN products pa ON t.a = pa.product_id JOIN products pb ON t.b = pb.product_id"""


def product_bundle_pairs(spark: SparkSession, base_dir: str, min_baskets: int = 5) -> DataFrame:
    """Pairs of products in at least ``min_baskets`` common orders, with how much more often than by chance.

    A product in fewer baskets can't be in such a pair, so only the others are paired.
    """
    products = read_feed(spark, base_dir, "products").select("product_id", "category")
    baskets = current_lines(spark, base_dir, "order_id", "product_id").select("order_id", "product_id").distinct() \
        .join(products, "product_id", "left_semi")
    total = baskets.agg(F.count_distinct("order_id")).first()[0]
    known = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets")) \
        .where(F.col("baskets") >= min_baskets).join(products, "product_id")
    items = baskets.join(known.select("product_id"), "product_id", "left_semi")
    a, b = (items.select("order_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b") \
        .agg(F.count(F.lit(1)).alias("baskets_both")).where(F.col("baskets_both") >= min_baskets)
    for x in "ab":
        pairs = pairs.join(known.toDF(f"product_{x}", f"baskets_{x}", f"category_{x}"), f"product_{x}")
    lift = F.col("baskets_both").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "category_a", "category_b", "baskets_a", "baskets_b", "baskets_both",
                        lift.alias("lift"))


SALES_CUBE_SQL = f"""WITH {CURRENT_SHOPPERS_CTE}, {CURRENT_ORDERS_CTE}, {CURRENT_LINES_CTE},
d AS (SELECT l.order_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, s.state, p.category,
        l.quantity, l.unit_price FROM cur_lines l JOIN cur_orders o ON l.order_id = o.order_id
      JOIN cur_shoppers s ON o.customer_id = s.customer_id JOIN products p ON l.product_id = p.product_id)
SELECT month, state, category, grouping(month) = 1 AS all_months, grouping(state) = 1 AS all_states,
  grouping(category) = 1 AS all_categories, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue FROM d GROUP BY CUBE (month, state, category)"""


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, units and gross revenue by month, customer state and category, with every subtotal."""
    products = read_feed(spark, base_dir, "products").select("product_id", "category")
    gross = F.col("quantity") * F.col("unit_price")
    per_order = current_lines(spark, base_dir, "order_id", "product_id", "quantity", "unit_price") \
        .join(products, "product_id").groupBy("order_id", "category") \
        .agg(F.sum("quantity").alias("units"), F.sum(gross).alias("revenue"))
    orders = current_orders(spark, base_dir, "customer_id", "order_date") \
        .join(current_shoppers(spark, base_dir, "state").select("customer_id", "state"), "customer_id") \
        .select("order_id", F.trunc("order_date", "month").alias("month"), "state")
    flags = {"all_months": "month", "all_states": "state", "all_categories": "category"}
    return per_order.join(orders, "order_id").cube("month", "state", "category").agg(
        *[(F.grouping(c) == 1).alias(flag) for flag, c in flags.items()], F.count_distinct("order_id").alias("orders"),
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast(WIDE_MONEY).alias("revenue"))


SHOPPER_HISTORY_SQL = """WITH d AS (SELECT DISTINCT * FROM shoppers),
v AS (SELECT *, lag(updated_at) OVER w AS before, row(first_name, last_name, email, city, state, join_date, is_premium)
        IS DISTINCT FROM lag(row(first_name, last_name, email, city, state, join_date, is_premium)) OVER w AS changed
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at))
SELECT customer_id, first_name, last_name, email, city, state, join_date, is_premium, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
FROM v WHERE before IS NULL OR changed"""


def history(versions: DataFrame, key: str, version: str) -> DataFrame:
    """One row per period in which no other column of a key changed, with ``valid_from`` and ``valid_to``."""
    in_order = Window.partitionBy(key).orderBy(version)
    values = [c for c in versions.columns if c not in (key, version)]
    state = F.struct(*values)
    opened = versions.withColumn("_opens", F.lag(version).over(in_order).isNull() | ~state.eqNullSafe(F.lag(state).over(in_order)))
    return opened.where("_opens").select(key, *values, F.col(version).alias("valid_from"),
                                         F.lead(version).over(in_order).alias("valid_to"))


def shopper_history(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Every state of each customer record with the period it was valid.

    The versions are kept in the table at ``table``; each run adds those that
    it lacks, whenever they arrive, and periods follow from all of them.
    """
    table = table or work_dir(spark, "tables", hashlib.sha1(base_dir.encode()).hexdigest()[:12], "customer_versions")
    done = committed_tags(spark, table)

    def stored() -> DataFrame:
        paths = [snapshot_path(spark, table, tag) for tag in committed_tags(spark, table)]
        return spark.read.schema(SHOPPERS).parquet(*paths)

    key = ["customer_id", "updated_at"]
    new = read_feed(spark, base_dir, "shoppers").dropDuplicates(key)
    if done:
        new = new.join(stored().select(key), key, "left_anti").select(SHOPPERS.names)
    if not done or not new.isEmpty():
        write_snapshot(new, table, len(done))
    return history(stored(), "customer_id", "updated_at")


ORDER_STATUS_CLEANING_MAP_SQL = f"""WITH {CURRENT_ORDERS_CTE},
m AS (SELECT status, total_amount, coalesce((SELECT s FROM (VALUES ('Pending'), ('Shipped'), ('Delivered'), ('Cancelled')) t(s)
        WHERE lower(s) = lower(regexp_replace(status, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'))), status) AS cleaned FROM cur_orders),
u AS (SELECT status, 1 AS b, total_amount AS rb, 0 AS a, NULL AS ra FROM m
      UNION ALL SELECT cleaned, 0, NULL, 1, total_amount FROM m)
SELECT status, CAST(sum(b) AS BIGINT) AS orders_before, CAST(sum(rb) AS DECIMAL(22,2)) AS revenue_before,
  CAST(sum(a) AS BIGINT) AS orders_after, CAST(sum(ra) AS DECIMAL(22,2)) AS revenue_after FROM u GROUP BY status"""


def order_status_cleaning_map(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Orders and revenue per status before and after cleaning.

    The current orders with their cleaned status are written to ``out_path``, by
    default a new table in the work folder.
    """
    orders = current_orders(spark, base_dir)
    cleaned = orders.withColumn("status", clean_status(F.col("status")))
    cleaned.write.parquet(out_path or work_dir(spark, "cleaned_orders", uuid.uuid4().hex))
    sides = [frame.groupBy("status").agg(F.count(F.lit(1)).alias(f"orders_{side}"),
                                         F.sum("total_amount").cast(MONEY).alias(f"revenue_{side}"))
             for side, frame in (("before", orders), ("after", cleaned))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    return both.groupBy("status").agg(
        F.coalesce(F.sum("orders_before"), F.lit(0)).alias("orders_before"), F.max("revenue_before").alias("revenue_before"),
        F.coalesce(F.sum("orders_after"), F.lit(0)).alias("orders_after"), F.max("revenue_after").alias("revenue_after"))


ORDERS_WITH_SHOPPER_OF_DAY_SQL = f"""WITH {CURRENT_ORDERS_CTE}, s AS (SELECT DISTINCT * FROM shoppers)
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, s.city, s.state, s.is_premium, s.updated_at AS record_at
FROM cur_orders o LEFT JOIN s ON o.customer_id = s.customer_id AND epoch_us(s.updated_at) < epoch_us(o.order_date + INTERVAL 1 DAY)
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY s.updated_at DESC NULLS LAST) = 1"""


def orders_with_shopper_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders with the customer record that was valid on their day, so that later changes leave them alone.

    A customer's last record of a day (UTC) holds until the day of the next one.
    Orders look up the record by customer and day. Only records are sorted per
    customer; the orders of a busy customer may be split over any number of tasks.
    """
    fields = ["city", "state", "is_premium"]
    by_day = read_feed(spark, base_dir, "shoppers").groupBy("customer_id", utc_date(F.col("updated_at")).alias("since")) \
        .agg(F.max(F.struct("updated_at", *fields)).alias("record"))
    next_day = F.lead("since").over(Window.partitionBy("customer_id").orderBy("since"))
    records = by_day.withColumn("until", next_day).withColumnRenamed("customer_id", "of")
    valid = (F.col("order_date") >= F.col("since")) & (F.col("until").isNull() | (F.col("order_date") < F.col("until")))
    orders = current_orders(spark, base_dir, "customer_id", "order_date", "total_amount")
    return orders.join(records, (F.col("customer_id") == F.col("of")) & valid, "left").select(
        *orders.columns, *[f"record.{c}" for c in fields], F.col("record.updated_at").alias("record_at"))


def category_revenue_by_batch(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Revenue and units per category after every load batch; a product that moves takes its revenue along.

    Totals are kept at ``state``, by default in the work folder, and each run takes only new batches.
    """
    state = state or work_dir(spark, "category-totals", hashlib.sha1(base_dir.encode()).hexdigest()[:12])
    feeds = [read_feed(spark, base_dir, feed) for feed in ("order_lines", "category_changes", "products")]
    take_new_batches(spark, *feeds, state)
    return totals_by_batch(spark, state)
