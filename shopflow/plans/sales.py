"""Sales questions over the current shop tables: joins, groupings and metrics.

Joins between orders and customers are keyed on ``customer_id``, where one
guest-checkout customer owns a large share of the orders. Wherever the
question allows, orders are aggregated per customer *before* the join, so
the hot key collapses to one row in the partial aggregate; the joins that
must keep every order rely on adaptive execution to split the skewed
partition. Nothing is broadcast by hand: dimension tables grow with the
business, so the planner decides from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions import clean_status, utc_date
from shopflow.operators.stats import exact_median, top_k_per_group
from shopflow.plans.lookups import (CURRENT_LINES_CTE, CURRENT_ORDERS_CTE, CURRENT_SHOPPERS_CTE,
                                    current_lines, current_orders, current_shoppers)
from shopflow.sources.feeds import read_feed

MONEY = "decimal(22,2)"
WIDE_MONEY = "decimal(38,2)"


def _line_gross(q: str = "quantity", p: str = "unit_price"):
    """quantity * the line's own price; null when either is null."""
    return F.col(q).cast("decimal(10,0)") * F.col(p)


# ---------------------------------------------------------------- joins

ORDERS_WITH_SHOPPER_SQL = f"""WITH {CURRENT_SHOPPERS_CTE}, {CURRENT_ORDERS_CTE}
SELECT o.order_id, o.order_date, s.first_name, s.last_name, o.total_amount
FROM cur_orders o JOIN cur_shoppers s ON o.customer_id = s.customer_id"""


def orders_with_shopper(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders joined to their current customer (inner join)."""
    orders = current_orders(spark, base_dir, "customer_id", "order_date", "total_amount")
    shoppers = current_shoppers(spark, base_dir, "first_name", "last_name")
    return orders.join(shoppers, "customer_id", "inner") \
        .select("order_id", "order_date", "first_name", "last_name", "total_amount")


SHOPPERS_LEFT_ORDERS_SQL = f"""WITH {CURRENT_SHOPPERS_CTE}, {CURRENT_ORDERS_CTE}
SELECT s.customer_id, s.first_name, s.last_name, o.order_id, o.status
FROM cur_shoppers s LEFT JOIN cur_orders o ON o.customer_id = s.customer_id"""


def shoppers_left_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current customer with each of their orders, or one row of nulls."""
    shoppers = current_shoppers(spark, base_dir, "first_name", "last_name")
    orders = current_orders(spark, base_dir, "customer_id", "status")
    # Two joins instead of an outer one: the inner join can split a customer with very many orders.
    columns = ["customer_id", "first_name", "last_name", "order_id", "status"]
    without = shoppers.join(orders.select("customer_id").distinct(), "customer_id", "left_anti")
    return orders.join(shoppers, "customer_id").select(columns).unionByName(without, allowMissingColumns=True) \
        .select(columns)


ORDER_LINE_DETAILS_SQL = f"""WITH {CURRENT_ORDERS_CTE}, {CURRENT_LINES_CTE}
SELECT l.item_id, l.order_id, p.product_name, l.quantity, l.unit_price, l.discount_pct
FROM cur_lines l JOIN cur_orders o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id"""


def order_line_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current lines of known orders and products, with the line's own price.

    The order side only filters (a semi join on the current order keys), so
    no order column is carried through the shuffle.
    """
    lines = current_lines(spark, base_dir, "order_id", "product_id", "quantity", "unit_price", "discount_pct")
    order_keys = read_feed(spark, base_dir, "purchase_orders").select("order_id").distinct()
    products = read_feed(spark, base_dir, "products").select("product_id", "product_name")
    return lines.join(order_keys, "order_id", "left_semi") \
        .join(products, "product_id", "inner") \
        .select("item_id", "order_id", "product_name", "quantity", "unit_price", "discount_pct")


ORDERS_RIGHT_SHOPPERS_SQL = f"""WITH {CURRENT_SHOPPERS_CTE}, {CURRENT_ORDERS_CTE}
SELECT o.order_id, o.customer_id, s.first_name, s.last_name
FROM cur_shoppers s RIGHT JOIN cur_orders o ON o.customer_id = s.customer_id"""


def orders_right_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current order with its customer's names (a right outer join)."""
    shoppers = current_shoppers(spark, base_dir, "first_name", "last_name")
    orders = current_orders(spark, base_dir, "customer_id")
    joined = shoppers.alias("s").join(orders.alias("o"), F.col("s.customer_id") == F.col("o.customer_id"),
                                      "right")
    return joined.select("o.order_id", "o.customer_id", "s.first_name", "s.last_name")


SHOPPER_ORDER_RECONCILIATION_SQL = f"""WITH {CURRENT_SHOPPERS_CTE}, {CURRENT_ORDERS_CTE}
SELECT s.customer_id AS shopper_id, o.order_id, o.customer_id AS order_customer_id,
  CASE WHEN s.customer_id IS NOT NULL AND o.order_id IS NOT NULL THEN 'both'
       WHEN o.order_id IS NULL THEN 'shopper_only' ELSE 'order_only' END AS side
FROM cur_shoppers s FULL OUTER JOIN cur_orders o ON o.customer_id = s.customer_id"""


def shopper_order_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer match of customers and orders, labelling each row's side."""
    shoppers = read_feed(spark, base_dir, "shoppers").select(F.col("customer_id").alias("shopper_id")).distinct()
    orders = current_orders(spark, base_dir, "customer_id").select("order_id", F.col("customer_id").alias("order_customer_id"))
    # A full outer join can't split a customer with very many orders; these parts can.
    same = F.col("shopper_id") == F.col("order_customer_id")
    named = orders.where(F.col("order_customer_id").isNotNull())
    without = shoppers.join(named.select("order_customer_id").distinct(), same, "left_anti")
    joined = named.join(shoppers, same, "left") \
        .unionByName(orders.where(F.col("order_customer_id").isNull()), allowMissingColumns=True) \
        .unionByName(without, allowMissingColumns=True)
    side = (F.when(F.col("shopper_id").isNotNull() & F.col("order_id").isNotNull(), "both")
            .when(F.col("order_id").isNull(), "shopper_only").otherwise("order_only"))
    return joined.select("shopper_id", "order_id", "order_customer_id", side.alias("side"))


# ---------------------------------------------------------------- simple aggregates

DELIVERED_REVENUE_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue FROM cur_orders WHERE status = 'Delivered'"""


def delivered_revenue(spark: SparkSession, base_dir: str, status: str = "Delivered") -> DataFrame:
    """Sum of current order totals with status ``status``; null when there is none."""
    orders = current_orders(spark, base_dir, "status", "total_amount").where(F.col("status") == F.lit(status))
    return orders.agg(F.sum("total_amount").cast(MONEY).alias("total_revenue"))


CATEGORY_AVERAGE_PRICE_SQL = """SELECT category,
  CAST(round(avg(unit_price), 2) AS DECIMAL(14,2)) AS average_price
FROM products GROUP BY category"""


def _rounded_mean(price: str):
    """The mean of a two-place decimal, rounded once from the exact quotient, halves away from zero."""
    cents = F.expr(f"(abs(sum({price})) * 200 + count({price})) div (count({price}) * 2)")
    return (F.when(F.sum(price) < 0, -cents).otherwise(cents).cast("decimal(16,0)") / 100).cast("decimal(14,2)")


def category_average_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean product price per category, rounded half away from zero."""
    products = read_feed(spark, base_dir, "products")
    return products.groupBy("category").agg(
        _rounded_mean("unit_price").alias("average_price"))


STATUS_COUNT_REVENUE_SQL = f"""WITH {CURRENT_ORDERS_CTE}, g AS (
  SELECT status, count(*) AS status_count, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
  FROM cur_orders GROUP BY status)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, status ASC NULLS LAST) AS INTEGER)
  AS position, status, status_count, total_revenue
FROM g ORDER BY position"""


def status_totals(orders: DataFrame) -> DataFrame:
    """Order count and summed total per exact status value (null is a group)."""
    return orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("status_count"),
        F.sum("total_amount").cast(MONEY).alias("total_revenue"))


def status_count_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and value per status, ranked by revenue (the one explicit sort)."""
    grouped = status_totals(current_orders(spark, base_dir, "status", "total_amount"))
    # One row per status value: ranking the small grouped result in one
    # partition is cheap.
    w = Window.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("status").asc_nulls_last())
    ranked = grouped.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.select("position", "status", "status_count", "total_revenue").orderBy("position")


CATEGORY_PRICE_RANGE_SQL = """SELECT category, max(unit_price) AS max_price, min(unit_price) AS min_price
FROM products GROUP BY category"""


def category_price_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest and lowest price per category (prices only, not products)."""
    products = read_feed(spark, base_dir, "products")
    return products.groupBy("category").agg(F.max("unit_price").alias("max_price"),
                                             F.min("unit_price").alias("min_price"))


CATEGORY_AVERAGE_OVER_SQL = """SELECT category, CAST(round(avg(unit_price), 2) AS DECIMAL(14,2)) AS avg_price
FROM products GROUP BY category HAVING avg(unit_price) > 2000.00"""


def category_average_over(spark: SparkSession, base_dir: str, threshold: str = "2000.00") -> DataFrame:
    """Categories whose unrounded mean price exceeds ``threshold``; the mean is shown rounded."""
    products = read_feed(spark, base_dir, "products")
    over = F.sum("unit_price") > F.lit(threshold).cast("decimal(14,2)") * F.count("unit_price")
    return products.groupBy("category").agg(over.alias("_over"), _rounded_mean("unit_price").alias("avg_price")) \
        .where("_over").select("category", "avg_price")


DELIVERED_SPLIT_COUNTS_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT count(*) FILTER (WHERE status = 'Delivered') AS delivered_volume,
       count(*) FILTER (WHERE status <> 'Delivered') AS non_delivered_volume
FROM cur_orders"""


def delivered_split_counts(spark: SparkSession, base_dir: str, status: str = "Delivered") -> DataFrame:
    """Counts with and without ``status`` in one row; a null status counts in neither."""
    s = F.col("status")
    return current_orders(spark, base_dir, "status").agg(
        F.count_if(s == F.lit(status)).alias("delivered_volume"),
        F.count_if(s != F.lit(status)).alias("non_delivered_volume"))


PRODUCT_PRICE_TIERS_SQL = """SELECT product_id, product_name, unit_price,
  CASE WHEN unit_price < 1000.00 THEN 'Budget'
       WHEN unit_price BETWEEN 1000.00 AND 3000.00 THEN 'Mid-Range' ELSE 'Premium' END AS price_tier
FROM products"""


def price_tier(price, lo: str = "1000.00", hi: str = "3000.00"):
    """Budget below ``lo``, Mid-Range from ``lo`` to ``hi`` inclusive, else Premium (null too)."""
    lo_c = F.lit(lo).cast("decimal(10,2)")
    hi_c = F.lit(hi).cast("decimal(10,2)")
    return (F.when(price < lo_c, "Budget").when(price.between(lo_c, hi_c), "Mid-Range")
            .otherwise("Premium"))


def product_price_tiers(spark: SparkSession, base_dir: str, lo: str = "1000.00",
                        hi: str = "3000.00") -> DataFrame:
    """Each product's price tier."""
    products = read_feed(spark, base_dir, "products")
    return products.select("product_id", "product_name", "unit_price",
                           price_tier(F.col("unit_price"), lo, hi).alias("price_tier"))


# ---------------------------------------------------------------- line revenue

CATEGORY_LINE_REVENUE_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT p.category, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue,
  CAST(sum(l.quantity) AS BIGINT) AS units
FROM cur_lines l JOIN products p ON l.product_id = p.product_id GROUP BY p.category"""


def _revenue_by_product_attribute(spark: SparkSession, base_dir: str, attribute: str) -> DataFrame:
    # Lines are first summed per product: the hot product collapses in the
    # partial aggregate and the join to products sees one row per product.
    per_product = current_lines(spark, base_dir, "product_id", "quantity", "unit_price") \
        .where(F.col("product_id").isNotNull()) \
        .groupBy("product_id").agg(F.sum(_line_gross()).alias("_rev"),
                                   F.sum("quantity").alias("_units"))
    products = read_feed(spark, base_dir, "products").select("product_id", attribute)
    joined = per_product.join(products, "product_id", "inner")
    return joined.groupBy(attribute).agg(F.sum("_rev").cast(WIDE_MONEY).alias("revenue"),
                                         F.sum("_units").cast("bigint").alias("units"))


def category_line_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross revenue (quantity x line price) and units per product category."""
    return _revenue_by_product_attribute(spark, base_dir, "category")


BRAND_REVENUE_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT p.brand, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue,
  CAST(sum(l.quantity) AS BIGINT) AS units
FROM cur_lines l JOIN products p ON l.product_id = p.product_id GROUP BY p.brand"""


def brand_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross revenue and units per product brand."""
    return _revenue_by_product_attribute(spark, base_dir, "brand")


# ---------------------------------------------------------------- customers

def _orders_per_customer(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("_value"),
        F.count("total_amount").alias("_valued"))


CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {CURRENT_SHOPPERS_CTE}, {CURRENT_ORDERS_CTE}
SELECT s.customer_id, s.first_name, s.last_name, count(o.order_id) AS order_count,
  CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(22,2)) AS lifetime_value
FROM cur_shoppers s LEFT JOIN cur_orders o ON o.customer_id = s.customer_id
GROUP BY s.customer_id, s.first_name, s.last_name"""


def lifetime_values(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Order count and summed order value per customer; zero without orders."""
    per_customer = _orders_per_customer(orders)
    joined = shoppers.select("customer_id", "first_name", "last_name") \
        .join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id", "first_name", "last_name",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.col("_value"), F.lit(0)).cast(MONEY).alias("lifetime_value"))


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total order value and order count per current customer."""
    return lifetime_values(current_shoppers(spark, base_dir, "first_name", "last_name"),
                           current_orders(spark, base_dir, "customer_id", "total_amount"))


TOP_CUSTOMERS_BY_VALUE_SQL = f"""WITH {CURRENT_SHOPPERS_CTE}, {CURRENT_ORDERS_CTE}, v AS (
  SELECT s.customer_id, s.first_name, s.last_name, count(o.order_id) AS order_count,
    CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(22,2)) AS lifetime_value
  FROM cur_shoppers s LEFT JOIN cur_orders o ON o.customer_id = s.customer_id
  GROUP BY s.customer_id, s.first_name, s.last_name)
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, customer_id) AS INTEGER) AS rank,
  customer_id, first_name, last_name, order_count, lifetime_value
FROM v ORDER BY rank LIMIT 10"""


def top_customers_by_value(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest lifetime value (ties by id).

    ``orderBy().limit()`` plans as a distributed top-k: each partition keeps
    its best ``k`` rows and only those reach the final merge.
    """
    values = lifetime_values(current_shoppers(spark, base_dir, "first_name", "last_name"),
                           current_orders(spark, base_dir, "customer_id", "total_amount"))
    top = values.orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")) \
        .select("rank", "customer_id", "first_name", "last_name", "order_count", "lifetime_value") \
        .orderBy("rank")


CANCELLATION_LOSS_SQL = f"""WITH {CURRENT_ORDERS_CTE}, t AS (
  SELECT CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'Cancelled'), 0) AS DECIMAL(22,2)) AS c,
         CAST(sum(total_amount) AS DECIMAL(22,2)) AS a FROM cur_orders)
SELECT c AS cancelled_value, a AS total_value,
  CASE WHEN a = 0 OR a IS NULL THEN NULL ELSE round(100 * c / a, 2) END AS loss_pct FROM t"""


def cancellation_loss(spark: SparkSession, base_dir: str, status: str = "Cancelled") -> DataFrame:
    """Cancelled order value as a percentage of all current order value."""
    orders = current_orders(spark, base_dir, "status", "total_amount")
    totals = orders.agg(
        F.coalesce(F.sum(F.when(F.col("status") == F.lit(status), F.col("total_amount"))),
                   F.lit(0)).cast(MONEY).alias("cancelled_value"),
        F.sum("total_amount").cast(MONEY).alias("total_value"))
    loss = F.when((F.col("total_value") == 0) | F.col("total_value").isNull(), F.lit(None)) \
        .otherwise(F.round(F.col("cancelled_value") * F.lit(100) / F.col("total_value"), 2))
    return totals.select("cancelled_value", "total_value", loss.cast("double").alias("loss_pct"))


STATE_REVENUE_SQL = f"""WITH {CURRENT_SHOPPERS_CTE}, {CURRENT_ORDERS_CTE}
SELECT s.state, count(DISTINCT s.customer_id) AS customers, count(o.order_id) AS orders,
  CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(22,2)) AS revenue
FROM cur_shoppers s LEFT JOIN cur_orders o ON o.customer_id = s.customer_id GROUP BY s.state"""


def _per_customer_joined(spark: SparkSession, base_dir: str, attribute: str) -> DataFrame:
    shoppers = current_shoppers(spark, base_dir, attribute)
    per_customer = _orders_per_customer(current_orders(spark, base_dir, "customer_id", "total_amount"))
    return shoppers.join(per_customer, "customer_id", "left")


def state_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, orders and order value per customer state (exact text)."""
    joined = _per_customer_joined(spark, base_dir, "state")
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("_value"), F.lit(0)).cast(MONEY).alias("revenue"))


PREMIUM_REVENUE_SPLIT_SQL = f"""WITH {CURRENT_SHOPPERS_CTE}, {CURRENT_ORDERS_CTE}
SELECT s.is_premium, count(DISTINCT s.customer_id) AS customers, count(o.order_id) AS orders,
  CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(22,2)) AS revenue,
  CAST(sum(o.total_amount) AS DOUBLE) / nullif(count(o.total_amount), 0) AS avg_order_value
FROM cur_shoppers s LEFT JOIN cur_orders o ON o.customer_id = s.customer_id GROUP BY s.is_premium"""


def premium_revenue_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premium against other customers: customers, orders, value and mean order value."""
    joined = _per_customer_joined(spark, base_dir, "is_premium")
    grouped = joined.groupBy("is_premium").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("_value"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.sum("_valued").alias("_valued"))
    avg = F.try_divide(F.col("revenue").cast("double"), F.col("_valued").cast("double"))
    return grouped.select("is_premium", "customers", "orders", "revenue",
                          F.when(F.col("_valued") > 0, avg).alias("avg_order_value"))


STATE_MEDIAN_ORDER_VALUE_SQL = f"""WITH {CURRENT_SHOPPERS_CTE}, {CURRENT_ORDERS_CTE}
SELECT s.state, count(o.total_amount) AS orders, median(CAST(o.total_amount AS DOUBLE)) AS median_value
FROM cur_shoppers s JOIN cur_orders o ON o.customer_id = s.customer_id
WHERE o.total_amount IS NOT NULL GROUP BY s.state"""


def state_median_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median order value per customer state, safe when one state dominates."""
    shoppers = current_shoppers(spark, base_dir, "state")
    orders = current_orders(spark, base_dir, "customer_id", "total_amount").where(F.col("total_amount").isNotNull()) \
        .select("customer_id", "total_amount")
    values = orders.join(shoppers, "customer_id", "inner")
    med = exact_median(values, ["state"], "total_amount", out="median_value", count_out="orders")
    return med.select("state", "orders", "median_value")


CUSTOMER_ORDER_RECENCY_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS value
FROM cur_orders WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def customer_order_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last order date, order count and value per ordering customer."""
    orders = current_orders(spark, base_dir, "customer_id", "order_date", "total_amount") \
        .where(F.col("customer_id").isNotNull())
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY).alias("value"))


REPEAT_CUSTOMER_RATE_SQL = f"""WITH {CURRENT_ORDERS_CTE}, c AS (
  SELECT customer_id, count(*) AS n FROM cur_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
  CASE WHEN count(*) = 0 THEN NULL
       ELSE round(100.0 * count(*) FILTER (WHERE n >= 2) / count(*), 2) END AS repeat_pct FROM c"""


def repeat_customer_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of ordering customers with two or more current orders."""
    per_customer = current_orders(spark, base_dir, "customer_id").where(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_customer.agg(F.count(F.lit(1)).alias("buyers"),
                           F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
    rate = F.round(F.try_divide(F.col("repeat_buyers") * F.lit(100.0), F.col("buyers").cast("double")), 2)
    return agg.select("buyers", "repeat_buyers", F.when(F.col("buyers") > 0, rate).alias("repeat_pct"))


# ---------------------------------------------------------------- over time

MONTHLY_STATUS_REVENUE_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, status, count(*) AS orders,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM cur_orders GROUP BY 1, 2"""


def monthly_status_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and value per calendar month of order date and status."""
    orders = current_orders(spark, base_dir, "order_date", "status", "total_amount")
    return orders.groupBy(F.trunc("order_date", "month").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY).alias("revenue"))


DAILY_ORDER_VOLUME_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT order_date, count(*) AS orders, count(DISTINCT customer_id) AS customers,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM cur_orders WHERE order_date IS NOT NULL GROUP BY order_date"""


def daily_order_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, distinct customers and value per order date.

    The distinct count is done as a second grouping on (date, customer), so
    the hot customer adds one row per date rather than a large set.
    """
    orders = current_orders(spark, base_dir, "order_date", "customer_id", "total_amount") \
        .where(F.col("order_date").isNotNull())
    per_cust = orders.groupBy("order_date", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_v"))
    return per_cust.groupBy("order_date").agg(
        F.sum("_n").cast("bigint").alias("orders"),
        F.count("customer_id").alias("customers"),
        F.sum("_v").cast(MONEY).alias("revenue"))


LATE_ARRIVAL_REPORT_SQL = """SELECT batch_id, count(*) AS row_count,
  count(*) FILTER (WHERE (CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - order_date) > 7) AS late_rows,
  CAST(max(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - order_date) AS INTEGER) AS max_lag
FROM purchase_orders GROUP BY batch_id"""


def late_arrival_report(spark: SparkSession, base_dir: str, late_days: int = 7) -> DataFrame:
    """Per load batch: rows, rows loaded more than ``late_days`` after their order date, worst lag."""
    orders = read_feed(spark, base_dir, "purchase_orders")
    lag = F.datediff(utc_date(F.col("loaded_at")), F.col("order_date"))
    return orders.select("batch_id", lag.alias("_lag")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("_lag") > F.lit(late_days)).alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag"))


# ---------------------------------------------------------------- reconciliation

ORDER_TOTAL_MISMATCH_SQL = f"""WITH {CURRENT_ORDERS_CTE}, {CURRENT_LINES_CTE}, t AS (
  SELECT order_id, CAST(round(coalesce(sum(CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL
      THEN CAST(quantity AS DECIMAL(10,0)) * unit_price * (100 - coalesce(discount_pct, 0)) END), 0), 0)
      * 0.01 AS DECIMAL(38,2)) AS lines_total
  FROM cur_lines GROUP BY order_id)
SELECT o.order_id, o.total_amount, t.lines_total,
  CAST(o.total_amount - t.lines_total AS DECIMAL(38,2)) AS difference
FROM cur_orders o JOIN t ON o.order_id = t.order_id
WHERE o.total_amount IS NULL OR o.total_amount <> t.lines_total"""


def order_total_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders whose stated total differs from the discounted sum of their lines.

    Each line's exact value ``q * p * (100 - d)`` has scale 4; the sum is
    divided by 100 and rounded once, so no per-line rounding drifts.
    """
    lines = current_lines(spark, base_dir, "order_id", "quantity", "unit_price", "discount_pct")
    net = _line_gross() * (F.lit(100) - F.coalesce(F.col("discount_pct"), F.lit(0)))
    per_order = lines.groupBy("order_id").agg(F.sum(net).alias("_x"))
    lines_total = F.round(F.coalesce(F.col("_x"), F.lit(0)) / F.lit(100), 2).cast(WIDE_MONEY)
    totals = per_order.select("order_id", lines_total.alias("lines_total"))
    orders = current_orders(spark, base_dir, "total_amount")
    joined = orders.join(totals, "order_id", "inner")
    return joined.where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("lines_total"))) \
        .select("order_id", "total_amount", "lines_total",
                (F.col("total_amount") - F.col("lines_total")).cast(WIDE_MONEY).alias("difference"))


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {CURRENT_LINES_CTE}, u AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM cur_lines
  WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT p.category, p.product_id, p.product_name, coalesce(u.units, 0) AS units,
  row_number() OVER (PARTITION BY p.category ORDER BY coalesce(u.units, 0) DESC, p.product_id) AS rk
  FROM u JOIN products p ON u.product_id = p.product_id)
SELECT category, CAST(rk AS INTEGER) AS rank, product_id, product_name, units FROM r WHERE rk <= 3"""


def top_products_per_category(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products by units within each category."""
    units = current_lines(spark, base_dir, "product_id", "quantity").where(F.col("product_id").isNotNull()) \
        .groupBy("product_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    products = read_feed(spark, base_dir, "products").select("product_id", "category", "product_name")
    joined = units.join(products, "product_id", "inner")
    top = top_k_per_group(joined, ["category"], [F.col("units").desc(), F.col("product_id").asc()], k,
                          rank_col="rank", salt_by="product_id")
    return top.select("category", F.col("rank").cast("int").alias("rank"), "product_id", "product_name",
                      "units")


# ---------------------------------------------------------------- stock

STOCK_AFTER_LINES_SQL = f"""WITH {CURRENT_LINES_CTE}, s AS (
  SELECT product_id, sum(quantity) AS sold FROM cur_lines GROUP BY product_id)
SELECT p.product_id, p.stock_qty, CAST(coalesce(s.sold, 0) AS BIGINT) AS sold,
  CAST(p.stock_qty - coalesce(s.sold, 0) AS BIGINT) AS stock_after
FROM products p LEFT JOIN s ON p.product_id = s.product_id"""


def units_per_product(lines: DataFrame) -> DataFrame:
    """Summed non-null quantity per product id (products with only null quantities give 0)."""
    return lines.where(F.col("product_id").isNotNull()).groupBy("product_id") \
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("sold"))


def stock_after_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock lowered by the summed quantity of all current lines, unchecked."""
    products = read_feed(spark, base_dir, "products").select("product_id", "stock_qty")
    sold = units_per_product(current_lines(spark, base_dir, "product_id", "quantity"))
    joined = products.join(sold, "product_id", "left")
    sold_c = F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    return joined.select("product_id", "stock_qty", sold_c.alias("sold"),
                         (F.col("stock_qty").cast("bigint") - sold_c).alias("stock_after"))


OVERDRAWN_PRODUCTS_SQL = f"""WITH {CURRENT_LINES_CTE}, s AS (
  SELECT product_id, sum(quantity) AS sold FROM cur_lines GROUP BY product_id)
SELECT p.product_id, CAST(coalesce(p.stock_qty, 0) AS INTEGER) AS stock,
  CAST(coalesce(s.sold, 0) AS BIGINT) AS sold,
  CAST(coalesce(s.sold, 0) - coalesce(p.stock_qty, 0) AS BIGINT) AS shortfall
FROM products p LEFT JOIN s ON p.product_id = s.product_id
WHERE coalesce(s.sold, 0) > coalesce(p.stock_qty, 0)"""


def overdrawn_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose units on current lines exceed their stock (null stock as 0)."""
    products = read_feed(spark, base_dir, "products").select("product_id", "stock_qty")
    sold = units_per_product(current_lines(spark, base_dir, "product_id", "quantity"))
    joined = products.join(sold, "product_id", "inner")
    stock = F.coalesce(F.col("stock_qty"), F.lit(0)).cast("int")
    return joined.where(F.col("sold") > stock).select(
        "product_id", stock.alias("stock"), "sold", (F.col("sold") - stock).cast("bigint").alias("shortfall"))



# ---------------------------------------------------------------- cleaning aids

STATUS_SPELLING_VARIANTS_SQL = f"""WITH {CURRENT_ORDERS_CTE},
v AS (SELECT status, lower(regexp_replace(status, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) AS plain FROM cur_orders)
SELECT status, CASE plain WHEN 'pending' THEN 'Pending' WHEN 'shipped' THEN 'Shipped'
  WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled' END AS canonical_status, count(*) AS orders
FROM v WHERE plain IN ('pending', 'shipped', 'delivered', 'cancelled')
  AND status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
GROUP BY status, plain"""


def status_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status texts that name an allowed status only after trimming and case-folding.

    One row per variant spelling with the allowed status it stands for and
    the number of current orders carrying it: the input for a cleaning map.
    """
    counts = current_orders(spark, base_dir, "status").groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    return counts.select("status", clean_status(F.col("status")).alias("canonical_status"), "orders") \
        .where("status != canonical_status")


CATEGORY_DISCOUNT_IMPACT_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT p.category,
  CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS gross_revenue,
  CAST(round(sum(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (100 - coalesce(l.discount_pct, 0)))
       , 0) * 0.01 AS DECIMAL(38,2)) AS net_revenue,
  CAST(round(sum(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * coalesce(l.discount_pct, 0)), 0) * 0.01
       AS DECIMAL(38,2)) AS discount_given
FROM cur_lines l JOIN products p ON l.product_id = p.product_id GROUP BY p.category"""


def category_discount_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross revenue, revenue after line discounts, and discount given per product category.

    A null discount means none. Lines are summed per product first, so the
    hot product reaches the join with the product table as one row.
    """
    lines = current_lines(spark, base_dir, "product_id", "quantity", "unit_price", "discount_pct") \
        .where(F.col("product_id").isNotNull())
    d = F.coalesce(F.col("discount_pct"), F.lit(0))
    per_product = lines.groupBy("product_id").agg(
        F.sum(_line_gross()).alias("_g"), F.sum(_line_gross() * (F.lit(100) - d)).alias("_n"),
        F.sum(_line_gross() * d).alias("_d"))
    products = read_feed(spark, base_dir, "products").select("product_id", "category")
    grouped = per_product.join(products, "product_id").groupBy("category").agg(
        F.sum("_g").alias("_g"), F.sum("_n").alias("_n"), F.sum("_d").alias("_d"))
    return grouped.select("category", F.col("_g").cast(WIDE_MONEY).alias("gross_revenue"),
                          F.round(F.col("_n") / F.lit(100), 2).cast(WIDE_MONEY).alias("net_revenue"),
                          F.round(F.col("_d") / F.lit(100), 2).cast(WIDE_MONEY).alias("discount_given"))


LATE_LINE_REPORT_SQL = """WITH f AS (SELECT order_id, min(batch_id) AS order_batch FROM purchase_orders GROUP BY order_id)
SELECT l.batch_id, count(*) AS late_lines, CAST(max(l.batch_id - f.order_batch) AS BIGINT) AS max_batch_gap
FROM order_lines l JOIN f ON l.order_id = f.order_id
WHERE l.batch_id > f.order_batch GROUP BY l.batch_id"""


def late_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load batch: raw order lines that arrive in a later batch than their order's first one.

    ``max_batch_gap`` is the largest difference in batch ids. Lines of
    orders that never arrived are not counted here (they are orphans).
    """
    first = read_feed(spark, base_dir, "purchase_orders").groupBy("order_id") \
        .agg(F.min("batch_id").alias("order_batch"))
    lines = read_feed(spark, base_dir, "order_lines").select("order_id", "batch_id")
    late = lines.join(first, "order_id").where(F.col("batch_id") > F.col("order_batch"))
    return late.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.max(F.col("batch_id") - F.col("order_batch")).cast("bigint").alias("max_batch_gap"))


ORDER_LINE_PRICE_DRIFT_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT l.product_id, p.unit_price AS list_price, count(*) AS drifting_lines,
  min(l.unit_price) AS lowest_line_price, max(l.unit_price) AS highest_line_price
FROM cur_lines l JOIN products p ON l.product_id = p.product_id
WHERE p.unit_price > 0 AND l.unit_price IS NOT NULL
  AND abs(l.unit_price - p.unit_price) > 0.10 * p.unit_price
GROUP BY l.product_id, p.unit_price"""


def order_line_price_drift(spark: SparkSession, base_dir: str, share: str = "0.10") -> DataFrame:
    """Products whose current lines are priced more than ``share`` away from the list price.

    One row per product with such lines: its list price, the number of
    drifting lines and their lowest and highest line price. Products
    without a positive list price are left out.
    """
    # One row per product and price, so a product on very many lines is a small group.
    lines = current_lines(spark, base_dir, "product_id", "unit_price").where(F.col("unit_price").isNotNull()) \
        .groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("_n"))
    products = read_feed(spark, base_dir, "products").where(F.col("unit_price") > 0) \
        .select("product_id", F.col("unit_price").alias("list_price"))
    joined = lines.join(products, "product_id")
    drift = F.abs(F.col("unit_price") - F.col("list_price")) > F.lit(share).cast("decimal(4,2)") * F.col("list_price")
    return joined.where(drift).groupBy("product_id", "list_price").agg(
        F.sum("_n").alias("drifting_lines"), F.min("unit_price").alias("lowest_line_price"),
        F.max("unit_price").alias("highest_line_price"))
