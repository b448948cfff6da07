"""Data-quality jobs over the four raw shop feeds.

The checks run over *raw* rows (every version and repeat), because that is
what a loader receives; the load job (``shop_tables_load``) then applies
the same rules to current rows and splits them into loaded and quarantined
tables.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import quality as q
from shopflow.operators.current import current
from shopflow.operators.merge import path_exists
from shopflow.operators.scorecard import score_new_batches, scorecard
from shopflow.plans.lookups import CURRENT_SHOPPERS_CTE
from shopflow.session import checkpoint_dir, work_dir
from shopflow.sources.feeds import FEEDS, read_feed

SPECS = [q.SHOPPERS_SPEC, q.PRODUCTS_SPEC, q.ORDERS_SPEC, q.LINES_SPEC]


def _raw(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {s.name: read_feed(spark, base_dir, s.name) for s in SPECS}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# SQL generated from the same specs, so rule lists are written once.
def _pk_sql(spec: q.TableSpec) -> str:
    return (f"SELECT '{spec.name}' AS table_name, 'primary_key' AS rule, CAST({spec.key} AS BIGINT) AS row_key, "
            f"count(*) AS n_rows FROM {spec.name} GROUP BY {spec.key} "
            f"HAVING count(*) > 1 OR {spec.key} IS NULL")


def _nn_sql(spec: q.TableSpec, col: str) -> str:
    return (f"SELECT '{spec.name}' AS table_name, '{col}' AS column_name, CAST({spec.key} AS BIGINT) AS row_key, "
            f"count(*) AS n_rows FROM {spec.name} WHERE {col} IS NULL GROUP BY {spec.key}")


def _dom_sql(spec: q.TableSpec, rule: str, pred: str) -> str:
    return (f"SELECT '{spec.name}' AS table_name, '{rule}' AS rule, CAST({spec.key} AS BIGINT) AS row_key, "
            f"count(*) AS n_rows FROM {spec.name} WHERE NOT ({pred}) GROUP BY {spec.key}")


def _fk_sql(spec: q.TableSpec, ref: q.Reference) -> str:
    return (f"SELECT '{spec.name}' AS table_name, '{ref.rule}' AS rule, CAST({spec.key} AS BIGINT) AS row_key, "
            f"count(*) AS n_rows FROM {spec.name} c WHERE {ref.column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {ref.parent} p WHERE p.{ref.parent_key} = c.{ref.column}) GROUP BY {spec.key}")


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_pk_sql(s) for s in SPECS)
NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(_nn_sql(s, c) for s in SPECS for c in s.not_null)
DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(_dom_sql(s, r, p) for s in SPECS for r, p in s.checks)
FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(_fk_sql(s, r) for s in SPECS for r in s.references)
EMAIL_UNIQUE_VIOLATIONS_SQL = f"""WITH {CURRENT_SHOPPERS_CTE}
SELECT email, count(*) AS n_customers FROM cur_shoppers WHERE email IS NOT NULL
GROUP BY email HAVING count(*) > 1"""
RULE_VIOLATION_SUMMARY_SQL = f"""WITH v AS (
  SELECT table_name, rule, row_key, n_rows FROM ({PRIMARY_KEY_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, 'not_null:' || column_name, row_key, n_rows FROM ({NOT_NULL_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, rule, row_key, n_rows FROM ({DOMAIN_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, rule, row_key, n_rows FROM ({FOREIGN_KEY_ORPHANS_SQL})),
e AS ({EMAIL_UNIQUE_VIOLATIONS_SQL})
SELECT table_name, rule, CAST(sum(n_rows) AS BIGINT) AS failing_rows,
  count(DISTINCT row_key) + max(CASE WHEN row_key IS NULL THEN 1 ELSE 0 END) AS distinct_keys
FROM v GROUP BY table_name, rule
UNION ALL
SELECT 'shoppers', 'unique_email', CAST(sum(n_customers) AS BIGINT), count(*) FROM e HAVING count(*) > 0"""


def primary_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw key values that are null or occur on more than one row, per feed."""
    raw = _raw(spark, base_dir)
    return _union([q.primary_key_violations(raw[s.name], s) for s in SPECS])


def not_null_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows leaving a required column null, per table, column and key."""
    raw = _raw(spark, base_dir)
    return _union([q.not_null_violations(raw[s.name], s) for s in SPECS])


def domain_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows breaking a value rule (prices, stock, quantity, status, total, discount)."""
    raw = _raw(spark, base_dir)
    return _union([q.domain_violations(raw[s.name], s) for s in SPECS if s.checks])


def foreign_key_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw child rows whose customer, order or product reference has no parent row."""
    raw = _raw(spark, base_dir)
    return _union([q.reference_violations(raw[s.name], s, raw) for s in SPECS if s.references])


def email_unique_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail addresses (exact text) held by two or more current customers."""
    shoppers = current(read_feed(spark, base_dir, "shoppers"), "shoppers", ["email"])
    return q.unique_violations(shoppers, "email")


def rule_violation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorecard: failing raw rows and distinct keys per table and rule."""
    nn = not_null_violations(spark, base_dir).select(
        "table_name", F.concat(F.lit("not_null:"), F.col("column_name")).alias("rule"), "row_key", "n_rows")
    allv = _union([primary_key_violations(spark, base_dir), nn, domain_violations(spark, base_dir),
                   foreign_key_orphans(spark, base_dir)])
    summary = allv.groupBy("table_name", "rule").agg(
        F.sum("n_rows").cast("bigint").alias("failing_rows"),
        (F.count_distinct("row_key") + F.max(F.when(F.col("row_key").isNull(), 1).otherwise(0)))
        .cast("bigint").alias("distinct_keys"))
    emails = email_unique_violations(spark, base_dir).agg(
        F.sum("n_customers").cast("bigint").alias("failing_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys")).where(F.col("distinct_keys") > 0) \
        .select(F.lit("shoppers").alias("table_name"), F.lit("unique_email").alias("rule"),
                "failing_rows", "distinct_keys")
    return summary.unionByName(emails)


def rule_scorecard_by_batch(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Failing rows of orders and lines after every load batch, with the failures that began and ended in it.

    The scorecard is kept at ``state``, by default in the work folder; a run takes only new batches.
    """
    state = state or _scoped_dir(spark, "rule-scorecard", base_dir)
    score_new_batches(spark, *[read_feed(spark, base_dir, feed) for feed in
                               ("purchase_orders", "order_lines", "shoppers", "products")], state)
    return scorecard(spark, state)


def _profile_sql() -> str:
    parts = []
    for s in SPECS:
        for f in FEEDS[s.name].fields:
            parts.append(
                f"SELECT '{s.name}' AS table_name, '{f.name}' AS column_name, "
                f"'{f.dataType.simpleString()}' AS data_type, count({f.name}) AS populated, "
                f"count(*) - count({f.name}) AS nulls, "
                f"coalesce(round_even(100.0 * (count(*) - count({f.name})) / nullif(count(*), 0), 2), 0) AS null_pct "
                f"FROM {s.name}")
    return "\nUNION ALL\n".join(parts)


SHOP_COLUMN_PROFILE_SQL = _profile_sql()


def shop_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null profile of every column of the four raw feeds (one aggregate per feed)."""
    frames = [q.column_profile(read_feed(spark, base_dir, s.name), s.name).drop("position") for s in SPECS]
    return _union(frames)


SHOP_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, (SELECT count(*) FROM {s.name}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {s.name})) AS distinct_rows, "
    f"(SELECT count(*) FROM {s.name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {s.name})) AS repeated"
    for s in SPECS)


def shop_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows, distinct rows and exact repeats per feed."""
    return _union([q.duplicate_summary(read_feed(spark, base_dir, s.name), s.name) for s in SPECS])


# ---------------------------------------------------------------- validated load

LOADED_NAMES = {"shoppers": "customers", "products": "products",
                "purchase_orders": "orders", "order_lines": "order_items"}


def load_shop_tables(spark: SparkSession, base_dir: str, out_dir: str,
                     register_views: bool = True) -> DataFrame:
    """Load the raw feeds into typed shop tables, quarantining rows that break a rule.

    For each table in reference order (customers, products, orders, order
    items) the current rows are evaluated once: row-level rules, e-mail
    uniqueness among current customers, and references to rows *loaded*
    in the parent tables. Every evaluated row is written once, partitioned
    by ``load_status``; ``{out_dir}/{table}`` then holds both the loaded
    table (``load_status=loaded``) and the quarantine with the names of all
    rules each row fails. Children read their parents back from storage,
    which cuts the lineage between tables. ``out_dir`` must not hold these
    tables yet: nothing is replaced.

    Returns one row per table: rows_read, rows_current, rows_loaded,
    rows_quarantined.
    """
    out_dir = out_dir.rstrip("/")
    summaries = []
    loaded: dict[str, DataFrame] = {}
    for spec in SPECS:
        raw = read_feed(spark, base_dir, spec.name)
        cur = current(raw, spec.name) if spec.version else raw.dropDuplicates()
        if spec.version is None:
            # A key repeated with different values has no single current row:
            # keep one deterministic row per key (the largest by all columns).
            cur = cur.groupBy(spec.key).agg(
                F.max(F.struct(*[c for c in cur.columns if c != spec.key])).alias("_r")) \
                .select(spec.key, "_r.*")
        rules = q.failed_rule_names(cur, spec)
        evaluated = cur.withColumn("failed_rules", rules)
        for col in spec.unique:
            shared = q.unique_violations(cur, col, "_n").select(F.col(col).alias("_shared"))
            evaluated = evaluated.join(shared, F.col(col) == F.col("_shared"), "left") \
                .withColumn("failed_rules", F.when(F.col("_shared").isNotNull(),
                                                   F.array_append("failed_rules", F.lit(f"unique_{col}")))
                            .otherwise(F.col("failed_rules"))).drop("_shared")
        for ref in spec.references:
            parent_keys = loaded[ref.parent].select(F.col(ref.parent_key).alias("_pk")).distinct()
            evaluated = evaluated.join(parent_keys, F.col(ref.column) == F.col("_pk"), "left") \
                .withColumn("failed_rules", F.when(F.col(ref.column).isNotNull() & F.col("_pk").isNull(),
                                                   F.array_append("failed_rules", F.lit(ref.rule)))
                            .otherwise(F.col("failed_rules"))).drop("_pk")
        status = F.when(F.size("failed_rules") == 0, "loaded").otherwise("quarantined")
        target = f"{out_dir}/{LOADED_NAMES[spec.name]}"
        evaluated.withColumn("load_status", status).write \
            .partitionBy("load_status").parquet(target)
        stored = spark.read.parquet(target)
        table = stored.where(F.col("load_status") == "loaded").drop("load_status", "failed_rules")
        loaded[spec.name] = table
        if register_views:
            table.createOrReplaceTempView(LOADED_NAMES[spec.name])
        counts = stored.agg(
            F.count(F.lit(1)).alias("rows_current"),
            F.count_if(F.col("load_status") == "loaded").alias("rows_loaded"),
            F.count_if(F.col("load_status") == "quarantined").alias("rows_quarantined")).first()
        rows_read = raw.count()
        summaries.append((spec.name, rows_read, counts["rows_current"], counts["rows_loaded"],
                          counts["rows_quarantined"]))
    return spark.createDataFrame(summaries, "table_name string, rows_read bigint, rows_current bigint, "
                                            "rows_loaded bigint, rows_quarantined bigint")


def _scoped_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    tag = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
    return work_dir(spark, job, tag)


SHOP_TABLES_LOAD_SQL = f"""WITH {CURRENT_SHOPPERS_CTE},
co AS (SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1),
shared AS (SELECT email FROM cur_shoppers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1),
ls AS (SELECT * FROM cur_shoppers WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
  AND city IS NOT NULL AND state IS NOT NULL AND join_date IS NOT NULL
  AND email NOT IN (SELECT email FROM shared)),
lp AS (SELECT * FROM products WHERE product_name IS NOT NULL AND category IS NOT NULL AND brand IS NOT NULL
  AND unit_price IS NOT NULL AND stock_qty IS NOT NULL AND unit_price > 0 AND stock_qty >= 0),
lo AS (SELECT * FROM co WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND status IS NOT NULL
  AND total_amount IS NOT NULL AND status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
  AND total_amount >= 0 AND customer_id IN (SELECT customer_id FROM ls)),
ll AS (SELECT * FROM cl WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
  AND unit_price IS NOT NULL AND quantity > 0 AND unit_price > 0
  AND coalesce(discount_pct BETWEEN 0 AND 100, true)
  AND order_id IN (SELECT order_id FROM lo) AND product_id IN (SELECT product_id FROM lp))
SELECT 'shoppers' AS table_name, (SELECT count(*) FROM shoppers) AS rows_read,
  (SELECT count(*) FROM cur_shoppers) AS rows_current, (SELECT count(*) FROM ls) AS rows_loaded,
  (SELECT count(*) FROM cur_shoppers) - (SELECT count(*) FROM ls) AS rows_quarantined
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM products),
  (SELECT count(*) FROM lp), (SELECT count(*) FROM products) - (SELECT count(*) FROM lp)
UNION ALL SELECT 'purchase_orders', (SELECT count(*) FROM purchase_orders), (SELECT count(*) FROM co),
  (SELECT count(*) FROM lo), (SELECT count(*) FROM co) - (SELECT count(*) FROM lo)
UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM cl),
  (SELECT count(*) FROM ll), (SELECT count(*) FROM cl) - (SELECT count(*) FROM ll)"""


def shop_tables_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated load of the four feeds into the job's work folder; returns the load summary."""
    out = _scoped_dir(spark, "shop_tables", base_dir) + "/" + uuid.uuid4().hex
    return load_shop_tables(spark, base_dir, out)


# ---------------------------------------------------------------- batch insert

def order_batch_violations(batch: DataFrame, existing_orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Rules an incoming batch of order headers breaks, per (rule, order_id).

    Rules: ``duplicate_key`` (an order id on two or more batch rows),
    ``existing_key`` (already loaded), ``not_null``, ``status``,
    ``total_amount`` (below 0) and ``customer_ref`` (unknown customer).
    ``n_rows`` counts the batch rows involved. An empty result accepts the
    batch whole.
    """
    spec = q.ORDERS_SPEC
    per_key = batch.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_rows"))
    dup = per_key.where(F.col("n_rows") > 1).select(F.lit("duplicate_key").alias("rule"), "order_id", "n_rows")
    existing_keys = existing_orders.select("order_id").distinct()
    exist = per_key.join(existing_keys, "order_id", "left_semi") \
        .select(F.lit("existing_key").alias("rule"), "order_id", "n_rows")
    any_null = None
    for c in spec.not_null:
        any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
    checks = [("not_null", any_null),
              ("status", F.coalesce(~F.expr(dict(spec.checks)["status_allowed"]), F.lit(False))),
              ("total_amount", F.coalesce(F.col("total_amount") < 0, F.lit(False)))]
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]))
    row_rules = batch.select("order_id", F.explode(tags).alias("rule")) \
        .groupBy("rule", "order_id").agg(F.count(F.lit(1)).alias("n_rows"))
    known = shoppers.select(F.col("customer_id").alias("_c")).distinct()
    refs = batch.where(F.col("customer_id").isNotNull()) \
        .join(known, F.col("customer_id") == F.col("_c"), "left_anti") \
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("n_rows")) \
        .select(F.lit("customer_ref").alias("rule"), "order_id", "n_rows")
    return dup.unionByName(exist).unionByName(row_rules.select("rule", "order_id", "n_rows")).unionByName(refs)


def insert_order_batch(spark: SparkSession, orders_path: str, batch: DataFrame, shoppers: DataFrame,
                       existing: DataFrame | None = None) -> DataFrame:
    """Append ``batch`` to the orders table at ``orders_path`` only if it breaks no rule.

    Columns that the batch omits get their declared defaults first. The batch is
    materialised, so the rows checked are the rows written, and validated
    against ``existing`` orders (the stored table if not given). A refused batch
    writes nothing. Returns the violations (empty when the batch was appended).
    """
    checkpoint_dir(spark)
    if existing is None:
        existing = spark.read.parquet(orders_path)
    rows = q.apply_defaults(batch, q.ORDERS_SPEC, existing.schema).checkpoint(eager=True)
    violations = order_batch_violations(rows, existing, shoppers).checkpoint(eager=True)
    if violations.isEmpty():
        rows.write.mode("append").parquet(orders_path)
    return violations


ORDER_BATCH_INSERT_CHECK_SQL = """WITH b AS (SELECT * FROM purchase_orders
    WHERE batch_id = (SELECT max(batch_id) FROM purchase_orders)),
e AS (SELECT DISTINCT order_id FROM purchase_orders WHERE batch_id < (SELECT max(batch_id) FROM purchase_orders)),
k AS (SELECT order_id, count(*) AS n FROM b GROUP BY order_id)
SELECT 'duplicate_key' AS rule, order_id, n AS n_rows FROM k WHERE n > 1
UNION ALL SELECT 'existing_key', order_id, n FROM k WHERE order_id IN (SELECT order_id FROM e)
UNION ALL SELECT 'not_null', order_id, count(*) FROM b
  WHERE customer_id IS NULL OR order_date IS NULL OR status IS NULL OR total_amount IS NULL GROUP BY order_id
UNION ALL SELECT 'status', order_id, count(*) FROM b
  WHERE status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled') GROUP BY order_id
UNION ALL SELECT 'total_amount', order_id, count(*) FROM b WHERE total_amount < 0 GROUP BY order_id
UNION ALL SELECT 'customer_ref', order_id, count(*) FROM b
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers) GROUP BY order_id"""


def order_batch_insert_check(spark: SparkSession, base_dir: str, batch_id: int | None = None,
                             accepted_path: str | None = None) -> DataFrame:
    """Validate one load batch of order headers against the orders before it, and append it if no rule breaks.

    Without ``batch_id`` the latest batch of the feed is taken. An accepted batch
    joins the orders table at ``accepted_path``, by default one in the work folder that
    lasts as long as that folder. Later batches are checked against it, too; a batch
    that it already holds is checked again but not appended twice.
    """
    orders = read_feed(spark, base_dir, "purchase_orders")
    if batch_id is None:
        batch_id = orders.agg(F.max("batch_id")).first()[0]
    batch, earlier = (F.col("batch_id") == F.lit(batch_id)), (F.col("batch_id") < F.lit(batch_id))
    existing, shoppers = orders.where(earlier), read_feed(spark, base_dir, "shoppers")
    path = accepted_path or _scoped_dir(spark, "accepted_orders", base_dir)
    if path_exists(spark, path):
        accepted = spark.read.schema(orders.schema).parquet(path)
        existing = existing.unionByName(accepted.where(earlier))
        if not accepted.where(batch).isEmpty():
            return order_batch_violations(orders.where(batch), existing, shoppers)
    return insert_order_batch(spark, path, orders.where(batch), shoppers, existing=existing)
