"""The scorecard kept by batch, against a full check of all known rows after every batch."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shopflow.operators.scorecard import first_batch_reaching
from shopflow.plans.quality import rule_scorecard_by_batch, rule_violation_summary
from shopflow.sources.feeds import read_feed

FEEDS = ["purchase_orders", "order_lines", "shoppers", "products"]


def failures(orders, lines, customers, products):
    """(table, rule) and number of each failing row."""
    out, known = set(), {r.order_id for _, r in orders}
    for table, rows, key, needed in [("purchase_orders", orders, "order_id", ["customer_id", "order_date", "status", "total_amount"]),
                                     ("order_lines", lines, "item_id", ["order_id", "product_id", "quantity", "unit_price"])]:
        copies = Counter(r[key] for _, r in rows)
        for i, r in rows:
            broken = [f"not_null:{c}" for c in needed if r[c] is None] + ["primary_key"] * (copies[r[key]] > 1)
            if table == "purchase_orders":
                broken += ["status_allowed"] * (r.status not in (None, "Pending", "Shipped", "Delivered", "Cancelled"))
                broken += ["total_non_negative"] * ((r.total_amount or 0) < 0)
                broken += ["customer_ref"] * (r.customer_id is not None and r.customer_id not in customers)
            else:
                broken += ["quantity_positive"] * (r.quantity is not None and r.quantity <= 0)
                broken += ["unit_price_positive"] * (r.unit_price is not None and r.unit_price <= 0)
                broken += ["discount_range"] * (r.discount_pct is not None and not 0 <= r.discount_pct <= 100)
                broken += ["order_ref"] * (r.order_id not in known)
                broken += ["product_ref"] * (r.product_id is not None and r.product_id not in products)
            out |= {(table, rule, i) for rule in broken}
    return out


def by_loop(orders, lines, shoppers, products):
    out, before = {}, set()
    orders, lines = list(enumerate(orders)), list(enumerate(lines))
    for batch in sorted({r.batch_id for _, r in orders + lines}):
        known = [[(i, r) for i, r in rows if r.batch_id <= batch] for rows in (orders, lines)]
        latest = max(r.loaded_at for rows in known for _, r in rows)
        now = failures(*known, {r.customer_id for r in shoppers if r.updated_at <= latest}, products)
        scores = defaultdict(lambda: [0, 0, 0])
        for place, rows in enumerate((now, now - before, before - now)):
            for table, rule, _ in rows:
                scores[table, rule][place] += 1
        out |= {(batch, *rule): tuple(n) for rule, n in scores.items()}
        before = now
    return out


def test_scorecard_equals_full_checks_and_goes_on(spark, odd_dir, tmp_dir):
    feeds = {name: read_feed(spark, odd_dir, name) for name in FEEDS}
    orders, lines, shoppers, products = (feeds[name].collect() for name in FEEDS)
    want = by_loop(orders, lines, shoppers, {r.product_id for r in products})
    assert any(resolved for _, _, resolved in want.values())
    for name in FEEDS[2:]:
        feeds[name].write.parquet(f"{tmp_dir}/{name}.parquet")
    for arrived in ("batch_id <= 3", "batch_id BETWEEN 4 AND 5", "batch_id > 5"):
        for name in FEEDS[:2]:
            feeds[name].where(arrived).write.mode("append").parquet(f"{tmp_dir}/{name}.parquet")
        for _ in range(2):  # again changes nothing
            got = rule_scorecard_by_batch(spark, tmp_dir, f"{tmp_dir}/state").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)
    last = max(r.batch_id for r in got)
    full = {(r.table_name, r.rule): r.failing_rows for r in rule_violation_summary(spark, tmp_dir).collect()
            if r.table_name in FEEDS[:2]}
    assert {(r.table_name, r.rule): r.failing_rows for r in got if r.batch_id == last and r.failing_rows} == full


def test_first_batch_that_reaches_a_time_among_many(spark):
    ends, batches = [i // 2 * 10 for i in range(5000)], [3 * i for i in range(5000)]
    times = spark.range(0, 24_991, 7)
    got = times.select("id", first_batch_reaching(F.timestamp_micros("id"), ends, batches).alias("batch")).collect()
    assert all(r.batch == -(-r.id // 10) * 6 for r in got)
