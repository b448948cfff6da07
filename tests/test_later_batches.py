"""Jobs that run again after more batches have arrived."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopflow.operators.merge import committed_tags
from shopflow.plans.posting import order_stock_posting, product_stock_after_posting
from shopflow.plans.quality import order_batch_insert_check
from shopflow.plans.reports import shopper_history
from shopflow.plans.lookups import orders_on_day
from shopflow.plans.tables import orders_year_layout, stored_years
from shopflow.sources.feeds import FEEDS, read_feed


def sequential(spark, folder):
    """Posts all current orders one after the other; which are accepted, and the stock left."""
    def latest(feed, key):
        rows = {}
        for r in sorted(read_feed(spark, folder, feed).collect(), key=lambda r: r.loaded_at):
            rows[r[key]] = r
        return rows.values()

    customers = {r.customer_id for r in read_feed(spark, folder, "shoppers").collect()}
    stock = {r.product_id: r.stock_qty or 0 for r in read_feed(spark, folder, "products").collect()}
    lines = {}
    for r in latest("order_lines", "item_id"):
        lines.setdefault(r.order_id, []).append(r)
    posted = {}
    for o in sorted(latest("purchase_orders", "order_id"), key=lambda r: (r.batch_id, r.order_id)):
        items, wanted = lines.get(o.order_id, []), {}
        ok = (o.customer_id in customers and o.status in ("Pending", "Shipped", "Delivered", "Cancelled")
              and o.order_date is not None and o.total_amount is not None and o.total_amount >= 0
              and all(r.product_id in stock and (r.quantity or 0) > 0 and (r.unit_price or 0) > 0
                      and 0 <= (r.discount_pct or 0) <= 100 for r in items))
        if ok:
            for r in items:
                wanted[r.product_id] = wanted.get(r.product_id, 0) + r.quantity
            ok = all(stock[p] >= n for p, n in wanted.items())
        if ok:
            for p, n in wanted.items():
                stock[p] -= n
        posted[o.order_id] = ok
    return posted, stock


def test_posting_takes_batches_that_arrive_later(spark, small_dir, tmp_dir):
    for feed in ("shoppers", "products"):
        read_feed(spark, small_dir, feed).write.parquet(f"{tmp_dir}/{feed}.parquet")
    cut = read_feed(spark, small_dir, "purchase_orders").agg(F.max("batch_id")).first()[0] // 2
    for arrived in (f"batch_id <= {cut}", f"batch_id > {cut}"):
        for feed in ("purchase_orders", "order_lines"):
            read_feed(spark, small_dir, feed).where(arrived).write.mode("append").parquet(f"{tmp_dir}/{feed}.parquet")
        posted, stock = sequential(spark, tmp_dir)
        assert {r.order_id: r.posted for r in order_stock_posting(spark, tmp_dir).collect()} == posted
        assert {r.product_id: r.stock_after for r in product_stock_after_posting(spark, tmp_dir).collect()} == stock


def test_accepted_batch_is_appended_and_refused_one_is_not(spark, small_dir, tmp_dir):
    orders = read_feed(spark, small_dir, "purchase_orders")
    known = read_feed(spark, small_dir, "shoppers").select("customer_id")
    good = orders.where("batch_id = 0 AND total_amount > 0 AND order_date IS NOT NULL").join(known, "customer_id", "left_semi") \
        .dropDuplicates(["order_id"]).withColumn("status", F.lit("Pending")).select(orders.columns)
    good.unionByName(good.withColumns({"batch_id": F.lit(1), "order_id": F.col("order_id") + 10**12})) \
        .unionByName(good.withColumn("batch_id", F.lit(2))).write.parquet(f"{tmp_dir}/purchase_orders.parquet")
    read_feed(spark, small_dir, "shoppers").write.parquet(f"{tmp_dir}/shoppers.parquet")
    assert order_batch_insert_check(spark, tmp_dir, 1, f"{tmp_dir}/accepted").count() == 0
    assert order_batch_insert_check(spark, tmp_dir, 2, f"{tmp_dir}/accepted").count() == good.count() > 0
    assert order_batch_insert_check(spark, tmp_dir, 1, f"{tmp_dir}/accepted").count() == 0  # again appends nothing
    accepted = spark.read.parquet(f"{tmp_dir}/accepted")
    assert {r.batch_id for r in accepted.collect()} == {1} and accepted.count() == good.count()


def test_the_next_batch_is_checked_against_accepted_ones(spark, tmp_dir):
    def order(order_id, batch):
        return (order_id, 1, dt.date(2022, 2, 2), "Pending", Decimal(5), batch, dt.datetime(2022, 3, 1))

    shopper = (1, *"abcde", dt.date(2022, 1, 1), True, dt.datetime(2022, 1, 1))
    spark.createDataFrame([shopper], FEEDS["shoppers"]).write.parquet(f"{tmp_dir}/shoppers.parquet")
    got = []
    for batch, ids in enumerate([[1, 2], [3], [2, 4], [5]]):  # each feed holds its own batch only
        spark.createDataFrame([order(i, batch) for i in ids], FEEDS["purchase_orders"]) \
            .write.mode("overwrite").parquet(f"{tmp_dir}/purchase_orders.parquet")
        got.append([tuple(r) for r in order_batch_insert_check(spark, tmp_dir, accepted_path=f"{tmp_dir}/orders").collect()])
    assert got == [[], [], [("existing_key", 2, 1)], []]
    assert sorted(r.order_id for r in spark.read.parquet(f"{tmp_dir}/orders").collect()) == [1, 2, 3, 5]


def test_a_new_batch_rewrites_only_the_years_it_touches(spark, small_dir, tmp_dir):
    feed, table = read_feed(spark, small_dir, "purchase_orders"), f"{tmp_dir}/years"
    cut = feed.where("year(order_date) = 2024").agg(F.min("batch_id")).first()[0]
    known = ", ".join(str(r.order_id) for r in feed.where(f"batch_id < {cut}").collect())
    folders = []
    for arrived in (f"batch_id < {cut}", f"batch_id >= {cut} AND year(order_date) = 2024 AND order_id NOT IN ({known})"):
        feed.where(arrived).write.mode("append").parquet(f"{tmp_dir}/purchase_orders.parquet")
        for day in ("2023-06-15", "2024-06-14", "1999-01-01"):
            want = sorted(map(repr, orders_on_day(spark, tmp_dir, day).collect()))
            assert sorted(map(repr, orders_year_layout(spark, tmp_dir, day, table).collect())) == want
        folders.append({r.order_year: r.folder for r in stored_years(spark, table).collect()})
    assert len(committed_tags(spark, table)) == 2  # repeated lookups write nothing
    assert {year for year, folder in folders[1].items() if folders[0].get(year) != folder} == {2024}


def test_late_records_take_their_place_in_the_history(spark, small_dir, tmp_dir):
    feed = read_feed(spark, small_dir, "shoppers")
    whole = sorted(map(repr, shopper_history(spark, small_dir, f"{tmp_dir}/whole").collect()))
    newest = feed.groupBy("customer_id").agg(F.max("updated_at").alias("updated_at"))
    path = f"{tmp_dir}/shoppers.parquet"
    feed.join(newest, ["customer_id", "updated_at"], "left_semi").select(feed.columns).write.parquet(path)
    shopper_history(spark, tmp_dir, f"{tmp_dir}/parts").count()
    feed.join(newest, ["customer_id", "updated_at"], "left_anti").select(feed.columns).write.mode("append").parquet(path)
    for _ in range(2):  # again changes nothing
        assert sorted(map(repr, shopper_history(spark, tmp_dir, f"{tmp_dir}/parts").collect())) == whole
    assert committed_tags(spark, f"{tmp_dir}/parts") == [0, 1]
